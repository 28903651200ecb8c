"""Declared schemas of the raw inputs. Files are always read under these; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

RATINGS = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("movie_id", T.IntegerType()),
        T.StructField("rating", T.FloatType()),
        T.StructField("rated_at", T.LongType()),
    ]
)

MOVIES = T.StructType(
    [
        T.StructField("movie_id", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

TRIPS = T.StructType(
    [
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("ratecode_id", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pu_location_id", T.IntegerType()),
        T.StructField("do_location_id", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
    ]
)

PROPERTY_SALES = T.StructType(
    [
        T.StructField("id_mutation", T.StringType()),
        T.StructField("date_mutation", T.StringType()),
        T.StructField("numero_disposition", T.IntegerType()),
        T.StructField("nature_mutation", T.StringType()),
        T.StructField("valeur_fonciere", T.DoubleType()),
        T.StructField("adresse_numero", T.IntegerType()),
        T.StructField("adresse_nom_voie", T.StringType()),
        T.StructField("code_postal", T.StringType()),
        T.StructField("code_commune", T.StringType()),
        T.StructField("nom_commune", T.StringType()),
        T.StructField("code_departement", T.StringType()),
        T.StructField("id_parcelle", T.StringType()),
        T.StructField("type_local", T.StringType()),
        T.StructField("surface_reelle_bati", T.DoubleType()),
        T.StructField("nombre_pieces_principales", T.IntegerType()),
        T.StructField("surface_terrain", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
    ]
)

ACCIDENT_CHARACTERISTICS = T.StructType(
    [
        T.StructField("num_acc", T.LongType()),
        T.StructField("jour", T.IntegerType()),
        T.StructField("mois", T.IntegerType()),
        T.StructField("an", T.IntegerType()),
        T.StructField("hrmn", T.StringType()),
        T.StructField("lum", T.IntegerType()),
        T.StructField("dep", T.StringType()),
        T.StructField("com", T.StringType()),
        T.StructField("agg", T.IntegerType()),
        T.StructField("inter", T.IntegerType()),
        T.StructField("atm", T.IntegerType()),
        T.StructField("col", T.IntegerType()),
        T.StructField("adr", T.StringType()),
        T.StructField("lat", T.StringType()),
        T.StructField("long", T.StringType()),
    ]
)

ACCIDENT_PLACES = T.StructType(
    [
        T.StructField("num_acc", T.LongType()),
        T.StructField("catr", T.IntegerType()),
        T.StructField("voie", T.StringType()),
        T.StructField("circ", T.IntegerType()),
        T.StructField("nbv", T.IntegerType()),
        T.StructField("surf", T.IntegerType()),
        T.StructField("infra", T.IntegerType()),
        T.StructField("situ", T.IntegerType()),
        T.StructField("vma", T.IntegerType()),
    ]
)

ACCIDENT_VEHICLES = T.StructType(
    [
        T.StructField("num_acc", T.LongType()),
        T.StructField("id_vehicule", T.StringType()),
        T.StructField("num_veh", T.StringType()),
        T.StructField("catv", T.IntegerType()),
        T.StructField("obs", T.IntegerType()),
        T.StructField("obsm", T.IntegerType()),
        T.StructField("manv", T.IntegerType()),
        T.StructField("motor", T.IntegerType()),
    ]
)

ACCIDENT_PERSONS = T.StructType(
    [
        T.StructField("num_acc", T.LongType()),
        T.StructField("id_usager", T.StringType()),
        T.StructField("id_vehicule", T.StringType()),
        T.StructField("num_veh", T.StringType()),
        T.StructField("place", T.IntegerType()),
        T.StructField("catu", T.IntegerType()),
        T.StructField("grav", T.IntegerType()),
        T.StructField("sexe", T.IntegerType()),
        T.StructField("an_nais", T.IntegerType()),
        T.StructField("trajet", T.IntegerType()),
        T.StructField("secu1", T.IntegerType()),
    ]
)

ACCIDENT_TABLES = {
    "accident_characteristics": ACCIDENT_CHARACTERISTICS,
    "accident_places": ACCIDENT_PLACES,
    "accident_vehicles": ACCIDENT_VEHICLES,
    "accident_persons": ACCIDENT_PERSONS,
}

STATION_REPORT = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("num_bikes_available", T.IntegerType()),
        T.StructField(
            "num_bikes_available_types",
            T.ArrayType(
                T.StructType(
                    [T.StructField("mechanical", T.IntegerType()), T.StructField("ebike", T.IntegerType())]
                )
            ),
        ),
        T.StructField("num_docks_available", T.IntegerType()),
        T.StructField("is_installed", T.IntegerType()),
        T.StructField("is_renting", T.IntegerType()),
        T.StructField("is_returning", T.IntegerType()),
        T.StructField("last_reported", T.LongType()),
    ]
)

STATION_STATUS = T.StructType(
    [
        T.StructField("last_updated", T.LongType()),
        T.StructField("ttl", T.IntegerType()),
        T.StructField("version", T.StringType()),
        T.StructField(
            "data", T.StructType([T.StructField("stations", T.ArrayType(STATION_REPORT))])
        ),
    ]
)

STATION_INFORMATION = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("station_code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("rental_methods", T.ArrayType(T.StringType())),
    ]
)

STATION_INFORMATION_FEED = T.StructType(
    [
        T.StructField("last_updated", T.LongType()),
        T.StructField("ttl", T.IntegerType()),
        T.StructField("data", T.StructType([T.StructField("stations", T.ArrayType(STATION_INFORMATION))])),
    ]
)

TAXI_ZONES = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

DRIVE_STATS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("serial_number", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("capacity_bytes", T.LongType()),
        T.StructField("failure", T.IntegerType()),
        T.StructField("smart_5_raw", T.LongType()),
        T.StructField("smart_9_raw", T.LongType()),
        T.StructField("smart_194_raw", T.LongType()),
    ]
)
