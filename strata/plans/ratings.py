"""Film ratings: cleaning to silver and the gold analyses built on it.

Silver keeps valid ratings only, one per (user, movie) with the latest winning, and
complete movie rows, one per movie. Gold answers three questions: which movies with
enough votes are rated best, how popular every rated movie is, and which five movies
lead each genre. Side analyses cover genres, users, vote counts and key skew.

Each ``run_*`` function takes a session and the folder holding the input tables and
returns the result as a DataFrame. The ``*_SQL`` constants state the same results in
plain SQL over the raw tables, for testing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.bands import rating_band_variants
from strata.functions.expressions import round_half_up, split_tokens, utc_year_of_epoch
from strata.operators.dedup import latest_per_key, smallest_per_key
from strata.operators.joins import hot_keys, salted_left_join
from strata.operators.layout import repartition_by
from strata.operators.quality import cleaning_audit, profile_numeric
from strata.operators.ranking import rank_rows, top_k_per_group
from strata.operators.stats import group_stats, key_skew_profile
from strata.sources.files import read_parquet, read_table, write_csv, write_parquet
from strata.workspace import run_folder

MIN_RATING, MAX_RATING = 0.5, 5.0
MIN_VOTES = 20
TOP_PER_GENRE = 5


# --------------------------------------------------------------------------- silver


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with every field present, a rating in [0.5, 5.0] (NaN excluded; off-step values
    such as 3.3 allowed) and a positive timestamp. The filters reach the Parquet scan."""
    return ratings.where(
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("rating").between(MIN_RATING, MAX_RATING)
        & ~F.isnan("rating")
        & (F.col("rated_at") > 0)
    )


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Silver ratings: valid rows, one per (user_id, movie_id), the latest (then highest) winning."""
    valid = valid_ratings(ratings).select("user_id", "movie_id", "rating", "rated_at")
    return latest_per_key(valid, ["user_id", "movie_id"], ["rated_at", "rating"])


def clean_movies(movies: DataFrame) -> DataFrame:
    """Silver movies: complete rows, one per movie_id, keeping the smallest (title, genres)."""
    complete = movies.select("movie_id", "title", "genres").na.drop(
        how="any", subset=["movie_id", "title", "genres"]
    )
    return smallest_per_key(complete, ["movie_id"], ["title", "genres"])


# --------------------------------------------------------------------------- gold


def movie_stats(ratings: DataFrame) -> DataFrame:
    """Votes, mean, min, max and sample deviation per movie (aggregated before any join)."""
    return group_stats(ratings, ["movie_id"], "rating")


def top_rated_order() -> list[Column]:
    """Rounded mean, then votes, both descending, then movie id."""
    return [F.col("mean_rating").desc(), F.col("votes").desc(), F.col("movie_id").asc()]


def popularity_order() -> list[Column]:
    """Popularity descending, then movie id."""
    return [F.col("popularity").desc(), F.col("movie_id").asc()]


TOP_RATED_COLUMNS = ["rank", "movie_id", "title", "votes", "mean_rating", "min_rating", "max_rating", "stddev_rating"]
POPULARITY_COLUMNS = ["rank", "movie_id", "title", "genres", "mean_rating", "votes", "raters", "popularity"]


def top_rated_unranked(ratings: DataFrame, movies: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Statistics of movies with at least ``min_votes`` votes (rounded half up), with titles
    from ``movies`` (NULL when unlisted). Aggregated per movie before the join."""
    stats = movie_stats(ratings).where(F.col("votes") >= min_votes)
    rounded = stats.select(
        "movie_id",
        F.col("votes").cast("bigint").alias("votes"),
        round_half_up("mean_rating", 2).alias("mean_rating"),
        round_half_up("min_rating", 1).alias("min_rating"),
        round_half_up("max_rating", 1).alias("max_rating"),
        round_half_up("stddev_rating", 2).alias("stddev_rating"),
    )
    return rounded.join(movies.select("movie_id", "title"), "movie_id", "left")


def top_rated_movies(ratings: DataFrame, movies: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Gold 1: :func:`top_rated_unranked` ranked by the rounded mean, then votes, then id."""
    return rank_rows(top_rated_unranked(ratings, movies, min_votes), top_rated_order()).select(*TOP_RATED_COLUMNS)


def movie_popularity_unranked(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rated movie with title, genres, rounded mean, votes, distinct raters and
    popularity (= votes). Aggregates first, then joins one row per movie."""
    per_movie = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("votes"),
        F.count_distinct("user_id").alias("raters"),
        F.avg(F.col("rating").cast("double")).alias("mean"),
    )
    joined = per_movie.join(movies.select("movie_id", "title", "genres"), "movie_id", "left")
    return joined.select(
        "movie_id",
        "title",
        "genres",
        round_half_up("mean", 2).alias("mean_rating"),
        F.col("votes").cast("bigint").alias("votes"),
        F.col("raters").cast("bigint").alias("raters"),
        F.col("votes").cast("bigint").alias("popularity"),
    )


def movie_popularity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Gold 2: :func:`movie_popularity_unranked` ranked by popularity, then movie id."""
    return rank_rows(movie_popularity_unranked(ratings, movies), popularity_order()).select(*POPULARITY_COLUMNS)


def top_movies_per_genre(popularity: DataFrame, k: int = TOP_PER_GENRE, min_votes: int = 0) -> DataFrame:
    """Gold 3: the ``k`` best movies of each genre token by rounded mean, then votes, then id.

    A repeated token yields the movie twice; NULL genres yield nothing. ``min_votes`` is
    an optional threshold, off by default.
    """
    rows = popularity.where(F.col("votes") >= min_votes).select(
        "movie_id", "title", "mean_rating", "votes", F.explode(split_tokens("genres")).alias("genre")
    )
    order = [F.col("mean_rating").desc(), F.col("votes").desc(), F.col("movie_id").asc()]
    best = top_k_per_group(rows, ["genre"], order, k)
    return best.select("genre", "rank", "title", "mean_rating", "votes", "movie_id")


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per movie and genre token, with the token's 1-based position."""
    return movies.select(
        "movie_id", F.posexplode(split_tokens("genres")).alias("position", "genre")
    ).select("movie_id", (F.col("position") + 1).cast("int").alias("position"), "genre")


def genre_popularity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Votes, distinct movies, distinct raters and mean rating per genre.

    Votes, movies and means come from one total per movie, so a hot movie is a single row
    when it meets its genres; only the raters need the ratings themselves, once per genre and
    user. Unlisted movies count nowhere.
    """
    pairs = movies.select(
        "movie_id", F.explode(F.array_distinct(split_tokens("genres"))).alias("genre")
    )
    per_movie = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("_votes"), F.sum(F.col("rating").cast("double")).alias("_total")
    )
    totals = per_movie.join(pairs, "movie_id").groupBy("genre").agg(
        F.sum("_votes").cast("bigint").alias("votes"),
        F.count(F.lit(1)).cast("bigint").alias("movies"),
        F.sum("_total").alias("_total"),
    )
    raters = (
        ratings.select("user_id", "movie_id").join(pairs, "movie_id").select("genre", "user_id").distinct()
        .groupBy("genre").agg(F.count("user_id").cast("bigint").alias("raters"))
    )
    return totals.join(raters, "genre").select(
        "genre", "votes", "movies", "raters", (F.col("_total") / F.col("votes")).alias("mean_rating")
    )


def movie_rating_trend(ratings: DataFrame) -> DataFrame:
    """Votes and mean rating per movie and UTC year of rating: how a film's reception evolves."""
    return with_rating_year(ratings).groupBy("movie_id", "year").agg(
        F.count(F.lit(1)).cast("bigint").alias("votes"), F.avg(F.col("rating").cast("double")).alias("mean_rating")
    )


def rater_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Of the users who began rating in a year, the share that rates in each later year."""
    active = with_rating_year(ratings).select("user_id", "year").distinct()
    began = active.groupBy("user_id").agg(F.min("year").alias("cohort"))
    sizes = began.groupBy("cohort").agg(F.count(F.lit(1)).cast("bigint").alias("cohort_users"))
    by_year = active.join(began, "user_id").groupBy("cohort", (F.col("year") - F.col("cohort")).alias("years_since")).agg(
        F.count(F.lit(1)).cast("bigint").alias("active_users")
    )
    return by_year.join(sizes, "cohort").select(
        "cohort", "years_since", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")
    )


def user_genre_affinity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user and genre: ratings in that genre, their share of the user's ratings of
    listed movies, and the mean rating there — a taste profile before recommending.

    Genres are the distinct tokens of the movie's genres string; each rating counts once
    per genre. The per-user total is joined back (one row per user), not windowed, so a
    prolific user is never gathered in one task.
    """
    pairs = movies.select("movie_id", F.explode(F.array_distinct(split_tokens("genres"))).alias("genre"))
    rated = ratings.select("user_id", "movie_id", "rating").join(pairs, "movie_id")
    per_genre = rated.groupBy("user_id", "genre").agg(
        F.count(F.lit(1)).cast("bigint").alias("ratings"), F.avg(F.col("rating").cast("double")).alias("mean_rating")
    )
    per_user = ratings.join(movies.select("movie_id"), "movie_id", "left_semi").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_total")
    )
    return per_genre.join(per_user, "user_id").select(
        "user_id", "genre", "ratings", (F.col("ratings") / F.col("_total")).alias("share"), "mean_rating"
    )


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Count, mean, min, max and sample deviation of ratings per user (unrounded)."""
    stats = group_stats(ratings, ["user_id"], "rating")
    return stats.select(
        "user_id",
        F.col("votes").cast("bigint").alias("votes"),
        "mean_rating",
        F.col("min_rating").cast("double").alias("min_rating"),
        F.col("max_rating").cast("double").alias("max_rating"),
        "stddev_rating",
    )


def movie_vote_counts(ratings: DataFrame) -> DataFrame:
    """Non-NULL ratings per movie, ranked largest first (then by movie id)."""
    counts = ratings.groupBy("movie_id").agg(F.count("rating").cast("bigint").alias("votes"))
    ranked = rank_rows(counts, [F.col("votes").desc(), F.col("movie_id").asc()])
    return ranked.select("rank", "movie_id", "votes")


def approx_raters_per_movie(ratings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct raters per movie (HyperLogLog++, relative standard error ``rsd``)
    next to the exact row count. Sketches merge map-side, so a hot movie costs one small
    sketch per task."""
    return (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.approx_count_distinct("user_id", rsd).cast("bigint").alias("raters_estimate"),
            F.count(F.lit(1)).cast("bigint").alias("votes"),
        )
    )


def salted_ratings_movies_join(
    ratings: DataFrame, movies: DataFrame, min_share: float = 0.01, buckets: int = 32
) -> DataFrame:
    """Raw ratings with the title and genres of their movie; movies holding at least
    ``min_share`` of the rows are spread over ``buckets`` tasks. Equals a plain left join."""
    hot = hot_keys(ratings, "movie_id", min_share)
    dim = movies.select("movie_id", "title", "genres")
    return salted_left_join(ratings.select("user_id", "movie_id", "rating", "rated_at"), dim, "movie_id", hot, buckets)


def with_rating_year(ratings: DataFrame) -> DataFrame:
    """Add ``year``: the UTC calendar year of ``rated_at``."""
    return ratings.withColumn("year", utc_year_of_epoch("rated_at"))


# --------------------------------------------------------------------------- runners


def _raw(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "ratings"), read_table(spark, tables_dir, "movies")


def _silver(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    ratings, movies = _raw(spark, tables_dir)
    return clean_ratings(ratings), clean_movies(movies)


def run_clean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean raw ratings, write them as silver Parquet and return the silver table."""
    path = run_folder(spark, "silver_ratings")
    write_parquet(clean_ratings(read_table(spark, tables_dir, "ratings")), path)
    return read_parquet(spark, path)


def run_clean_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean raw movies, write them as silver Parquet and return the silver table."""
    path = run_folder(spark, "silver_movies")
    write_parquet(clean_movies(read_table(spark, tables_dir, "movies")), path)
    return read_parquet(spark, path)


def run_cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "ratings")
    return cleaning_audit(raw, clean_ratings(raw))


def export_gold(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a small gold table as one Parquet file and one headed CSV file; return the Parquet copy."""
    write_parquet(df, f"{folder}/{name}.parquet", single_file=True)
    exported = read_parquet(df.sparkSession, f"{folder}/{name}.parquet")
    write_csv(exported, f"{folder}/{name}.csv", single_file=True)
    return exported


def export_ranked_gold(df: DataFrame, order, columns, folder: str, name: str) -> DataFrame:
    """Export a gold table ranked 1..n in ``order`` as one Parquet and one CSV file.

    Ranks are part of the rows before the single file is written, so they hold whatever
    order the writer takes the rows in.
    """
    return export_gold(rank_rows(df, order).select(*columns), folder, name)


def run_top_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings, movies = _silver(spark, tables_dir)
    return export_ranked_gold(
        top_rated_unranked(ratings, movies), top_rated_order(), TOP_RATED_COLUMNS, run_folder(spark, "gold"), "top_rated"
    )


def run_movie_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings, movies = _silver(spark, tables_dir)
    return export_ranked_gold(
        movie_popularity_unranked(ratings, movies), popularity_order(), POPULARITY_COLUMNS,
        run_folder(spark, "gold"), "popularity",
    )


def run_top_movies_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings, movies = _silver(spark, tables_dir)
    best = top_movies_per_genre(movie_popularity_unranked(ratings, movies))
    return export_gold(best, run_folder(spark, "gold"), "top_per_genre")


def run_movie_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_genres(clean_movies(read_table(spark, tables_dir, "movies")))


def run_genre_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_popularity(*_silver(spark, tables_dir))


def run_movie_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_rating_trend(clean_ratings(read_table(spark, tables_dir, "ratings")))


def run_rater_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rater_cohort_retention(clean_ratings(read_table(spark, tables_dir, "ratings")))


def run_user_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_rating_stats(clean_ratings(read_table(spark, tables_dir, "ratings")))


def run_user_genre_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_genre_affinity(*_silver(spark, tables_dir))


def run_movie_vote_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_vote_counts(clean_ratings(read_table(spark, tables_dir, "ratings")))


def run_rating_key_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_skew_profile(read_table(spark, tables_dir, "ratings"), "movie_id", 20)


def run_approx_raters_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_raters_per_movie(read_table(spark, tables_dir, "ratings"))


def run_profile_rating_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_numeric(
        read_table(spark, tables_dir, "ratings"), ["user_id", "movie_id", "rating", "rated_at"]
    )


def run_salted_ratings_movies_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings, movies = _raw(spark, tables_dir)
    return salted_ratings_movies_join(ratings, clean_movies(movies))


def run_rating_band_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver ratings banded natively, by a Python UDF and by a pandas UDF (same bands)."""
    return rating_band_variants(clean_ratings(read_table(spark, tables_dir, "ratings")))


def run_ratings_repartition_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver ratings hash-partitioned into 16 partitions by user, each row tagged with its partition."""
    silver = clean_ratings(read_table(spark, tables_dir, "ratings"))
    return repartition_by(silver, 16, ["user_id"], tag="partition_id")


def run_ratings_silver_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write silver ratings partitioned by rating year and read them back."""
    path = run_folder(spark, "silver_ratings_by_year")
    silver = with_rating_year(clean_ratings(read_table(spark, tables_dir, "ratings")))
    write_parquet(silver, path, partition_by=["year"])
    back = spark.read.schema("user_id int, movie_id int, rating float, rated_at bigint, year int").parquet(path)
    return back.select("user_id", "movie_id", "rating", "rated_at", "year")


# --------------------------------------------------------------------------- the same results in SQL

CLEAN_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT user_id, movie_id, rating, rated_at,
         row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) AS rn
  FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
    AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0 AND rated_at > 0
) WHERE rn = 1
"""

CLEAN_MOVIES_SQL = """
SELECT movie_id, title, genres FROM (
  SELECT movie_id, title, genres,
         row_number() OVER (PARTITION BY movie_id ORDER BY title, genres) AS rn
  FROM movies
  WHERE movie_id IS NOT NULL AND title IS NOT NULL AND genres IS NOT NULL
) WHERE rn = 1
"""

_SILVER = f"WITH clean_ratings AS ({CLEAN_RATINGS_SQL}), clean_movies AS ({CLEAN_MOVIES_SQL})"


def _round(expr: str, scale: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 12)), {scale}) AS DOUBLE)"


CLEANING_AUDIT_SQL = f"""
WITH clean_ratings AS ({CLEAN_RATINGS_SQL})
SELECT b.n AS rows_before, a.n AS rows_after, b.n - a.n AS rows_removed,
       CASE WHEN b.n = 0 THEN 0.0 ELSE 100.0 * (b.n - a.n) / b.n END AS pct_removed
FROM (SELECT count(*) AS n FROM ratings) b, (SELECT count(*) AS n FROM clean_ratings) a
"""

TOP_RATED_MOVIES_SQL = f"""
{_SILVER},
stats AS (
  SELECT movie_id, count(*) AS votes,
         {_round('avg(CAST(rating AS DOUBLE))', 2)} AS mean_rating,
         {_round('min(CAST(rating AS DOUBLE))', 1)} AS min_rating,
         {_round('max(CAST(rating AS DOUBLE))', 1)} AS max_rating,
         {_round('stddev_samp(CAST(rating AS DOUBLE))', 2)} AS stddev_rating
  FROM clean_ratings GROUP BY movie_id HAVING count(*) >= 20
)
SELECT CAST(row_number() OVER (ORDER BY s.mean_rating DESC, s.votes DESC, s.movie_id) AS INTEGER) AS rank,
       s.movie_id, m.title, s.votes, s.mean_rating, s.min_rating, s.max_rating, s.stddev_rating
FROM stats s LEFT JOIN clean_movies m USING (movie_id)
"""

_POPULARITY_CTE = f"""
{_SILVER},
pop AS (
  SELECT r.movie_id, m.title, m.genres,
         {_round('avg(CAST(r.rating AS DOUBLE))', 2)} AS mean_rating,
         count(*) AS votes, count(DISTINCT r.user_id) AS raters, count(*) AS popularity
  FROM clean_ratings r LEFT JOIN clean_movies m USING (movie_id)
  GROUP BY r.movie_id, m.title, m.genres
)
"""

MOVIE_POPULARITY_SQL = f"""
{_POPULARITY_CTE}
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, genres, mean_rating, votes, raters, popularity
FROM pop
"""

TOP_MOVIES_PER_GENRE_SQL = f"""
{_POPULARITY_CTE},
tokens AS (SELECT movie_id, title, mean_rating, votes, unnest(string_split(genres, '|')) AS genre
           FROM pop WHERE genres IS NOT NULL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, votes DESC, movie_id) AS rn
             FROM tokens)
SELECT genre, CAST(rn AS INTEGER) AS rank, title, mean_rating, votes, movie_id FROM numbered WHERE rn <= 5
"""

MOVIE_GENRES_SQL = f"""
WITH clean_movies AS ({CLEAN_MOVIES_SQL})
SELECT movie_id, CAST(g.pos AS INTEGER) AS position, g.genre
FROM clean_movies,
     LATERAL (SELECT unnest(string_split(genres, '|')) AS genre,
                     generate_subscripts(string_split(genres, '|'), 1) AS pos) g
"""

GENRE_POPULARITY_SQL = f"""
{_SILVER},
pairs AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM clean_movies)
SELECT p.genre, count(*) AS votes, count(DISTINCT r.movie_id) AS movies,
       count(DISTINCT r.user_id) AS raters, avg(CAST(r.rating AS DOUBLE)) AS mean_rating
FROM clean_ratings r JOIN pairs p USING (movie_id)
GROUP BY p.genre
"""

USER_RATING_STATS_SQL = f"""
WITH clean_ratings AS ({CLEAN_RATINGS_SQL})
SELECT user_id, count(*) AS votes, avg(CAST(rating AS DOUBLE)) AS mean_rating,
       CAST(min(rating) AS DOUBLE) AS min_rating, CAST(max(rating) AS DOUBLE) AS max_rating,
       stddev_samp(CAST(rating AS DOUBLE)) AS stddev_rating
FROM clean_ratings GROUP BY user_id
"""

MOVIE_VOTE_COUNTS_SQL = f"""
WITH clean_ratings AS ({CLEAN_RATINGS_SQL})
SELECT CAST(row_number() OVER (ORDER BY count(rating) DESC, movie_id) AS INTEGER) AS rank,
       movie_id, count(rating) AS votes
FROM clean_ratings GROUP BY movie_id
"""

RATING_KEY_SKEW_SQL = """
WITH c AS (SELECT movie_id, count(*) AS rows FROM ratings GROUP BY movie_id),
t AS (SELECT sum(rows) AS total, count(*) AS keys FROM c)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, movie_id ASC NULLS LAST) AS INTEGER) AS rank,
       movie_id, rows, rows / total AS share, rows / (total / keys) AS ratio_to_mean
FROM c, t
ORDER BY rows DESC, movie_id ASC NULLS LAST
LIMIT 20
"""

SALTED_RATINGS_MOVIES_JOIN_SQL = f"""
WITH clean_movies AS ({CLEAN_MOVIES_SQL})
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title, m.genres
FROM ratings r LEFT JOIN clean_movies m USING (movie_id)
"""

RATINGS_SILVER_BY_YEAR_SQL = f"""
WITH clean_ratings AS ({CLEAN_RATINGS_SQL})
SELECT user_id, movie_id, rating, rated_at,
       CAST(year(make_timestamp(rated_at * 1000000)) AS INTEGER) AS year
FROM clean_ratings
"""

PROFILE_RATING_COLUMNS_SQL = """
WITH r AS (SELECT user_id, movie_id, rating, rated_at,
                  CASE WHEN isnan(rating) THEN NULL ELSE CAST(rating AS DOUBLE) END AS rating_v
           FROM ratings)
SELECT 'user_id' AS column_name, 'int' AS column_type, count(user_id) AS non_null,
       count(*) - count(user_id) AS nulls, avg(user_id) AS mean, stddev_samp(user_id) AS stddev,
       CAST(min(user_id) AS DOUBLE) AS min_value, CAST(max(user_id) AS DOUBLE) AS max_value FROM r
UNION ALL
SELECT 'movie_id', 'int', count(movie_id), count(*) - count(movie_id), avg(movie_id), stddev_samp(movie_id),
       CAST(min(movie_id) AS DOUBLE), CAST(max(movie_id) AS DOUBLE) FROM r
UNION ALL
SELECT 'rating', 'float', count(rating), count(*) - count(rating), avg(rating_v), stddev_samp(rating_v),
       min(rating_v), max(rating_v) FROM r
UNION ALL
SELECT 'rated_at', 'bigint', count(rated_at), count(*) - count(rated_at), avg(CAST(rated_at AS DOUBLE)),
       stddev_samp(CAST(rated_at AS DOUBLE)), CAST(min(rated_at) AS DOUBLE), CAST(max(rated_at) AS DOUBLE) FROM r
"""

RATING_BAND_VARIANTS_SQL = f"""
WITH clean_ratings AS ({CLEAN_RATINGS_SQL}),
b AS (SELECT user_id, movie_id, rating,
             CASE WHEN rating < 2.5 THEN 'low' WHEN rating < 4.0 THEN 'medium' ELSE 'high' END AS band
      FROM clean_ratings)
SELECT v.variant, b.user_id, b.movie_id, b.rating, b.band
FROM b, (VALUES ('native'), ('udf'), ('vectorized')) v(variant)
"""

USER_GENRE_AFFINITY_SQL = f"""
{_SILVER},
pairs AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM clean_movies),
totals AS (SELECT user_id, count(*) AS total FROM clean_ratings WHERE movie_id IN (SELECT movie_id FROM clean_movies)
           GROUP BY user_id)
SELECT r.user_id, p.genre, count(*) AS ratings, count(*) / any_value(t.total) AS share,
       avg(CAST(r.rating AS DOUBLE)) AS mean_rating
FROM clean_ratings r JOIN pairs p USING (movie_id) JOIN totals t USING (user_id)
GROUP BY r.user_id, p.genre
"""

MOVIE_RATING_TREND_SQL = f"""
SELECT movie_id, CAST(year(make_timestamp(rated_at * 1000000)) AS INT) AS year,
       count(*) AS votes, avg(CAST(rating AS DOUBLE)) AS mean_rating
FROM ({CLEAN_RATINGS_SQL}) GROUP BY ALL
"""

RATER_COHORT_RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT user_id, CAST(year(make_timestamp(rated_at * 1000000)) AS INT) AS y FROM ({CLEAN_RATINGS_SQL})),
     began AS (SELECT user_id, min(y) AS cohort FROM active GROUP BY user_id),
     sizes AS (SELECT cohort, count(*) AS cohort_users FROM began GROUP BY cohort)
SELECT cohort, y - cohort AS years_since, any_value(cohort_users) AS cohort_users, count(*) AS active_users,
       count(*) / any_value(cohort_users) AS retention
FROM active JOIN began USING (user_id) JOIN sizes USING (cohort) GROUP BY cohort, years_since
"""
