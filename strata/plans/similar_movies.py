"""Who liked this also liked: for each well-liked movie, the movies that share most of its fans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.overlaps import shared_members
from strata.operators.ranking import top_k_per_group
from strata.plans.ratings import CLEAN_MOVIES_SQL, CLEAN_RATINGS_SQL, clean_movies, clean_ratings
from strata.sources.files import read_table

LIKED_FROM, MIN_FANS, NEIGHBOURS = 4.0, 20, 10


def movies_liked_together(ratings: DataFrame, movies: DataFrame, k: int = NEIGHBOURS, min_fans: int = MIN_FANS, active_from: int = 1_000) -> DataFrame:
    """The ``k`` movies that share most fans with each movie, from silver ratings and movies.

    Fans rate a movie 4.0 or higher; movies with fewer than ``min_fans`` take no part. Similarity is
    the share of the two movies' fans that like both; equal ones are ranked by number of common
    fans, then by id. All pairs with a common fan are compared.
    """
    likes = ratings.where(F.col("rating") >= LIKED_FROM).select("user_id", "movie_id")
    fans = likes.groupBy("movie_id").agg(F.count("*").alias("fans")).where(F.col("fans") >= min_fans)
    shared = shared_members(likes.join(fans, "movie_id", "left_semi"), "user_id", "movie_id", active_from)
    one, other = (fans.select(F.col("movie_id").alias(name), F.col("fans").alias(f"fans_{name}")) for name in "ab")
    similarity = F.col("shared") / (F.col("fans_a") + F.col("fans_b") - F.col("shared"))
    pairs = shared.join(one, "a").join(other, "b").select("a", "b", F.col("shared").alias("liked_both"), similarity.alias("similarity"))
    both = F.explode(F.array(F.struct(F.col("a").alias("movie_id"), F.col("b").alias("other_movie_id")), F.struct(F.col("b").alias("movie_id"), F.col("a").alias("other_movie_id"))))
    directed = pairs.select(both.alias("pair"), "liked_both", "similarity").select("pair.*", "liked_both", "similarity")
    best = top_k_per_group(directed, ["movie_id"], [F.desc("similarity"), F.desc("liked_both"), F.asc("other_movie_id")], k)
    titles = movies.select(F.col("movie_id").alias("other_movie_id"), F.col("title").alias("other_title"))
    return best.join(titles, "other_movie_id", "left").select("movie_id", "rank", "other_movie_id", "other_title", "liked_both", "similarity")


def run_movies_liked_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_liked_together(clean_ratings(read_table(spark, tables_dir, "ratings")), clean_movies(read_table(spark, tables_dir, "movies")))


MOVIES_LIKED_TOGETHER_SQL = f"""
WITH likes AS (SELECT user_id, movie_id FROM ({CLEAN_RATINGS_SQL}) WHERE rating >= 4.0),
fans AS (SELECT movie_id, count(*) AS n FROM likes GROUP BY movie_id HAVING count(*) >= 20),
pairs AS (
  SELECT x.movie_id, y.movie_id AS other_movie_id, count(*) AS liked_both
  FROM likes x JOIN likes y ON x.user_id = y.user_id AND x.movie_id <> y.movie_id GROUP BY 1, 2
), scored AS (
  SELECT p.*, p.liked_both / CAST(f.n + g.n - p.liked_both AS DOUBLE) AS similarity
  FROM pairs p JOIN fans f ON f.movie_id = p.movie_id JOIN fans g ON g.movie_id = p.other_movie_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, liked_both DESC, other_movie_id) AS rank FROM scored
)
SELECT r.movie_id, CAST(r.rank AS INT) AS rank, r.other_movie_id, m.title AS other_title, r.liked_both, r.similarity
FROM ranked r LEFT JOIN ({CLEAN_MOVIES_SQL}) m ON m.movie_id = r.other_movie_id WHERE r.rank <= 10
"""
