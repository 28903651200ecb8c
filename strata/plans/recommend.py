"""Collaborative filtering on silver ratings with Spark ML's ALS.

The model factors the user x movie rating matrix into rank-10 user and movie vectors
(alternating least squares, distributed by Spark ML). Recommendations are the movies
with the highest predicted rating that the user has not rated yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.ratings import clean_ratings
from strata.sources.files import read_table
from strata.workspace import ensure_checkpoint_dir

RANK = 10
REG_PARAM = 0.1
MAX_ITER = 10
SEED = 42
TOP_K = 10
TRAIN_PERCENT = 80
# Users and movies of a block, and how many of each are scored at a time.
USER_BLOCK, MOVIE_BLOCK = 1 << 14, 1 << 19
USERS_AT_ONCE, MOVIES_AT_ONCE = 512, 4096


def train_als(ratings: DataFrame, rank: int = RANK, reg_param: float = REG_PARAM,
              max_iter: int = MAX_ITER, seed: int = SEED) -> ALSModel:
    ensure_checkpoint_dir(ratings.sparkSession)
    als = ALS(
        userCol="user_id", itemCol="movie_id", ratingCol="rating", rank=rank, regParam=reg_param,
        maxIter=max_iter, seed=seed, coldStartStrategy="drop", nonnegative=False,
    )
    return als.fit(ratings.select("user_id", "movie_id", F.col("rating").cast("float").alias("rating")))


def centred(ratings: DataFrame) -> tuple[DataFrame, float]:
    """Ratings minus their mean, and the mean: factors then explain deviations alone, and a user
    or movie with few ratings is predicted near the mean instead of near 0."""
    mean = ratings.select(F.avg(F.col("rating").cast("double"))).first()[0] or 0.0
    return ratings.withColumn("rating", F.col("rating") - mean), mean


def _packed_users(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The users of a partition as one row: ids, factors, and user and movie of each rating."""
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None or not len(table):
        return
    ids = table["id"].to_numpy().astype(np.int32)
    factors = table["features"].combine_chunks().flatten().to_numpy().astype(np.float32)
    rated = table["rated"].combine_chunks()
    owner = np.repeat(np.arange(len(ids)), rated.value_lengths().to_numpy())
    pairs = np.sort(_pair(owner, rated.flatten().to_numpy()))
    yield pa.RecordBatch.from_pydict({"users": [ids.tobytes()], "user_factors": [factors.tobytes()], "rated": [pairs.tobytes()]})


def _packed_movies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The movies of a partition as one row: ids and factors, the longest factors first."""
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None or not len(table):
        return
    ids = table["id"].to_numpy().astype(np.int32)
    factors = table["features"].combine_chunks().flatten().to_numpy().astype(np.float32).reshape(len(ids), -1)
    order = np.argsort(-np.linalg.norm(factors, axis=1), kind="stable")
    yield pa.RecordBatch.from_pydict({"movies": [ids[order].tobytes()], "movie_factors": [factors[order].tobytes()]})


def _pair(user: np.ndarray, movie: np.ndarray) -> np.ndarray:
    """One number for a user's place in a block and a movie id."""
    return (user.astype(np.int64) << 32) | (movie.astype(np.int64) & 0xFFFFFFFF)


def best_unrated(users: np.ndarray, movies: np.ndarray, ids: np.ndarray, rated: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` best movies of each user that the user hasn't rated.

    ``users`` and ``movies`` are factors, one row each, the longest movies first; ``rated`` has the
    sorted pairs of user and movie. Where a user has fewer movies, the score is minus infinity.

    No score exceeds the product of the two lengths, so a user is done once that product for the
    next movie lies below the user's ``k``-th best score.
    """
    lengths = np.linalg.norm(users, axis=1) * (1 + 1e-5)
    reach = np.linalg.norm(movies, axis=1)
    scores, found = np.full((len(users), k), -np.inf, np.float32), np.zeros((len(users), k), np.int32)
    for first in range(0, len(users), USERS_AT_ONCE):
        open_users = np.arange(first, min(first + USERS_AT_ONCE, len(users)))
        start, step = 0, 64
        while start < len(movies):
            open_users = open_users[lengths[open_users] * reach[start] >= scores[open_users, -1]]
            if not len(open_users):
                break
            part = users[open_users] @ movies[start : start + step].T
            row, column = np.nonzero(part >= scores[open_users, -1][:, None])
            user, movie = open_users[row], ids[start + column]
            if len(rated):
                pair = _pair(user, movie)
                new = rated[np.minimum(np.searchsorted(rated, pair), len(rated) - 1)] != pair
                row, column, user, movie = row[new], column[new], user[new], movie[new]
            if len(user):
                again = np.unique(user)
                user = np.concatenate([np.repeat(again, k), user])
                score = np.concatenate([scores[again].ravel(), part[row, column]])
                movie = np.concatenate([found[again].ravel(), movie])
                order = np.lexsort((movie, -score, user))
                user = user[order]
                top = order[np.arange(len(user)) - np.searchsorted(user, user) < k]
                scores[again], found[again] = score[top].reshape(-1, k), movie[top].reshape(-1, k)
            start, step = start + step, min(2 * step, MOVIES_AT_ONCE)
    return scores, found


def recommend_unseen(model: ALSModel, ratings: DataFrame, k: int = TOP_K, mean: float = 0.0) -> DataFrame:
    """Top ``k`` unrated movies per user by predicted rating (ties by movie id).

    ``mean`` is what was taken off the ratings that the model was trained on.

    Users and movies are packed into blocks of bounded size, and each block of users meets each
    block of movies in a task of its own. It returns at most ``k`` movies a user, so what is
    shuffled grows with the users, not with users times movies. The result is exact: no user
    gets fewer than ``k`` movies while unrated ones remain.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    rated = ratings.groupBy(F.col("user_id").alias("id")).agg(F.collect_list("movie_id").alias("rated"))

    def blocks(factors: DataFrame, most: int) -> int:
        return max(1, -(-factors.count() // most))

    users = model.userFactors.join(rated, "id").repartition(blocks(model.userFactors, USER_BLOCK), "id")
    users = users.mapInArrow(_packed_users, "users binary, user_factors binary, rated binary").checkpoint()
    movies = model.itemFactors.repartition(blocks(model.itemFactors, MOVIE_BLOCK), "id")
    movies = movies.mapInArrow(_packed_movies, "movies binary, movie_factors binary").checkpoint()

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = {name: batch.column(name)[row].as_buffer() for name in batch.schema.names}
                user_ids, movie_ids = (np.frombuffer(block[name], np.int32) for name in ("users", "movies"))
                scores, found = best_unrated(
                    np.frombuffer(block["user_factors"], np.float32).reshape(len(user_ids), -1),
                    np.frombuffer(block["movie_factors"], np.float32).reshape(len(movie_ids), -1),
                    movie_ids, np.frombuffer(block["rated"], np.int64), k,
                )
                real = np.isfinite(scores)
                ends = np.concatenate([[0], np.cumsum(real.sum(axis=1))])
                movie = pa.StructArray.from_arrays([pa.array(-scores[real]), pa.array(found[real])], ["below", "movie_id"])
                yield pa.RecordBatch.from_pydict({"user_id": user_ids, "best": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), movie)})

    # ``below`` is the negative score, so that the best movies sort first.
    found = users.crossJoin(movies).mapInArrow(best, "user_id int, best array<struct<below: float, movie_id: int>>")
    ranked = found.groupBy("user_id").agg(F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best"))
    return ranked.select("user_id", F.posexplode("best").alias("place", "movie")).select(
        "user_id", (F.col("place") + 1).alias("slot"), "movie.movie_id", (mean - F.col("movie.below")).cast("float").alias("score")
    )


def holdout_split(ratings: DataFrame, train_percent: int = TRAIN_PERCENT) -> tuple[DataFrame, DataFrame]:
    """Deterministic split on a hash of (user_id, movie_id): same pairs on every run."""
    bucket = F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(100))
    return ratings.where(bucket < train_percent), ratings.where(bucket >= train_percent)


def holdout_rmse(ratings: DataFrame) -> DataFrame:
    """Train on ~80 % of the pairs; RMSE on the rest (pairs with an unseen user or movie
    dropped), next to the RMSE of always predicting the training mean."""
    train, test = holdout_split(ratings)
    deviations, train_mean = centred(train)
    model = train_als(deviations)
    predicted = model.transform(test.select("user_id", "movie_id", "rating"))
    err = F.col("prediction").cast("double") + train_mean - F.col("rating").cast("double")
    base = train_mean - F.col("rating").cast("double")
    return predicted.agg(
        F.count(F.lit(1)).cast("bigint").alias("test_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sqrt(F.avg(base * base)).alias("baseline_rmse"),
    )


def run_als_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings = clean_ratings(read_table(spark, tables_dir, "ratings"))
    deviations, mean = centred(ratings)
    return recommend_unseen(train_als(deviations), ratings, mean=mean)


def run_als_holdout_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdout_rmse(clean_ratings(read_table(spark, tables_dir, "ratings")))
