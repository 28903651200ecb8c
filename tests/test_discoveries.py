"""Searches for similar movies and black spots, survival curves, rejected lines and live tables.

Where a search has a plain definition it is compared with brute force. All inputs but the accident and rating tables are made up.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from strata.operators.overlaps import shared_members
from strata.plans.similar_movies import MOVIES_LIKED_TOGETHER_SQL, movies_liked_together, run_movies_liked_together
from strata.plans.ratings import clean_movies, clean_ratings
from strata.sources import schemas
from strata.sources.files import load_checked_csv, read_table
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("active_from", [1, 4, 1000])
def test_shared_members_match_brute_force(spark, active_from):
    rng = random.Random(active_from)
    sets = {owner: set(rng.sample(range(300), rng.randint(1, 200))) for owner in range(25)}
    rows = [(member, owner) for owner, members in sets.items() for member in members] + [(None, 1), (1, None)]
    found = shared_members(spark.createDataFrame(rows, "member int, owner int"), "member", "owner", active_from).collect()
    assert {(r.a, r.b): r.shared for r in found} == {(a, b): len(sets[a] & sets[b]) for a in sets for b in sets if a < b and sets[a] & sets[b]}


def test_movies_liked_together(spark, tables):
    assert_same_rows(run_movies_liked_together(spark, tables), duck(tables, MOVIES_LIKED_TOGETHER_SQL))
    ratings, movies = clean_ratings(read_table(spark, tables, "ratings")), clean_movies(read_table(spark, tables, "movies"))
    assert_same_rows(movies_liked_together(ratings, movies, active_from=5), duck(tables, MOVIES_LIKED_TOGETHER_SQL))


def metres(a: tuple, b: tuple) -> float:
    (lat, lon), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def plain_spots(accidents: dict[int, tuple], harm: dict[int, Counter]) -> dict[int, tuple]:
    near = {a: [b for b in accidents if metres(accidents[a], accidents[b]) <= 500] for a in accidents}
    dense = {a for a in accidents if len(near[a]) >= 3}
    spot = {}
    for start in sorted(dense):
        todo = [] if start in spot else [start]
        while todo:
            a = todo.pop()
            if a not in spot:
                spot[a] = start
                todo += [b for b in near[a] if b in dense]
    for a in accidents.keys() - dense:
        cores = [b for b in near[a] if b in dense]
        if cores:
            spot[a] = spot[min(cores, key=lambda b: (metres(accidents[a], accidents[b]), b))]
    members: dict[int, list] = {}
    for a, name in spot.items():
        members.setdefault(name, []).append(a)
    return {
        name: (len(m), sum(harm[a][2] for a in m), sum(harm[a][2] + harm[a][3] for a in m),
               pytest.approx(sum(accidents[a][0] for a in m) / len(m)), pytest.approx(sum(accidents[a][1] for a in m) / len(m)))
        for name, m in members.items()
    }


def test_lines_that_do_not_fit_are_kept_apart(spark, tmp_path):
    lines = ["1,2,3.5,4", "1,x,3.5,4", "1,2,3.5", "1,2,3.5,4,5", ",,,", "1,2,NaN,4", '"1",2,"3,5",4', "1,2,3.5,99999999999999999999"]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text("\n".join(["user_id,movie_id,rating,rated_at", *lines]))
    accepted, rejected = load_checked_csv(spark, f"{tmp_path}/in", schemas.RATINGS, f"{tmp_path}/out")
    assert accepted.count() == 3
    assert {r.line: r.reason for r in rejected.collect()} == {
        lines[1]: "bad field", lines[2]: "field count", lines[3]: "field count", lines[6]: "bad field", lines[7]: "bad field"
    }
    assert rejected.where(F.col("file").endswith("a.csv")).count() == 5
    assert tuple(rejected.where(F.col("line") == lines[1]).select("user_id", "movie_id", "rating", "rated_at").first()) == (1, None, 3.5, 4)
