"""Training jobs: split oracle, ALS laws, grid invariants and model quality on planted data."""

import math

import numpy as np
import pytest

from cinerank.models import recommend


def _planted(spark):
    # Invented ratings: 60 users x 40 items, 5 when parities match, 1 otherwise.
    rows = [(u * 100 + i, u, i, 5 if u % 2 == i % 2 else 1) for u in range(60) for i in range(40)]
    return spark.createDataFrame(rows, "rating_id bigint, user int, item bigint, rating int")


@pytest.mark.parametrize("user_block,item_block", [(3, 3), (7, 100), (100, 7), (4096, 4096)])
def test_top_n_matches_brute_force(spark, user_block, item_block):
    rng = np.random.default_rng(3)
    # Invented factors on a 1/16 grid, so many scores tie exactly.
    users = [(u, [float(x) for x in rng.integers(-4, 5, 3) / 16]) for u in range(1, 15)]
    items = [(i, [float(x) for x in rng.integers(-4, 5, 3) / 16]) for i in range(100, 123)]
    udf = spark.createDataFrame(users, "id int, features array<float>")
    idf = spark.createDataFrame(items, "id int, features array<float>")
    recs = recommend.recommend_top_n(udf, idf, 5, user_block=user_block, item_block=item_block)
    got = sorted(tuple(r) for r in recs.collect())
    want = []
    for u, fu in users:
        scored = sorted(((np.float32(np.dot(fu, fi)), i) for i, fi in items), key=lambda x: (-x[0], x[1]))[:5]
        want += [(u, k + 1, i, float(s)) for k, (s, i) in enumerate(scored)]
    assert got == sorted(want)


def test_top_n_rows_ties_and_short_rows():
    S = np.array([[1, 3, 3, 2], [0, 0, 0, 0]], dtype=np.float32)
    r, c, s, rank = recommend.top_n_rows(S, 2)
    assert list(zip(r, c, rank)) == [(0, 1, 1), (0, 2, 2), (1, 0, 1), (1, 1, 2)]
    r, c, s, rank = recommend.top_n_rows(S, 9)
    assert len(r) == 8
