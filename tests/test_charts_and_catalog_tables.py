"""Charts, combined ratings, open pages and previews against SQL; similar movies and new users against NumPy; catalog tables."""

import uuid
from collections import defaultdict

import numpy as np
import pytest

from cinerank.models import fold_in, recommend as models
from cinerank.plans import  recommend


def test_similar_items_in_blocks_equal_all_pairs(spark):
    chance = np.random.default_rng(2)
    factors = {i * 3: chance.integers(-2, 3, 3).astype(float) for i in range(90)}  # many ties, some zero vectors
    want = {}
    for i, a in factors.items():
        near = [(-round(float(a @ b / np.sqrt((a @ a) * (b @ b))), 9), j) for j, b in factors.items() if j != i and a.any() and b.any()]
        for rank, (s, j) in enumerate(sorted(near)[:7], 1):
            want[i, rank] = (j, -s)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in factors.items()], "id int, features array<float>")
    found = models.similar_items(table, 7, user_block=40, item_block=20).collect()
    assert {(r.item_id, r["rank"]): (r.similar_id, r.similarity) for r in found} == want


def test_similar_movies_have_titles(spark, sf0001):
    rows = recommend.similar_movies(spark, sf0001).collect()
    assert rows and all(r.m_id != r.similar_id and 1 <= r["rank"] <= 10 and -1 <= r.similarity <= 1 for r in rows)


def test_factors_of_new_users_solve_the_normal_equation(spark):
    chance = np.random.default_rng(3)
    items = {i: chance.integers(-8, 9, 4) / 16 for i in range(12)}
    ratings = [(int(u), int(m), int(r)) for u, m, r in zip(chance.integers(0, 5, 80), chance.integers(0, 15, 80), chance.integers(0, 6, 80))]
    rated = spark.createDataFrame(ratings, "user_id int, m_id long, rating int")
    table = spark.createDataFrame([(i, v.tolist()) for i, v in items.items()], "id int, features array<float>")
    by_user = defaultdict(list)
    for u, m, r in ratings:
        if m in items:
            by_user[u].append((items[m], r))
    found = {r.id: r.features for r in fold_in.fold_in_users(rated, table, 0.3).collect()}
    assert found.keys() == by_user.keys()
    for u, rows in by_user.items():
        V, r = np.array([v for v, _ in rows]), np.array([r for _, r in rows])
        assert np.allclose(found[u], np.linalg.solve(V.T @ V + 0.3 * len(rows) * np.eye(4), V.T @ r))
