"""Factors for users whom a model doesn't know, from their ratings and its item factors."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.storage import materialize

# The solver runs in Python workers that may lack this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_in_users(ratings: DataFrame, items: DataFrame, reg_param: float = 0.1) -> DataFrame:
    """``id, features`` (doubles) for every user of ``ratings`` (user_id, m_id, rating) who rated an item with factors.

    One least-squares step of ALS: with V the factors of a user's n rated items and r the
    ratings, u solves (V'V + reg_param * n * I) u = V'r.  Repeated ratings of an item each count;
    they are summed before the shuffle, so a user's group is never larger than the catalog.
    """
    summed = materialize(ratings.groupBy("user_id", "m_id").agg(F.count("*").alias("times"), F.sum("rating").cast("double").alias("total")), "rated_items")
    rated = summed.join(items.select(F.col("id").alias("m_id"), "features"), "m_id").select("user_id", "times", "total", "features")

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        V, times = np.vstack(rows["features"].to_numpy()).astype(np.float64), rows["times"].to_numpy()
        left = (V * times[:, None]).T @ V + reg_param * times.sum() * np.eye(V.shape[1])
        return pd.DataFrame({"id": [int(rows["user_id"].iloc[0])], "features": [np.linalg.solve(left, V.T @ rows["total"].to_numpy())]})

    return rated.groupBy("user_id").applyInPandas(solve, "id int, features array<double>")
