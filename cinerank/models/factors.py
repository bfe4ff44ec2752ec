"""Scoring with factor tables (``id INT, features ARRAY<FLOAT>`` per side)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Dot product of two float arrays, accumulated in double precision."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def model_sides(user_factors: DataFrame, item_factors: DataFrame, model_name: str) -> tuple[DataFrame, DataFrame]:
    """The ``(users, items)`` factor tables of one model as ``id, features``."""
    users = user_factors.where(F.col("model_name") == model_name).select(F.col("user_id").alias("id"), "features")
    items = item_factors.where(F.col("model_name") == model_name).select(F.col("item_id").alias("id"), "features")
    return users, items


def predict(pairs: DataFrame, users: DataFrame, items: DataFrame, user_col: str = "user_id",
            item_col: str = "m_id") -> DataFrame:
    """Add ``prediction`` (FLOAT): the dot product of the pair's factors, NaN on a cold start.

    Two left joins on the factor tables; AQE turns them into broadcast joins
    when a factor table turns out small, and splits skewed partitions otherwise.
    """
    u = users.select(F.col("id").alias("_uid"), F.col("features").alias("_uf"))
    i = items.select(F.col("id").alias("_iid"), F.col("features").alias("_if"))
    joined = pairs.join(u, F.col(user_col) == F.col("_uid"), "left").join(i, F.col(item_col) == F.col("_iid"), "left")
    score = F.when(F.col("_uf").isNotNull() & F.col("_if").isNotNull(), dot(F.col("_uf"), F.col("_if")))
    prediction = F.coalesce(score.cast("float"), F.lit(float("nan")).cast("float"))
    return joined.select(*pairs.columns, prediction.alias("prediction"))


def error_summary(scored: DataFrame, rating_col: str = "rating", prediction_col: str = "prediction") -> DataFrame:
    """One row: ``n_scored`` (finite predictions), ``n_cold`` (NaN) and ``rmse`` over the scored rows."""
    pred = F.col(prediction_col)
    is_cold = F.isnan(pred)
    err = F.col(rating_col).cast("double") - pred.cast("double")
    return scored.agg(
        F.count(F.when(~is_cold, 1)).alias("n_scored"),
        F.count(F.when(is_cold, 1)).alias("n_cold"),
        F.sqrt(F.avg(F.when(~is_cold, err * err))).alias("rmse"),
    )
