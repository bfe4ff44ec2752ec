"""Serving-side jobs over saved factor tables: scoring, error, top-N and payloads."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank import storage
from cinerank.models import factors, fold_in, persist, recommend
from cinerank.operators import screening
from cinerank.plans import bulk_load, crawl
from cinerank.sources import catalog_tables
from cinerank.sources.tables import read_input

# --- Expected results as DuckDB SQL -------------------------------------------------------------

_MODEL_SIDES_SQL = """
chosen AS (SELECT min(model_name) AS name FROM user_factors),
uf AS (SELECT user_id, features FROM user_factors WHERE model_name = (SELECT name FROM chosen)),
itf AS (SELECT item_id, features FROM item_factors WHERE model_name = (SELECT name FROM chosen))"""

_DOT = "list_dot_product(CAST({a} AS DOUBLE[]), CAST({b} AS DOUBLE[]))"

TOP_N_SQL = _MODEL_SIDES_SQL + """,
scores AS (SELECT uf.user_id, itf.item_id, CAST(""" + _DOT.format(a="uf.features", b="itf.features") + """ AS FLOAT) AS score
           FROM uf, itf),
recs AS (SELECT * FROM (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INTEGER) AS rank,
         item_id, score FROM scores) s WHERE rank <= 10)"""

RECOMMENDATIONS_SQL = "WITH " + TOP_N_SQL + " SELECT * FROM recs"

RECOMMENDED_IDS_SQL = "WITH " + TOP_N_SQL + """
SELECT q.user_id, coalesce(l.item_ids, []) AS item_ids
FROM (SELECT DISTINCT user_id FROM user_factors) q
LEFT JOIN (SELECT user_id, list(item_id ORDER BY rank) AS item_ids FROM recs GROUP BY user_id) l USING (user_id)"""

RECOMMENDED_TITLES_SQL = "WITH " + TOP_N_SQL + "," + crawl.COMBINED_CATALOG_SQL + """
SELECT recs.user_id, recs.rank, combined.m_id, combined.m_title
FROM recs JOIN combined ON combined.m_id = recs.item_id"""

RECOMMENDATION_PAYLOADS_SQL = "WITH " + TOP_N_SQL + "," + crawl.COMBINED_CATALOG_SQL + """,
titled AS (SELECT recs.user_id, recs.rank, combined.m_id, combined.m_title
           FROM recs JOIN combined ON combined.m_id = recs.item_id)
SELECT uf.user_id, coalesce(p.payload, '[]') AS payload
FROM uf LEFT JOIN (
  SELECT user_id, CAST(to_json(list(struct_pack(m_id := m_id, m_title := m_title) ORDER BY rank)) AS VARCHAR) AS payload
  FROM titled GROUP BY user_id) p USING (user_id)"""

PREDICTIONS_SQL = "WITH " + bulk_load.RATINGS_TABLE_SQL + "," + _MODEL_SIDES_SQL + """
SELECT r.rating_id, r.user_id, r.m_id, r.rating,
       CASE WHEN uf.user_id IS NOT NULL AND itf.item_id IS NOT NULL
            THEN CAST(""" + _DOT.format(a="uf.features", b="itf.features") + """ AS FLOAT)
            ELSE CAST('NaN' AS FLOAT) END AS prediction
FROM ratings r LEFT JOIN uf ON uf.user_id = r.user_id LEFT JOIN itf ON itf.item_id = r.m_id
WHERE r.user_id IS NOT NULL AND r.m_id IS NOT NULL"""

MODEL_RMSE_SQL = "WITH " + bulk_load.RATINGS_TABLE_SQL + """,
e AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND m_id IS NOT NULL AND rating IS NOT NULL),
sc AS (SELECT u.model_name, count(*) AS n_scored,
              sqrt(avg(power(e.rating - """ + _DOT.format(a="u.features", b="i.features") + """, 2))) AS rmse
       FROM e JOIN user_factors u ON u.user_id = e.user_id
              JOIN item_factors i ON i.model_name = u.model_name AND i.item_id = e.m_id
       GROUP BY u.model_name)
SELECT m.model_name, coalesce(sc.n_scored, 0) AS n_scored,
       (SELECT count(*) FROM e) - coalesce(sc.n_scored, 0) AS n_cold, sc.rmse
FROM (SELECT DISTINCT model_name FROM user_factors) m LEFT JOIN sc USING (model_name)"""

FACTOR_SUMMARY_SQL = """
WITH us AS (SELECT model_name, max(len(features)) AS urank, count(*) AS n_users, min(user_id) AS first_user,
                   arg_min(features, user_id) AS first_user_features FROM user_factors GROUP BY model_name),
     its AS (SELECT model_name, max(len(features)) AS irank, count(*) AS n_items, min(item_id) AS first_item,
                    arg_min(features, item_id) AS first_item_features FROM item_factors GROUP BY model_name)
SELECT model_name, CAST(coalesce(urank, irank) AS INTEGER) AS rank, coalesce(n_users, 0) AS n_users,
       coalesce(n_items, 0) AS n_items, first_user, first_user_features, first_item, first_item_features
FROM us FULL JOIN its USING (model_name)"""

SAVED_FACTORS_SQL = "WITH " + _MODEL_SIDES_SQL + """
SELECT 'user' AS side, user_id AS id, features FROM uf
UNION ALL SELECT 'item', item_id, features FROM itf"""


# --- Helpers -------------------------------------------------------------------------------

def _factor_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "user_factors"), read_input(spark, data_dir, "item_factors")


def default_model_name(spark: SparkSession, data_dir: str) -> str | None:
    """The first saved model by name (one scalar aggregate)."""
    return read_input(spark, data_dir, "user_factors", ["model_name"]).agg(F.min("model_name")).first()[0]


def model_date(model_name: str) -> dt.date | None:
    """The date encoded in a ``prefix_Y_M_D`` model name, if any."""
    m = re.search(r"_(\d{4})_(\d{1,2})_(\d{1,2})$", model_name or "")
    return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3))) if m else None


def _sides(spark: SparkSession, data_dir: str, model_name: str | None) -> tuple[DataFrame, DataFrame, str]:
    name = model_name or default_model_name(spark, data_dir)
    uf, itf = _factor_tables(spark, data_dir)
    users, items = factors.model_sides(uf, itf, name)
    return users, items, name


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and titles of the combined catalog, written first: AQE then splits a movie that most users are given."""
    return storage.materialize(crawl.combined_movies(spark, data_dir).select("m_id", "m_title"), "movie_titles")


# --- Jobs ------------------------------------------------------------------------------------

def predict_ratings(spark: SparkSession, data_dir: str, model_name: str | None = None) -> DataFrame:
    """Every loaded rating with a known user and movie, scored by one saved model (NaN if cold)."""
    users, items, _ = _sides(spark, data_dir, model_name)
    ratings = bulk_load.ratings_from_exports(spark, data_dir).where(
        F.col("user_id").isNotNull() & F.col("m_id").isNotNull()
    )
    return factors.predict(ratings, users, items)


def model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of each saved model on the loaded ratings; cold-start rows counted apart."""
    uf, itf = _factor_tables(spark, data_dir)
    rated = storage.materialize(bulk_load.ratings_from_exports(spark, data_dir).where(
        F.col("user_id").isNotNull() & F.col("m_id").isNotNull() & F.col("rating").isNotNull()
    ), "rated")
    total = rated.count()
    u = uf.select("model_name", "user_id", F.col("features").alias("uf"))
    i = itf.select("model_name", F.col("item_id").alias("m_id"), F.col("features").alias("if"))
    scored = rated.select("user_id", "m_id", "rating").join(u, "user_id").join(i, ["model_name", "m_id"])
    err = F.col("rating").cast("double") - factors.dot(F.col("uf"), F.col("if"))
    per_model = scored.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse")
    )
    models = uf.select("model_name").distinct()
    n_scored = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return models.join(per_model, "model_name", "left").select(
        "model_name", n_scored.alias("n_scored"), (F.lit(total) - n_scored).alias("n_cold"), "rmse"
    )


def recommend_for_users(spark: SparkSession, data_dir: str, model_name: str | None = None, n: int = 10) -> DataFrame:
    """Top-N movies per user of a saved model, loaded by name from the factor tables."""
    users, items, _ = _sides(spark, data_dir, model_name)
    return recommend.recommend_top_n(users, items, n)


def recommend_item_ids(spark: SparkSession, data_dir: str, model_name: str | None = None, n: int = 10,
                       requested: DataFrame | None = None) -> DataFrame:
    """Ranked item ids per requested user; unknown users get an empty list.

    Without ``requested``, every user id of any saved model is requested, so
    some are unknown to the chosen model.
    """
    users, items, _ = _sides(spark, data_dir, model_name)
    if requested is None:
        requested = read_input(spark, data_dir, "user_factors", ["user_id"])
    asked = users.join(requested.select(F.col("user_id").alias("id")).distinct(), "id", "left_semi")
    ids = recommend.ranked_item_ids(recommend.recommend_top_n(asked, items, n))
    return requested.select("user_id").distinct().join(ids, "user_id", "left").select(
        "user_id", F.coalesce(F.col("item_ids"), F.array().cast("array<int>")).alias("item_ids")
    )


def publish_factors(users: DataFrame, items: DataFrame, table: str, buckets: int = 64,
                    location: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Publish a model's factors as the catalog tables ``<table>_users`` and ``<table>_items``, bucketed by id."""
    return tuple(
        catalog_tables.publish_bucketed(side.select("id", "features"), f"{table}_{name}", "id", buckets, location)
        for name, side in (("users", users), ("items", items))
    )


def item_ids_for(spark: SparkSession, table: str, user_ids: list[int], n: int = 10) -> DataFrame:
    """Ranked item ids for the few users of one page request, from factors that ``publish_factors`` published.

    Only the buckets of those users are read.  Unknown users get an empty list,
    repeated ids one row.
    """
    asked = spark.createDataFrame([(u,) for u in sorted(set(user_ids))], "user_id int")
    # The ids are a filter of the scan: a join would read the factors of all users.
    known = spark.table(f"{table}_users").where(F.col("id").isin(*set(user_ids)))
    ids = recommend.ranked_item_ids(recommend.recommend_top_n(known, spark.table(f"{table}_items"), n))
    return asked.join(ids, "user_id", "left").select("user_id", F.coalesce("item_ids", F.array().cast("array<int>")).alias("item_ids"))


def recommended_movies(spark: SparkSession, data_dir: str, model_name: str | None = None, n: int = 10) -> DataFrame:
    """Recommended titles per user, ranks kept; ids missing from the catalog vanish."""
    users, items, _ = _sides(spark, data_dir, model_name)
    recs = recommend.recommend_top_n(users, items, n)
    return recommend.recommended_titles(recs, _titles(spark, data_dir))


def recommendation_payloads(spark: SparkSession, data_dir: str, model_name: str | None = None,
                            n: int = 10) -> DataFrame:
    """Per user of the model, the JSON array of recommended ``{m_id, m_title}`` objects."""
    users, items, _ = _sides(spark, data_dir, model_name)
    titled = recommend.recommended_titles(recommend.recommend_top_n(users, items, n),
                                          _titles(spark, data_dir))
    return recommend.title_payloads(users, titled)


def factor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved model: rank, factor counts and the factors of the smallest ids."""
    uf, itf = _factor_tables(spark, data_dir)
    us = uf.groupBy("model_name").agg(
        F.max(F.size("features")).alias("urank"), F.count(F.lit(1)).alias("n_users"),
        F.min("user_id").alias("first_user"), F.min_by("features", "user_id").alias("first_user_features"),
    )
    its = itf.groupBy("model_name").agg(
        F.max(F.size("features")).alias("irank"), F.count(F.lit(1)).alias("n_items"),
        F.min("item_id").alias("first_item"), F.min_by("features", "item_id").alias("first_item_features"),
    )
    return us.join(its, "model_name", "full").select(
        "model_name",
        F.coalesce("urank", "irank").cast("int").alias("rank"),
        F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"),
        F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
        "first_user", "first_user_features", "first_item", "first_item_features",
    )


def save_and_load_model(spark: SparkSession, data_dir: str, model_name: str | None = None,
                        prefix: str = "als_model", date: dt.date | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Save a model's factors under ``prefix_Y_M_D`` and load the model for that date back."""
    users, items, name = _sides(spark, data_dir, model_name)
    date = date or model_date(name) or dt.date.today()
    rank = users.select(F.max(F.size("features"))).first()[0] or 0
    models_root = f"{storage.dataset_root(spark, data_dir, out_dir)}/models"
    persist.save_factors(spark, users, items, rank, persist.model_path(models_root, persist.dated_model_name(prefix, date)))
    model = persist.load_dated_model(models_root, prefix, date)
    return model.userFactors.select(F.lit("user").alias("side"), "id", "features").unionByName(
        model.itemFactors.select(F.lit("item").alias("side"), "id", "features")
    )


def similar_movies(spark: SparkSession, data_dir: str, model_name: str = "als_model_2020_12_14", n: int = 10) -> DataFrame:
    """For every movie of a saved model, the ``n`` movies whose factors point most nearly the same way."""
    _, items, _ = _sides(spark, data_dir, model_name)
    similar = recommend.similar_items(items, n)
    titles = _titles(spark, data_dir).select(F.col("m_id").alias("similar_id"), F.col("m_title").alias("similar_title"))
    return similar.join(titles, "similar_id").select(F.col("item_id").cast("long").alias("m_id"), "rank", "similar_id", "similar_title", "similarity")


def recommend_for_new_users(spark: SparkSession, data_dir: str, model_name: str = "als_model_2020_12_14", reg_param: float = 0.1, n: int = 10,
                            min_count: int = screening.DEFAULT_MIN_USER) -> DataFrame:
    """Top-N movies for active users whom a saved model lacks, from their ratings, without training again."""
    users, items, _ = _sides(spark, data_dir, model_name)
    ratings = bulk_load.ratings_from_exports(spark, data_dir, materialize=True)
    known = users.select(F.col("id").alias("user_id"))
    new = storage.materialize(screening.active_users(ratings, min_count).select("user_id").join(known, "user_id", "left_anti"), "new_users")
    rated = ratings.where("rating IS NOT NULL").join(new, "user_id", "left_semi")
    vectors = storage.materialize(fold_in.fold_in_users(rated, items, reg_param), "new_user_factors")
    best = recommend.recommend_top_n(vectors, items, n, scores=recommend.exact_dot_scores)
    titled = best.join(_titles(spark, data_dir), F.col("item_id") == F.col("m_id"))
    return titled.select("user_id", "rank", "m_id", "m_title", "score")
