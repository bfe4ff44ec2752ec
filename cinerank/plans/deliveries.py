"""Load deliveries of CSV exports: many whole files, or one file too large for a row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank import storage
from cinerank.functions import markup
from cinerank.operators import ingest, merge
from cinerank.operators.keys import first_row_per_key
from cinerank.plans import bulk_load
from cinerank.sources import files
from cinerank.sources.tables import read_input

#: Columns read from each export, and those that must be whole numbers; a rating may be missing.
EXPORT_COLUMNS = {
    "users": ["USER_MD5", "USER_NICKNAME"],
    "ratings": ["RATING_ID", "USER_MD5", "MOVIE_ID", "RATING"],
    "movies": ["MOVIE_ID", "NAME"],
}


def _checked(delivery: DataFrame, kind: str) -> DataFrame:
    """Records of one export in order (``row_no``), with the reason why a record can't be loaded."""
    columns = EXPORT_COLUMNS[kind]
    records = files.csv_records(delivery.where(F.col("kind") == kind), columns)
    reason = F.when(F.col("n_fields") != F.col("n_columns"), "field_count")
    for name in ("RATING_ID", "MOVIE_ID"):
        if name in columns:
            reason = reason.when(~F.coalesce(markup.all_digits(F.col(name)) & F.col(name).try_cast("bigint").isNotNull(), F.lit(False)), name.lower())
    if "RATING" in columns:
        reason = reason.when(F.col("RATING").isNotNull() & ~(markup.all_digits(F.col("RATING")) & F.col("RATING").try_cast("int").isNotNull()), "rating")
    row_no = F.shiftleft("file_id", 31) + F.col("record")
    return records.select("file_id", "record", row_no.alias("row_no"), reason.alias("reason"), *columns)


def load_export_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load delivered CSV files into users, ratings and movies tables; one row per loaded rating, with names.

    Quoted fields may hold commas, quotes and line feeds.  Records with a wrong
    number of fields, an id or a rating that isn't a number go to
    ``quarantine/export_files`` with their file and the reason.  The others load by
    the rules of the bulk load, in order of file and place; of records with one
    rating id the first counts.
    """
    root = f"{storage.dataset_root(spark, data_dir, out_dir)}/delivery"
    delivery = read_input(spark, data_dir, "export_files")
    checked = {kind: storage.materialize(_checked(delivery, kind), f"{kind}_records") for kind in EXPORT_COLUMNS}
    rejects = [df.where("reason IS NOT NULL").select("file_id", "record", F.lit(kind).alias("kind"), "reason") for kind, df in checked.items()]
    storage.write_table(rejects[0].unionByName(rejects[1]).unionByName(rejects[2]), f"{root}/quarantine/export_files")
    good = {kind: df.where("reason IS NULL") for kind, df in checked.items()}

    users = storage.write_table(
        ingest.build_users(good["users"].select("row_no", F.col("USER_MD5").alias("user_md5"), F.col("USER_NICKNAME").alias("user_nickname"))),
        f"{root}/users",
    )
    number = lambda name: F.col(name).cast("bigint").alias(name.lower())
    sent = good["ratings"].select("row_no", number("RATING_ID"), F.col("USER_MD5").alias("user_md5"), number("MOVIE_ID"), number("RATING"))
    first = first_row_per_key(sent, "rating_id", "row_no", ["user_md5", "movie_id", "rating"])
    ratings = merge.write_keyed_table(ingest.build_ratings(first, users), f"{root}/ratings", "rating_id")
    movies = storage.write_table(ingest.build_movies(good["movies"].select(number("MOVIE_ID"), F.col("NAME").alias("name"))), f"{root}/movies")

    # Ratings without a user skip the join: their null ids would all meet in one task.
    named = ratings.where("user_id IS NOT NULL").join(users.select("user_id", "nickname"), "user_id", "left")
    unnamed = ratings.where("user_id IS NULL").withColumn("nickname", F.lit(None).cast("string"))
    return named.unionByName(unnamed).join(movies.select("m_id", "m_title"), "m_id", "left").select(
        "rating_id", "user_id", "nickname", "m_id", "m_title", "rating"
    )


#: Fields of the large ratings export, in the order of the file.
LARGE_EXPORT_COLUMNS = ["RATING_ID", "USER_MD5", "MOVIE_ID", "RATING", "COMMENT", "RATING_TIME"]


def load_commented_ratings(pieces: DataFrame, users: DataFrame, root: str) -> DataFrame:
    """Load one large ratings export, given as ``piece_id, content``, into ``ratings_with_comments`` below ``root``.

    Records with a wrong number of fields or stray quotes, and those whose ids or rating
    aren't whole numbers of the table's types, go to ``quarantine/large_export``
    with the reason.  Of records with one rating id the first in the file counts.
    """
    records = files.large_csv_records(pieces, LARGE_EXPORT_COLUMNS).where("record > 0")
    is_number = lambda name, kind: F.coalesce(markup.all_digits(F.col(name)) & F.col(name).try_cast(kind).isNotNull(), F.lit(False))
    reason = (
        F.when(F.col("n_fields") != len(LARGE_EXPORT_COLUMNS), "field_count").when(~F.col("well_quoted"), "quotes")
        .when(~is_number("RATING_ID", "bigint"), "rating_id").when(~is_number("MOVIE_ID", "bigint"), "movie_id")
        .when(F.col("RATING").isNotNull() & ~is_number("RATING", "int"), "rating")
    )
    checked = storage.materialize(records.withColumn("reason", reason), "large_export_records")
    storage.write_table(checked.where("reason IS NOT NULL").select("record", "reason"), f"{root}/quarantine/large_export")
    sent = checked.where("reason IS NULL").select(
        "record", F.col("RATING_ID").cast("bigint").alias("rating_id"), F.col("USER_MD5").alias("user_md5"), F.col("MOVIE_ID").cast("bigint").alias("m_id"),
        F.col("RATING").cast("int").alias("rating"), F.col("COMMENT").alias("comment"),
    )
    first = first_row_per_key(sent, "rating_id", "record", ["user_md5", "m_id", "rating", "comment"])
    ratings = ingest.resolve_user_ids(first, users).select("rating_id", F.col("user_id").cast("int"), "m_id", "rating", "comment")
    return storage.write_table(ratings, f"{root}/ratings_with_comments")


def load_large_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the ratings export that comes in pieces, with its comments; malformed records quarantined."""
    root = storage.dataset_root(spark, data_dir, out_dir)
    users = bulk_load.users_from_exports(spark, data_dir)
    return load_commented_ratings(read_input(spark, data_dir, "export_pieces"), users, root)
