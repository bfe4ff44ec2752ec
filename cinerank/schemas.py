"""Declared schemas of the input exports and of the tables the jobs write."""

from pyspark.sql import types as T

_BIGINT, _INT, _STRING = T.LongType(), T.IntegerType(), T.StringType()
_TS, _BOOL, _FLOATS = T.TimestampNTZType(), T.BooleanType(), T.ArrayType(T.FloatType())


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


BULK_RATINGS = _struct(("rating_id", _BIGINT), ("user_md5", _STRING), ("movie_id", _BIGINT),
                       ("rating", _BIGINT), ("rating_time", _TS), ("loaded_at", _TS))
BULK_USERS = _struct(("row_no", _BIGINT), ("user_md5", _STRING), ("user_nickname", _STRING))
BULK_MOVIES = _struct(("movie_id", _BIGINT), ("name", _STRING), ("alias", _STRING),
                      ("genres", _STRING), ("release_year", _INT))
LISTING_PAGES = _struct(("page_id", _BIGINT), ("tag", _STRING), ("page_start", _INT),
                        ("fetched_at", _TS), ("body", _STRING))
COMMENT_PAGES = _struct(("page_id", _BIGINT), ("m_id", _BIGINT), ("kind", _STRING),
                        ("page_start", _INT), ("fetched_at", _TS), ("html", _STRING))
RATING_CSV_LINES = _struct(("line_id", _BIGINT), ("file_name", _STRING), ("line", _STRING))
USER_FACTORS = _struct(("model_name", _STRING), ("user_id", _INT), ("features", _FLOATS))
ITEM_FACTORS = _struct(("model_name", _STRING), ("item_id", _INT), ("features", _FLOATS))

PAGE_REQUESTS = _struct(("request_id", _BIGINT), ("requested_at", _TS), ("user_id", _BIGINT), ("num", _INT))
TITLE_LOOKUPS = _struct(("line_id", _BIGINT), ("lookup_id", _BIGINT), ("pos", _INT), ("movie_id", _BIGINT))
EXPORT_FILES = _struct(("file_id", _BIGINT), ("kind", _STRING), ("content", _STRING))
EXPORT_PIECES = _struct(("piece_id", _BIGINT), ("content", _STRING))

INPUT_TABLES = {
    "bulk_ratings": BULK_RATINGS,
    "bulk_users": BULK_USERS,
    "bulk_movies": BULK_MOVIES,
    "listing_pages": LISTING_PAGES,
    "comment_pages": COMMENT_PAGES,
    "rating_csv_lines": RATING_CSV_LINES,
    "user_factors": USER_FACTORS,
    "item_factors": ITEM_FACTORS,
    "page_requests": PAGE_REQUESTS,
    "title_lookups": TITLE_LOOKUPS,
    "export_files": EXPORT_FILES,
    "export_pieces": EXPORT_PIECES,
}

# Tables written by the loaders (the catalog's own column names).
USERS = _struct(("user_id", _INT), ("nickname", _STRING), ("user_md5", _STRING))
MOVIES = _struct(("m_id", _BIGINT), ("m_title", _STRING), ("m_img", _STRING), ("m_url", _STRING))
RATINGS = _struct(("rating_id", _BIGINT), ("user_id", _INT), ("m_id", _BIGINT), ("rating", _INT))
INTERACTIONS = _struct(("rating_id", _BIGINT), ("user", _INT), ("item", _BIGINT), ("rating", _INT))

# One element of the "subjects" array of a listing response, in the API's field order.
SUBJECT = _struct(("rate", _STRING), ("cover_x", _BIGINT), ("title", _STRING), ("url", _STRING),
                  ("playable", _BOOL), ("cover", _STRING), ("id", _STRING), ("cover_y", _BIGINT),
                  ("is_new", _BOOL))
LISTING_BODY = T.StructType(
    [
        T.StructField("subjects", T.ArrayType(SUBJECT)),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

# Column limits declared for the catalog tables (characters, not bytes).
NICKNAME_MAX_CHARS = 128
TITLE_MAX_CHARS = 255
