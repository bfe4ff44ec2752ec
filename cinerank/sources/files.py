"""File sinks and readers: JSON lines, headed CSV and text archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank import storage
from cinerank.operators.keys import running_totals

def append_json_lines(df: DataFrame, path: str, partition_by=None) -> None:
    """Append one JSON object per row (null fields kept as ``null``)."""
    writer = df.write.mode("append").option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read JSON lines; with ``schema`` no inference pass is made over the files."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


_EMPTY = "\u0000"  # stands for a quoted empty field while reading; never valid CSV text


def read_csv(spark: SparkSession, path: str, columns=None, schema: T.StructType | None = None,
             null_tokens=()) -> DataFrame:
    """Read a headed CSV; quotes inside quoted fields are doubled (``escape='"'``).

    ``columns`` are selected after reading, by name.  ``null_tokens`` lists extra
    spellings read as null (for exports written by tools that print ``NA``/``null``).
    Quoted empty fields stay empty strings; empty unquoted fields are null.
    """
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", False)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("emptyValue", _EMPTY))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    # A quoted empty field ("") is an empty string; an empty unquoted field is null.
    df = df.select([F.when(F.col(c) == _EMPTY, F.lit("")).otherwise(F.col(c)).alias(c) if t == "string"
                    else F.col(c) for c, t in df.dtypes])
    for token in null_tokens:
        df = df.select([F.when(F.col(c) == token, F.lit(None)).otherwise(F.col(c)).alias(c)
                        if t == "string" else F.col(c) for c, t in df.dtypes])
    if columns:
        df = df.select(*columns)
    return df


#: Stand for the line feeds and commas outside quotes; Unicode keeps both out of texts.
_RECORD_END, _FIELD_END = "\ufdd0", "\ufdd1"


def csv_records(texts: DataFrame, columns) -> DataFrame:
    """The records of whole CSV files (file_id, content), with ``columns`` found by the header's names.

    Records end with a line feed.  Quoted fields may hold commas, line feeds and
    doubled quotes.  Empty fields are null, other texts stay as they are.  Adds
    ``record`` (place in the file, from 1), ``n_fields`` and ``n_columns``.

    Between quotes every second piece of a file lies outside of quoted fields, and
    only there commas and line feeds separate; files are split without a parser.
    """
    pieces = F.transform(F.split("content", '"'), lambda piece, i: F.when(i % 2 == 0, F.translate(piece, "\n,", _RECORD_END + _FIELD_END)).otherwise(piece))
    lines = texts.select("file_id", F.split(F.array_join(pieces, '"'), _RECORD_END).alias("lines"))

    def fields(line):
        bare = lambda f: F.when(f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)
        return F.transform(F.split(line, _FIELD_END), bare)

    header = fields(F.get("lines", F.lit(0))).alias("header")
    records = lines.select("file_id", header, F.size("lines").alias("n_lines"), F.posexplode("lines").alias("record", "line"))
    # The last line feed leaves an empty piece behind it.
    split = records.where("record > 0 AND NOT (line = '' AND record = n_lines - 1)").select("file_id", "record", "header", fields(F.col("line")).alias("fields"))
    value = lambda name: F.nullif(F.get("fields", F.array_position("header", name).cast("int") - 1), F.lit(""))
    return split.select("file_id", "record", F.size("fields").alias("n_fields"), F.size("header").alias("n_columns"), *(value(c).alias(c) for c in columns))


def csv_file_pieces(spark: SparkSession, path: str) -> DataFrame:
    """One large CSV file as ``piece_id, content``: its lines, in file order, read by many tasks.

    A line may lie inside of a quoted field; ``large_csv_records`` sorts that out.
    """
    lines = with_file_position(spark.read.option("lineSep", "\n").text(path))
    # A split holds no more lines than bytes, and at most one line of the next.
    return lines.select((F.col("split_start") * 2 + F.col("split_row")).alias("piece_id"), F.concat("value", F.lit("\n")).alias("content"))


def large_csv_records(pieces: DataFrame, columns) -> DataFrame:
    """The records of one CSV file that is cut into pieces (piece_id, content) anywhere.

    Every double quote switches quoting on or off, outside of quotes a comma ends a field
    and a line feed a record.  Whether a piece starts inside of quotes, and how many
    records end before it, follows from running totals over a table with one small row per
    piece, so all pieces are read in parallel.  Only records that cross a cut are
    gathered, each on its own; one record must fit into a row.

    Columns: record (0 is the header), n_fields, well_quoted (false if a quote stands in an
    unquoted field or alone in a quoted one) and ``columns``, named in the file's field order.  Empty
    fields are null, other texts stay as they are.
    """
    parts = F.split("content", '"')
    line_feeds = lambda kept: F.regexp_count(F.array_join(F.filter(parts, lambda _, i: i % 2 == kept), ""), F.lit("\n")).cast("long")
    counted = storage.materialize(
        pieces.select("piece_id", (F.size(parts) - 1).cast("long").alias("quotes"), line_feeds(0).alias("ends"), line_feeds(1).alias("ends_if_quoted")),
        "csv_pieces",
    )
    quoted = running_totals(counted, "piece_id", {"quotes_before": F.col("quotes")}).withColumn("inside", (F.col("quotes_before") % 2).cast("int"))
    ends = F.when(F.col("inside") == 1, F.col("ends_if_quoted")).otherwise(F.col("ends"))
    places = storage.materialize(
        running_totals(quoted.select("piece_id", "inside", ends.alias("ends")), "piece_id", {"before": F.col("ends")}, bounds_from=counted), "csv_places"
    )

    marked = F.transform(parts, lambda part, i: F.when((i + F.col("inside")) % 2 == 0, F.translate(part, "\n,", _RECORD_END + _FIELD_END)).otherwise(part))
    cut = pieces.join(places, "piece_id").select("piece_id", "before", "ends", F.posexplode(F.split(F.array_join(marked, '"'), _RECORD_END)).alias("pos", "text"))
    cut = cut.select("piece_id", (F.col("before") + F.col("pos")).alias("record"), "text", ((F.col("pos") > 0) & (F.col("pos") < F.col("ends"))).alias("whole"))
    cut = storage.materialize(cut, "csv_records")
    stretches = F.transform(F.sort_array(F.collect_list(F.struct("piece_id", "text"))), lambda s: s["text"])
    joined = cut.where("NOT whole").groupBy("record").agg(F.array_join(stretches, "").alias("text"))
    # Behind the last line feed there is no record.
    last = places.agg(F.max(F.col("before") + F.col("ends"))).first()[0]
    records = cut.where("whole").select("record", "text").unionByName(joined.where((F.col("text") != "") | (F.col("record") != F.lit(last))))

    bare = lambda f: F.when(f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)
    inner = lambda f: F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit(""))
    closed = lambda f: f.endswith('"') & (F.length(f) > 1) & ~inner(f).contains('"')
    good = lambda f: F.when(f.startswith('"'), closed(f)).otherwise(~f.contains('"'))
    fields = records.select("record", F.split("text", _FIELD_END).alias("fields"))
    return fields.select(
        "record", F.size("fields").alias("n_fields"), F.forall("fields", good).alias("well_quoted"),
        *(F.nullif(bare(F.get("fields", F.lit(i))), F.lit("")).alias(name) for i, name in enumerate(columns)),
    )


_POSITION_BITS = 33  # monotonically_increasing_id keeps the row's position within its task here


def with_file_position(df: DataFrame) -> DataFrame:
    """Add ``file_name``, ``split_start`` and ``split_row``: where each row sat in its input file.

    Taken at the scan, before any shuffle: rows of one split are read in file
    order, and splits of one file are ordered by their start offset, so
    ``(file_name, split_start, split_row)`` is the rows' order within the files.
    """
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return df.select(
        "*",
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        position.alias("split_row"),
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV that :func:`read_csv` reads back unchanged (quotes doubled, spaces kept)."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
