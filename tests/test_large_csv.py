"""Large CSV files in pieces against Python's csv module, and running totals behind them."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from cinerank.operators.keys import assign_dense_ids, running_totals
from cinerank.plans import deliveries
from cinerank.sources import files
from cinerank.sources.tables import read_input


def made_up_csv(chance, n):
    """A made-up file with line feeds, commas, quotes and record-like lines inside of fields."""
    field = lambda: chance.choice(["", "plain", "a,b", 'say "hi"', "two\nlines", "\n", '"', ",", "x" * 50, "1,2,3\n4,5,6\n", " é😀 "])
    rows = [[field(), field(), field()] for _ in range(n)]
    text = io.StringIO()
    csv.writer(text, lineterminator="\n").writerows([["A", "B", "C"], *rows])
    return rows, text.getvalue()


def read(df):
    assert df.where("NOT well_quoted OR n_fields <> 3").count() == 0
    return [[r.a or "", r.b or "", r.c or ""] for r in sorted(df.where("record > 0").collect(), key=lambda r: r.record)]


@pytest.mark.parametrize("width", [1, 7, 64, 5000])
def test_cuts_dont_matter(spark, width):
    rows, text = made_up_csv(random.Random(width), 40 if width < 7 else 300)
    pieces = [(10 * i, text[at : at + width]) for i, at in enumerate(range(0, len(text), width))]
    random.Random(1).shuffle(pieces)
    table = spark.createDataFrame(pieces, "piece_id long, content string").repartition(5)
    assert read(files.large_csv_records(table, ["a", "b", "c"])) == rows


def test_many_tasks_read_one_file(spark, tmp_path):
    rows, text = made_up_csv(random.Random(3), 3000)
    (tmp_path / "large.csv").write_text(text, newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        pieces = files.csv_file_pieces(spark, str(tmp_path / "large.csv"))
        assert pieces.rdd.getNumPartitions() > 3
        assert read(files.large_csv_records(pieces, ["a", "b", "c"])) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_stray_quotes_and_the_last_record(spark):
    text = 'a,b,c\n1,x"y",3\n"1"x,2,3\n"","a""b",""""\n\n1,2'
    found = files.large_csv_records(spark.createDataFrame([(0, text)], "piece_id long, content string"), ["a", "b", "c"])
    assert [(r.n_fields, r.well_quoted, r.a, r.b, r.c) for r in sorted(found.collect(), key=lambda r: r.record)] == [
        (3, True, "a", "b", "c"), (3, False, "1", 'x"y"', "3"), (3, False, '1"', "2", "3"), (3, True, None, 'a"b', '"'), (1, True, None, None, None), (2, True, "1", "2", None)
    ]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_large_export_equals_a_row_by_row_load(spark, request, which, out_dir):
    data_dir = request.getfixturevalue(which)
    text = "".join(r.content for r in sorted(read_input(spark, data_dir, "export_pieces").collect(), key=lambda r: r.piece_id))
    number = lambda x, bits: x.isascii() and x.isdigit() and int(x) < 1 << bits
    want, rejected = {}, 0
    csv.field_size_limit(1 << 30)
    for row in list(csv.reader(io.StringIO(text, newline="")))[1:]:
        if len(row) != 6 or not number(row[0], 63) or not number(row[2], 63) or (row[3] and not number(row[3], 31)):
            rejected += 1
        else:
            want.setdefault(int(row[0]), (int(row[2]), int(row[3]) if row[3] else None, row[4] or None))
    found = deliveries.load_large_export(spark, data_dir, out_dir=out_dir).collect()
    assert len(found) == len(want) and {r.rating_id: (r.m_id, r.rating, r.comment) for r in found} == want
    assert spark.read.parquet(f"{out_dir}/quarantine/large_export").count() == rejected


def test_text_keys_with_a_common_start_spread(spark):
    names = [f"user_{'0' * 20}{i:05d}é" for i in range(4000)]
    table = spark.createDataFrame([(n,) for n in names[::-1]], "name string")
    numbered = assign_dense_ids(table, "name", "id", num_buckets=8)
    assert {r.name: r.id for r in numbered.collect()} == {n: i for i, n in enumerate(names, 1)}
    from cinerank.operators.keys import _bucket_of, range_bounds

    sizes = table.groupBy(_bucket_of(F.col("name"), range_bounds(table, "name", 8)).alias("b")).count().collect()
    assert len(sizes) == 8 and max(r["count"] for r in sizes) < 1200


def test_running_totals(spark):
    chance = random.Random(6)
    rows = [(i, chance.randint(-5, 5)) for i in range(500)]
    found = running_totals(spark.createDataFrame(rows, "at long, n long").repartition(4), "at", {"before": F.col("n")}, num_buckets=6)
    assert {r.at: r.before for r in found.collect()} == {i: sum(n for _, n in rows[:i]) for i, _ in rows}
