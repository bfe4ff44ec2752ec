"""Page requests, title lookups, crawled ratings, delivered CSV files, refreshed recommendations."""

import csv
import io

import pytest

from cinerank.operators import pages
from cinerank.plans import crawl, deliveries, requests
from cinerank.sources import files
from cinerank.sources.tables import read_input
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("job,sql", [
    (requests.movies_by_ids, requests.LOOKED_UP_TITLES_SQL),
    (requests.answer_page_requests, requests.PAGE_ANSWERS_SQL),
    (crawl.load_crawled_ratings, crawl.CRAWLED_RATINGS_SQL),
], ids=["lookups", "requests", "crawled"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_records_of_quoted_fields(spark):
    # A made-up file with every kind of quoting.
    rows = [["a,b", 'say "hi"', "line\nfeed\n"], ["", "NA", " padded "], ['"', "\n", '",\n"'], ["plain", "one field less"]]
    text = io.StringIO()
    csv.writer(text, lineterminator="\n").writerows([["A", "B", "C"], *rows])
    got = files.csv_records(spark.createDataFrame([(7, text.getvalue())], "file_id long, content string"), ["C", "A", "B"]).orderBy("record").collect()
    assert [[r.A, r.B, r.C] for r in got] == [[x or None for x in row] + [None] * (3 - len(row)) for row in rows]
    assert [(r.record, r.n_fields, r.n_columns) for r in got] == [(1, 3, 3), (2, 3, 3), (3, 3, 3), (4, 2, 3)]


def test_numbers_with_line_breaks_and_huge_ratings_are_set_aside(spark, tmp_path, out_dir):
    # Made-up exports: ids that end in a line break, a rating of 20 digits, one with a carriage return.
    ratings = 'RATING_ID,USER_MD5,MOVIE_ID,RATING\n1,u,5,4\n"2\n",u,5,4\n3,u,"5\n",4\n4,u,5,' + "9" * 20 + '\n5,u,5,"4\r"\n6,u,5,\n'
    files_ = [(1, "users", "USER_MD5,USER_NICKNAME\nu,Ann\n"), (2, "ratings", ratings), (3, "movies", 'MOVIE_ID,NAME\n5,Five\n"6\n",Six\n')]
    spark.createDataFrame(files_, "file_id long, kind string, content string").write.parquet(f"{tmp_path}/export_files.parquet")
    loaded = deliveries.load_export_files(spark, str(tmp_path), out_dir=out_dir).collect()
    assert sorted(tuple(r) for r in loaded) == [(1, 1, "Ann", 5, "Five", 4), (6, 1, "Ann", 5, "Five", None)]
    assert spark.read.parquet(f"{out_dir}/delivery/quarantine/export_files").count() == 5


def test_scraped_lines_with_carriage_returns(spark):
    # Made-up lines.
    lines = spark.createDataFrame([(1, "f", "Ann,ann,7,40"), (2, "f", "Ann,ann,7\r,40"), (3, "f", "Ann,ann,7,40\r"), (4, "f", "Ann,ann,7\n,40")], "line_id long, file_name string, line string")
    rows, rejects = pages.parse_scraped_csv(lines)
    assert sorted((r.line_id, r.m_id, r.rating) for r in rows.collect()) == [(1, 7, 40), (3, 7, None)]
    assert sorted(r.line_id for r in rejects.collect()) == [2, 4]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_delivery_equals_a_row_by_row_load(spark, request, which, out_dir):
    data_dir = request.getfixturevalue(which)
    users, ratings, movies, rejected = {}, {}, {}, 0
    digits = lambda x: x.isascii() and x.isdigit()
    for file in sorted(read_input(spark, data_dir, "export_files").collect(), key=lambda r: r.file_id):
        header, *records = csv.reader(io.StringIO(file.content, newline=""))
        for record in records:
            row = dict(zip(header, record))
            ids = [row.get(c, "") for c in ("RATING_ID", "MOVIE_ID") if c in header]
            if len(record) != len(header) or not all(map(digits, ids)) or (row.get("RATING") and not digits(row["RATING"])):
                rejected += 1
            elif file.kind == "users" and row["USER_MD5"]:
                users.setdefault(row["USER_MD5"], row["USER_NICKNAME"] or None)
            elif file.kind == "ratings":
                ratings.setdefault(int(row["RATING_ID"]), (row["USER_MD5"], int(row["MOVIE_ID"]), int(row["RATING"]) if row["RATING"] else None))
            elif file.kind == "movies":
                movies.setdefault(int(row["MOVIE_ID"]), []).append(row["NAME"])
    ids = {key: i for i, key in enumerate((k for k, name in users.items() if name), 1)}
    title = lambda m: min(filter(None, movies.get(m, [])), default=None, key=lambda x: x.encode())
    want = {(r, ids.get(u), users.get(u), m, title(m), stars) for r, (u, m, stars) in ratings.items()}
    got = deliveries.load_export_files(spark, data_dir, out_dir=out_dir).collect()
    assert len(got) == len(ratings) and set(map(tuple, got)) == want
    assert spark.read.parquet(f"{out_dir}/delivery/quarantine/export_files").count() == rejected
