"""Sources and small catalog helpers: CSV, JSON lines, table creation, id lookups, previews."""

from cinerank.operators import catalog
from cinerank.sources import files


def test_csv_round_trip_keeps_quotes_commas_and_emoji(spark, out_dir):
    # Invented movie rows with a comma, doubled quotes and an emoji in the titles.
    rows = [(11, "x", "First"), (12, "y", 'Second, "quoted"'), (13, None, "🙂 three")]
    df = spark.createDataFrame(rows, "MOVIE_ID int, EXTRA string, NAME string")
    df.write.option("header", True).option("escape", '"').csv(f"{out_dir}/movies_csv")
    back = files.read_csv(spark, f"{out_dir}/movies_csv", columns=["MOVIE_ID", "NAME"],
                          schema=df.schema)
    assert sorted(tuple(r) for r in back.collect()) == [(11, "First"), (12, 'Second, "quoted"'), (13, "🙂 three")]


def test_json_lines_round_trip_keeps_nulls(spark, out_dir):
    df = spark.createDataFrame([(1, None), (2, "a\nb")], "page_id bigint, body string")
    files.append_json_lines(df, f"{out_dir}/j")
    files.append_json_lines(df, f"{out_dir}/j")
    back = files.read_json_lines(spark, f"{out_dir}/j", df.schema)
    assert sorted(tuple(r) for r in back.collect()) == [(1, None), (1, None), (2, "a\nb"), (2, "a\nb")]


def test_movies_by_ids_and_preview(spark):
    movies = spark.createDataFrame([(1, "a", None, None), (2, "b", "i", "u"), (3, None, "", "u")],
                                   "m_id bigint, m_title string, m_img string, m_url string")
    assert sorted(tuple(r) for r in catalog.movies_by_ids(movies, [3, 1, 9]).collect()) == [(1, "a"), (3, None)]
    assert catalog.movies_by_ids(movies, []).count() == 0
    ids = spark.createDataFrame([(2,)], "m_id bigint")
    assert [tuple(r) for r in catalog.movies_by_ids(movies, ids).collect()] == [(2, "b")]
    assert [r.m_id for r in catalog.preview(movies, 2, "m_id").collect()] == [1, 2]
    assert [r.m_id for r in catalog.movies_with_image(movies, 5).collect()] == [2, 3]


def test_command_line_runs_a_job(spark, sf0001, out_dir, capsys):
    from cinerank.__main__ import main

    main(["load_bulk_movies", sf0001, "--out", out_dir])
    printed = capsys.readouterr().out
    assert printed.startswith("load_bulk_movies: ") and printed.strip().endswith("rows")
    assert spark.read.parquet(f"{out_dir}/movies_bulk").count() == int(printed.split()[1])
