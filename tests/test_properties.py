"""Property tests on invented rows: idempotence, monotone thresholds, partition independence."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cinerank.operators import ingest, screening
from cinerank.operators.keys import first_row_per_key

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Invented ratings rows: (rating_id, user_id, m_id, rating) with small domains so keys repeat.
ratings_rows = st.lists(
    st.tuples(st.integers(1, 60), st.one_of(st.none(), st.integers(1, 8)), st.integers(1, 6),
              st.one_of(st.none(), st.integers(0, 5))),
    min_size=0, max_size=60,
)


def _ratings(spark, rows, parts=3):
    # Unique rating ids, as in the ratings table.
    seen, unique = set(), []
    for r in rows:
        if r[0] not in seen:
            seen.add(r[0])
            unique.append(r)
    return spark.createDataFrame(unique, "rating_id bigint, user_id int, m_id bigint, rating int").repartition(parts)


@SETTINGS
@given(rows=ratings_rows, a=st.integers(1, 6), b=st.integers(1, 6))
def test_raising_thresholds_never_adds_rows(spark, rows, a, b):
    df = _ratings(spark, rows)
    low = screening.screen_ratings(df, a, b).count()
    assert screening.screen_ratings(df, a + 1, b).count() <= low
    assert screening.screen_ratings(df, a, b + 1).count() <= low


@SETTINGS
@given(rows=ratings_rows)
def test_screening_does_not_depend_on_partitioning(spark, rows):
    one = sorted(tuple(r) for r in screening.screen_ratings(_ratings(spark, rows, 1), 2, 2).collect())
    many = sorted(tuple(r) for r in screening.screen_ratings(_ratings(spark, rows, 5), 2, 2).collect())
    assert one == many


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(1, 10), st.one_of(st.none(), st.sampled_from(["k1", "k2", "K1", "k3"])),
                               st.one_of(st.none(), st.sampled_from(["", "Ann", " Bo", "🙂"]))), max_size=30))
def test_user_dedup_is_idempotent_and_first_row_wins(spark, rows):
    unique = {r[0]: r for r in rows}.values()
    export = spark.createDataFrame(list(unique), "row_no bigint, user_md5 string, user_nickname string")
    once = ingest.first_named_rows(export)
    twice = ingest.first_named_rows(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    firsts = {}
    for row_no, key, nick in sorted(unique):
        if key is not None and key not in firsts:
            firsts[key] = (row_no, nick)
    want = sorted((k, r, n) for k, (r, n) in firsts.items() if n is not None)
    assert sorted((r.user_md5, r.row_no, r.user_nickname) for r in once.collect()) == want


def test_first_row_per_key_takes_smallest_order(spark):
    # Invented rows: key "a" appears three times out of order.
    df = spark.createDataFrame([(3, "a", "x"), (1, "a", "y"), (2, "a", None), (5, "b", "z")],
                               "row_no bigint, user_md5 string, user_nickname string")
    got = sorted(tuple(r) for r in first_row_per_key(df, "user_md5", "row_no", ["user_nickname"]).collect())
    assert got == [("a", 1, "y"), ("b", 5, "z")]
