"""Serving jobs over saved factor tables against expected-result SQL."""

import pytest

from cinerank.plans import recommend as rc
from tests.conftest import assert_same_rows

CASES = [
    (rc.recommend_for_users, rc.RECOMMENDATIONS_SQL, False),
    (rc.recommend_item_ids, rc.RECOMMENDED_IDS_SQL, False),
    (rc.recommended_movies, rc.RECOMMENDED_TITLES_SQL, False),
    (rc.recommendation_payloads, rc.RECOMMENDATION_PAYLOADS_SQL, False),
    (rc.predict_ratings, rc.PREDICTIONS_SQL, False),
    (rc.model_rmse, rc.MODEL_RMSE_SQL, False),
    (rc.factor_summary, rc.FACTOR_SUMMARY_SQL, False),
    (rc.save_and_load_model, rc.SAVED_FACTORS_SQL, True),
]


@pytest.mark.parametrize("job,sql,writes", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, job, sql, writes, out_dir):
    data_dir = request.getfixturevalue(which)
    df = job(spark, data_dir, out_dir=out_dir) if writes else job(spark, data_dir)
    assert_same_rows(df, data_dir, sql)
