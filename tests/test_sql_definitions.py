"""Tests that every built-in query expressible in SQL returns the same rows as its SQL definition."""

import pytest

from barloom.plans import collection, features, history, prediction
from barloom.plans.definitions import sql_definition
from tests.expected import Expected, assert_same_rows
from tests.samples import edge_case_bars, write_data_dir

SAMPLE_DATA_QUERIES = [
    collection.high_water_marks,
    collection.fetch_window_plan,
    collection.audit_symbol_files,
    collection.discover_numeric_features,
    collection.route_quote_responses,
    collection.parse_quote_responses,
    collection.collector_run_report,
    history.export_symbol_csvs,
    history.append_new_bars,
    history.upsert_revised_bars,
    history.feed_loss_audit,
    features.feature_frame,
    prediction.score_history,
]


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return write_data_dir(spark, tmp_path_factory.mktemp("odd"), bars=edge_case_bars())


@pytest.fixture(scope="module")
def odd_expected(odd_dir):
    return Expected(odd_dir)


@pytest.mark.parametrize("query", SAMPLE_DATA_QUERIES)
def test_query_matches_sql_definition_on_sample_data(spark, data_dir, expected, query):
    assert_same_rows(query(spark, data_dir), expected[query.__name__])


def test_sql_definition_is_self_contained(odd_dir, odd_expected):
    assert_same_rows(
        Expected(odd_dir).sql(sql_definition("macd_lines")), odd_expected["macd_lines"]
    )
