"""Tests that the reports match their reference SQL definitions."""

import pyarrow.parquet as pq
import pytest

from barloom.llm import definitions, queries
from barloom.session import create_local_df
from tests.expected import Expected, assert_same_rows
from tests.llm.samples import random_text

REPORTS = [
    (queries.benchmark_overlap, definitions.BENCHMARK_OVERLAP_SQL),
    (queries.archived_pages, definitions.ARCHIVED_PAGES_SQL),
]


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    item = random_text(1, 30)
    folder = tmp_path_factory.mktemp("odd")
    texts = [
        (1, None),
        (2, ""),
        (3, item),
        (3, item),
        (None, item),
        (4, f"Two, WORDS! {item} é"),
        (5, "two"),
    ]
    tables = {
        "documents": create_local_df(spark, texts, "doc_id long, text string"),
        "benchmark": create_local_df(
            spark,
            [(10, item), (9, "two words"), (8, None)],
            "item_id long, text string",
        ),
        "pages": create_local_df(spark, texts, "page_id long, html string").selectExpr(
            "*", "'u' AS url"
        ),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("report", "sql"), REPORTS, ids=[report.__name__ for report, _ in REPORTS]
)
def test_report_matches_sql_definition(spark, request, tables, report, sql):
    folder = request.getfixturevalue(tables)
    assert_same_rows(report(spark, folder), Expected(folder).sql(sql))
