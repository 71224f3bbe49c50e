"""Helpers for computing expected results with DuckDB and comparing tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.plans.definitions import resolve_dependencies, read_sql

TOLERANCE = 1e-9
# Offset added to feed ids to distinguish appended rows from existing ones.
APPENDED_ID_START = 10**15


class Expected:
    """Evaluates the SQL definitions over a data folder, caching each step. ``overrides`` replaces input tables."""

    def __init__(self, data_dir: str, **overrides: pa.Table) -> None:
        self._data_dir = data_dir
        self._done: set[str] = set()
        self._database = duckdb.connect()
        self._database.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in overrides:
                self._database.from_arrow(overrides[path.stem]).to_table(path.stem)
            else:
                self._database.read_parquet(str(path)).create_view(path.stem)

    def __getitem__(self, name: str) -> pa.Table:
        return self.sql(f"FROM {name}", name)

    def sql(self, query: str, *dependencies: str) -> pa.Table:
        """Run a query after materializing the definitions named in ``dependencies``."""
        for step in (
            step
            for name in dependencies
            for step in (*resolve_dependencies(read_sql(name)), name)
        ):
            if step not in self._done:
                self._database.execute(f"CREATE TABLE {step} AS {read_sql(step)}")
                self._done.add(step)
        return self._database.sql(query).to_arrow_table()

    def with_bars(self, bars: pa.Table) -> Expected:
        return Expected(self._data_dir, bars=bars)

    def after_feed(self) -> Expected:
        """Return the expected results after the entire feed has been appended to the bars."""
        feed_sql = f"SELECT feed_id + {APPENDED_ID_START} AS bar_id, * EXCLUDE (feed_id, polled_at) FROM append_new_bars"
        return self.with_bars(
            self.sql(f"FROM bars UNION ALL BY NAME {feed_sql}", "append_new_bars")
        )

    def appended_rows(self, name: str) -> pa.Table:
        """Return the rows of a per-bar definition that :meth:`after_feed` added, with their ``feed_id``."""
        return self.sql(
            f"SELECT bar_id - {APPENDED_ID_START} AS feed_id, * FROM {name} WHERE feed_id >= 0",
            name,
        )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = TOLERANCE,
) -> None:
    """Assert that two tables are equal, ignoring row order but not column order. Floats may differ by ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name].cast(field.type)
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{field.name} is null on other rows"
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=tolerance,
                atol=tolerance,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist(), strict=True)
            raise AssertionError(
                f"{field.name}: {next(pair for pair in pairs if pair[0] != pair[1])}"
            )
