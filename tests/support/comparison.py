"""Compare a job's output with the result of its reference SQL query."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa

from tallyfold.sources.catalog import SCHEMAS, get_input_path


def run_duckdb_query(
    data_dir: str, sql: str, tables: Iterable[str] = SCHEMAS
) -> pa.Table:
    """Run a DuckDB query against the input tables that exist in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in tables:
            path = Path(get_input_path(data_dir, table))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, counting duplicates and ignoring row order."""
    assert actual.column_names == expected.column_names
    actual_counts = _count_rows(actual)
    expected_counts = _count_rows(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows such as {sorted(unexpected, key=str)[:2]}, "
        f"{len(missing)} lacking such as {sorted(missing, key=str)[:2]}"
    )


def _count_rows(table: pa.Table) -> Counter:
    def normalize(value):
        return float(f"{value:.11g}") if isinstance(value, float) else value

    return Counter(
        zip(*(map(normalize, column.to_pylist()) for column in table.columns))
    )
