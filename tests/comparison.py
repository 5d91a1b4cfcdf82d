"""Compare a query's result with its SQL definition, run by DuckDB over the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from windrow import schemas
from windrow.definitions import Definition


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each standard table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in schemas.TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def sorted_rows(table: pa.Table) -> list[tuple]:
    """Return sorted rows, comparing float columns last so rounding errors do not affect order."""
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    columns = (
        values.cast(pa.int64()) if pa.types.is_timestamp(values.type) else values
        for values in table.columns
    )
    return list(zip(*(values.to_pylist() for values in columns)))


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _is_close(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_same_table(found: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    assert _schema_signature(found) == _schema_signature(expected)
    for row, expected_row in zip(sorted_rows(found), sorted_rows(expected)):
        assert row == expected_row or all(map(_is_close, row, expected_row)), (
            row,
            expected_row,
        )
    assert found.num_rows == expected.num_rows


def assert_matches_definition(
    result_df: DataFrame, definition: Definition, data_dir: str
) -> None:
    """Assert that the result matches its SQL definition and columns the SQL omits have no nulls."""
    found = result_df.toArrow()
    assert all(found[name].null_count == 0 for name in definition.omits)
    expected = connect_duckdb(data_dir).sql(definition.sql).to_arrow_table()
    assert_same_table(found.drop_columns(list(definition.omits)), expected)
