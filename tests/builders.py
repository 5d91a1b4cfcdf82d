"""Build small tables for tests."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windrow import schemas

# 2025-04-01 00:00 UTC.
START_EPOCH_S = 1_743_465_600


def at(seconds: float) -> datetime:
    """Return the UTC timestamp ``seconds`` after ``START_EPOCH_S``."""
    return datetime.fromtimestamp(START_EPOCH_S, UTC) + timedelta(seconds=seconds)


def message(
    station=1,
    s_no=1,
    sent=START_EPOCH_S,
    humidity=50,
    battery="high",
    temperature=60,
    wind=5,
):
    """Build a JSON status message in the standard format."""
    weather = {"humidity": humidity, "temperature": temperature, "wind_speed": wind}
    header = {"station_id": station, "s_no": s_no, "battery_status": battery}
    payload = header | {"status_timestamp": sent, "weather": weather}
    return json.dumps(payload, separators=(",", ":"), ensure_ascii=False)


def make_record(
    offset: int, arrival_s: float, value: str | None, key="1", partition=0
) -> tuple:
    """Build a topic record tuple."""
    return (partition, offset, at(arrival_s), key, value)


def make_reading(
    station=1,
    s_no=1,
    sent=START_EPOCH_S,
    humidity=50,
    battery="high",
    temperature=60,
    wind=5,
):
    """Build a flattened reading as a seven-field tuple."""
    return (station, s_no, battery, sent, humidity, temperature, wind)


def make_arrow_table(rows: list[tuple], ddl: str) -> pa.Table:
    """Create an Arrow table from rows and a Spark DDL schema."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema."""
    return spark.createDataFrame(make_arrow_table(rows, ddl), ddl)


def topic(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of topic records."""
    return make_df(spark, rows, schemas.TOPIC_RECORD_SCHEMA)


def readings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of flattened readings."""
    return make_df(spark, rows, schemas.READING_SCHEMA)


def append_parquet_file(directory: Path, table: pa.Table) -> None:
    """Write a new Parquet part file to a directory, simulating a producer."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, directory / f"part-{len(list(directory.iterdir())):05d}.parquet"
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all standard tables; any missing from ``tables`` are written empty."""
    for name, ddl in schemas.TABLE_SCHEMAS.items():
        append_parquet_file(
            data_dir / f"{name}.parquet", make_arrow_table(tables.get(name, []), ddl)
        )
    return str(data_dir)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only ``columns``."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
