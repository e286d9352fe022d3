"""Helpers for building test rows and tables."""

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugefold.schemas import SAMPLE
from gaugefold.sources.tables import INPUT_TABLES, SAMPLES

NAN, INF = float("nan"), float("inf")

at = datetime.fromisoformat


def make_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_file(path: Path, schema: StructType, rows: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables from rows passed by table name; omitted tables are written empty."""
    for spec in INPUT_TABLES:
        schema = SAMPLE if spec is SAMPLES else spec.schema
        write_file(data_dir / f"{spec.name}.parquet", schema, tables.pop(spec.name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def _to_datetime(time: str | datetime) -> datetime:
    return at(time) if isinstance(time, str) else time


def sample(time, value, instance=1, parameter=1, period="1m", written=None) -> tuple:
    """Build a sample table row. The write time ``written`` defaults to ``time``."""
    return (
        instance,
        parameter,
        _to_datetime(time),
        period,
        value,
        _to_datetime(written or time),
    )


def cell(
    time, period, high, low, average, total, project=1, instance=1, parameter=1
) -> tuple:
    """Build a cell table row."""
    return (
        project,
        instance,
        parameter,
        _to_datetime(time),
        period,
        high,
        low,
        average,
        total,
    )
