"""Schema and timestamp conversion for external sources and sinks, such as databases or dumps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField

from gaugefold.functions.clock import ntz_to_timestamp, timestamp_to_ntz
from gaugefold.schemas import TIME
from gaugefold.sources.layout import TableSpec


def _normalise_column_name(name: str) -> str:
    return name.replace("_", "").lower()


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the table's columns by name and cast them to their declared types.

    Matching ignores case and underscores, so ``instanceId`` maps to ``instance_id``. Timezone-aware
    timestamps are converted to UTC, and strings without an offset are parsed in the session time
    zone. Only the version columns are optional.
    """
    source_fields = {_normalise_column_name(field.name): field for field in df.schema}
    required_cols = [name for name in spec.schema.names if name not in spec.version]
    if missing := [
        name
        for name in required_cols
        if _normalise_column_name(name) not in source_fields
    ]:
        raise ValueError(
            f"{spec.name} needs the columns {missing}, but got {df.columns}."
        )

    def conform_column(target: StructField) -> Column:
        source = source_fields.get(_normalise_column_name(target.name))
        if source is None:
            return lit(None).cast(target.dataType)
        if target.dataType == TIME and source.dataType != TIME:
            return timestamp_to_ntz(df[source.name].cast("timestamp"))
        return df[source.name].cast(target.dataType)

    return df.select(
        [conform_column(target).alias(target.name) for target in spec.schema]
    )


def with_zoned_times(df: DataFrame) -> DataFrame:
    """Make UTC timestamps timezone-aware, since many sinks do not support ``TIMESTAMP_NTZ``."""
    timestamp_cols = [field.name for field in df.schema if field.dataType == TIME]
    return df.withColumns({name: ntz_to_timestamp(name) for name in timestamp_cols})
