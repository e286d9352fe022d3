"""Load the JSON lines sent by agents.

A valid line is a single JSON object such as::

    {"instanceId": 7, "parameterId": 2, "time": "2025-01-02T16:30:00.000+05:30",
     "timePeriod": "1m", "value": 41.5}

Field names are case-sensitive, extra fields are ignored, and ``value`` may be null or absent. Lines
are parsed as variants, which preserve each field's JSON type: ``"7"`` and ``7.0`` are invalid IDs.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    replace,
    schema_of_variant,
    substr,
    substring,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from gaugefold.functions.clock import timestamp_lit
from gaugefold.schemas import LONG, READING, SAMPLE_LINE, TEXT, TIME, schema
from gaugefold.sources.landing import LINE_FEED, land_lines
from gaugefold.sources.layout import TableSpec
from gaugefold.sources.scratch import cached
from gaugefold.sources.tables import LINES, Store, create_working_store

_LINE_KEY = ("line_id", "received_at")
LOADED_LINES = TableSpec(
    "loaded_lines",
    schema(READING, line_id=LONG, received_at=TIME),
    _LINE_KEY,
    time="received_at",
)
REJECTED_LINES = TableSpec(
    "refused_lines", schema(SAMPLE_LINE, reason=TEXT), _LINE_KEY, time="received_at"
)

# Local date and time to the millisecond, then Z or the offset from UTC, as in RFC 3339.
_TIME_PATTERN = r"\A\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"
_LOCAL_TIMESTAMP_LENGTH = len("yyyy-MM-ddTHH:mm:ss.SSS")


def _parse_utc_timestamp(text: Column) -> Column:
    """Parse ``text`` to a UTC timestamp, or null if it is malformed or not a valid date."""
    local_time = substring(text, 1, _LOCAL_TIMESTAMP_LENGTH).try_cast("timestamp_ntz")
    utc_offset = replace(
        substr(text, lit(_LOCAL_TIMESTAMP_LENGTH + 1)), lit("Z"), lit("+00:00")
    )
    return when(
        text.rlike(_TIME_PATTERN),
        local_time - utc_offset.try_cast("interval hour to minute"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the reading columns to valid lines, and a rejection ``reason`` to invalid ones."""
    # Spark's parser stops after the first value and ignores trailing text. To detect that text,
    # wrap the line in an array and require the next element to be the line's own checksum.
    checksum = xxhash64("line")
    wrapped_json = try_parse_json(
        concat(lit("["), "line", lit(","), checksum.cast("string"), lit("]"))
    )

    def get_field(name: str, data_type: str = "variant") -> Column:
        return try_variant_get("json", f"$[0].{name}", data_type)

    def get_json_type(name: str) -> Column:
        return coalesce(schema_of_variant(get_field(name)), lit("VOID"))

    is_valid_time = col("time").between(
        timestamp_lit(datetime.min), timestamp_lit(datetime.max)
    )
    reason = (
        when(
            ~checksum.eqNullSafe(try_variant_get("json", "$[1]", "bigint")),
            "not_one_json_value",
        )
        .when(get_json_type("instanceId") != "BIGINT", "bad_instance_id")
        .when(get_json_type("parameterId") != "BIGINT", "bad_parameter_id")
        .when(get_json_type("timePeriod") != "STRING", "bad_time_period")
        .when(~is_valid_time.eqNullSafe(True), "bad_time")
        .when(
            ~get_json_type("value").rlike("^(VOID|BIGINT|DOUBLE|DECIMAL)"), "bad_value"
        )
    )
    reading_cols = {
        "instance_id": get_field("instanceId", "bigint"),
        "parameter_id": get_field("parameterId", "bigint"),
        "time": col("time"),
        "time_period": get_field("timePeriod", "string"),
        "value": get_field("value", "double"),
    }
    return (
        lines.withColumn("json", wrapped_json)
        .withColumn("time", _parse_utc_timestamp(get_field("time", "string")))
        .withColumn("reason", reason)
        .withColumns(
            {
                name: when(isnull("reason"), value)
                for name, value in reading_cols.items()
            }
        )
        .drop("json")
    )


def quarantine_lines(store: Store, parsed: DataFrame) -> DataFrame:
    """Quarantine distinct invalid lines with their text and reason, and return the valid lines."""
    rejected = parsed.filter(col("reason").isNotNull()).select(
        *REJECTED_LINES.schema.names
    )
    store.table(REJECTED_LINES).upsert(rejected.distinct())
    return parsed.filter(col("reason").isNull()).select(*LOADED_LINES.schema.names)


def lines_to_writes(valid_lines: DataFrame) -> DataFrame:
    """Convert valid lines to sample table writes, versioned so that the last line received wins."""
    return valid_lines.withColumnsRenamed(
        {"line_id": "write_id", "received_at": "written_at"}
    )


def load_lines(store: Store, *paths: str) -> DataFrame:
    """Load landed paths into ``loaded_lines`` and ``refused_lines``, and return the valid lines."""
    with cached(parse_lines(LINE_FEED.read(store.spark, *paths))) as parsed:
        return (
            store.table(LOADED_LINES)
            .upsert(quarantine_lines(store, parsed).distinct())
            .rows
        )


def sample_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all lines and return each with a validity flag and, if valid, its typed reading."""
    store = create_working_store(spark, data_dir)
    load_lines(store, land_lines(store.read(LINES)))
    loaded = store.read(LOADED_LINES).select(
        "line_id", lit(True).alias("valid"), *READING.names
    )
    rejected = store.read(REJECTED_LINES).select("line_id", lit(False).alias("valid"))
    return loaded.unionByName(rejected, allowMissingColumns=True)
