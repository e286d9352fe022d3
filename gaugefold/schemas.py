"""The data model: declared schemas and keys.

A *series* is one parameter of one instance. A *sample* is one reading of a series. A *cell*
aggregates one series, for one project, over one calendar bucket. Timestamps are timezone-naive UTC.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()
DATE = DateType()
BOOLEAN = BooleanType()
BYTES = BinaryType()
ID_LIST = ArrayType(LONG)
VECTOR = ArrayType(DOUBLE)


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


SERIES_KEY = ("instance_id", "parameter_id")
PROJECT_SERIES_KEY = ("project_id", *SERIES_KEY)
PROJECT_PARAMETER_KEY = ("project_id", "parameter_id")
MEMBERSHIP_KEY = ("project_id", "instance_id")
SAMPLE_KEY = (*SERIES_KEY, "time_period", "time")
CELL_KEY = (*PROJECT_SERIES_KEY, "time_period", "time")

SERIES_TIME = schema(instance_id=LONG, parameter_id=LONG, time=TIME)
CELL_MEASURES = schema(
    max_value=DOUBLE, min_value=DOUBLE, avg_value=DOUBLE, sum_value=DOUBLE
)
MEASURES = tuple(CELL_MEASURES.names)

READING = schema(SERIES_TIME, time_period=TEXT, value=DOUBLE)
SAMPLE = schema(READING, written_at=TIME)
WRITE = schema(schema(write_id=LONG), SAMPLE)
CELL = schema(
    schema(project_id=LONG), SERIES_TIME, schema(time_period=TEXT), CELL_MEASURES
)

PROJECT = schema(project_id=LONG, name=TEXT, instances=ID_LIST)
INSTANCE = schema(instance_id=LONG, name=TEXT, parameters=ID_LIST)
PARAMETER = schema(
    parameter_id=LONG, name=TEXT, unit=TEXT, min_value=DOUBLE, max_value=DOUBLE
)

SAMPLE_LINE = schema(line_id=LONG, received_at=TIME, line=TEXT)
PROJECT_CHANGE = schema(
    change_id=LONG, project_id=LONG, instance_id=LONG, change_type=TEXT, changed_at=TIME
)
READ_REQUEST = schema(
    request_id=LONG,
    project_id=LONG,
    instance_id=LONG,
    parameter_id=LONG,
    time_period=TEXT,
    from_time=TIME,
    to_time=TIME,
    max_rows=INT,
)
REFRESH_RUN = schema(
    run_id=LONG, time_period=TEXT, lag_periods=INT, started_at=TIME, finished_at=TIME
)
