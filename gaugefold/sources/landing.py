"""Landing folders, where upstream systems deliver files for batch or streaming ingestion.

Typed rows arrive as Parquet. Raw agent text arrives as JSON lines, each wrapped by the receiver in
the envelope ``{"line_id": ..., "received_at": ..., "line": "<the text as sent>"}``.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from gaugefold.schemas import PROJECT_CHANGE, SAMPLE, SAMPLE_LINE, WRITE
from gaugefold.sources.files import Folder
from gaugefold.sources.layout import TableSpec
from gaugefold.sources.scratch import new_folder
from gaugefold.sources.tables import CHANGES, LINES, SAMPLES, WRITES

# Maximum input bytes per cluster core in each micro-batch when streaming a stored table.
BATCH_BYTES_PER_CORE = 128 * 1024**2


@dataclass(frozen=True)
class Feed:
    """A file source for one type of landed data.

    Attributes:
        table: the stored table that holds the feed's historical rows.
        schema: the schema of the files.
        arrival: the arrival timestamp column.
        format: the Spark data source format, configured by ``options``.
    """

    table: TableSpec
    schema: StructType
    arrival: str
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, *paths: str) -> DataFrame:
        """Read the given files or folders as a batch, including subfolders."""
        return self._load(spark.read, list(map(str, paths)))

    def stream(
        self,
        spark: SparkSession,
        landing_dir: str,
        max_bytes_per_batch: int | None = None,
    ) -> DataFrame:
        """Read the landing folder as a stream, processing each file once."""
        return self._load(
            _build_stream_reader(spark, max_bytes_per_batch), str(landing_dir)
        )

    def stream_stored(
        self, spark: SparkSession, path: str, min_batches: int = 1
    ) -> DataFrame:
        """Read the feed's stored table as a stream from its Parquet file or folder."""
        parent, _, name = path.rpartition("/")
        # Spark's streaming file source needs a folder or a glob, so match a single file by glob.
        source = f"{parent}/{{{name}}}" if Folder(spark, parent).is_file(name) else path
        batch_bytes = max(Folder(spark, path).size() // min_batches, 1)
        max_bytes = min(
            batch_bytes, BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        return (
            _build_stream_reader(spark, max_bytes).schema(self.schema).parquet(source)
        )

    def writer(self, rows: DataFrame) -> DataFrameWriter:
        """Return a writer configured with this feed's format and options."""
        return rows.write.format(self.format).options(**self.options)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, path: str | list[str]
    ) -> DataFrame:
        return reader.load(
            path, self.format, self.schema, recursiveFileLookup=True, **self.options
        )


def _build_stream_reader(
    spark: SparkSession, max_bytes: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader


SAMPLE_FEED = Feed(SAMPLES, SAMPLE, "written_at")
WRITE_FEED = Feed(WRITES, WRITE, "written_at")
CHANGE_FEED = Feed(CHANGES, PROJECT_CHANGE, "changed_at")
# The receiver generates the envelope, so a malformed one fails the read and is not quarantined.
LINE_FEED = Feed(
    LINES,
    SAMPLE_LINE,
    "received_at",
    "json",
    {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]", "mode": "FAILFAST"},
)


def land_lines(lines: DataFrame) -> str:
    """Write stored lines to a new landing folder for re-ingestion and return its path."""
    landing_dir = f"{new_folder(lines.sparkSession, 'landing', temporary=True)}/lines"
    LINE_FEED.writer(lines).save(landing_dir)
    return landing_dir
