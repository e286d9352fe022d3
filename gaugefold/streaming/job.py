"""Streaming job definition and query startup."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaugefold.sources.keyed_table import BatchId
from gaugefold.sources.landing import Feed
from gaugefold.sources.layout import TableSpec
from gaugefold.sources.tables import Store


@dataclass(frozen=True)
class StreamJob:
    """A streaming job, defined by its input feeds and micro-batch handler.

    Attributes:
        name: identifies the job's checkpoint within a store.
        feeds: the input feeds, which are unioned by name with nulls for missing columns.
        handle: writes one micro-batch. It must be idempotent for a given batch.
        prepare: a streaming transformation to apply first.
        continues: the external tables that the job updates incrementally. Bootstrap them with
            ``Store.adopt`` first.
    """

    name: str
    feeds: tuple[Feed, ...]
    handle: Callable[[Store, DataFrame, BatchId], object]
    prepare: Callable[[DataFrame], DataFrame] | None = None
    continues: tuple[TableSpec, ...] = ()

    def start(
        self,
        store: Store,
        *landing_dirs: str,
        every: timedelta | None = None,
        max_bytes_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query from the store's checkpoint, with one landing folder per feed.

        ``every`` is the processing-time trigger interval. If it is None, the query processes all
        available files and stops.
        """
        streams = [
            feed.stream(store.spark, landing_dir, max_bytes_per_batch)
            for feed, landing_dir in zip(self.feeds, landing_dirs, strict=True)
        ]
        return self.start_on(store, streams, every)

    def start_on(
        self, store: Store, streams: Sequence[DataFrame], every: timedelta | None = None
    ) -> StreamingQuery:
        """Like ``start``, for streams from any source that match the feeds' schemas."""
        df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), streams)
        if self.prepare:
            df = self.prepare(df)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.handle(store, batch_df, BatchId(self.name, batch_id))

        writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
        if every is not None:
            writer = writer.trigger(processingTime=f"{every.total_seconds()} seconds")
        else:
            writer = writer.trigger(availableNow=True)
        return writer.start(checkpointLocation=f"{store.path}/_streams/{self.name}")
