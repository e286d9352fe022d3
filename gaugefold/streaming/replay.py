"""Replay stored tables through a streaming job, to backfill its output or to test it."""

from collections.abc import Collection
from datetime import timedelta
from math import ceil

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64, zeroifnull

from gaugefold.functions.clock import ONE_MINUTE, units_since_epoch
from gaugefold.functions.measures import integer_divide
from gaugefold.operators.joins import broadcast_if_small
from gaugefold.sources.files import Folder
from gaugefold.sources.landing import Feed
from gaugefold.sources.scratch import new_folder
from gaugefold.sources.tables import Store
from gaugefold.streaming.job import StreamJob

# Minimum number of batches for a staged table, and maximum rows per core in each batch.
MIN_REPLAY_BATCHES = 3
DROP_ROWS_PER_CORE = 5_000_000


def replay(
    job: StreamJob, store: Store, in_order: Collection[Feed] = (), min_batches: int = 1
) -> None:
    """Stream each feed's input table into ``store``, on which the job must not have run before.

    A table's files are read in place, with as many per batch as the cluster can process at once.
    Its rows are instead staged in batches by arrival time if its feed is listed in ``in_order``,
    if it is not stored as plain files, or if it has fewer files than ``min_batches``. Staged
    batches are published one at a time while the job runs. In both cases, a larger table produces
    more batches rather than larger ones.
    """
    streams, staging_dirs, num_batches = [], [], 0
    for feed in job.feeds:
        df = store.delivered(feed.table)
        path = store.delivered_path(feed.table)
        if path and feed not in in_order and len(df.inputFiles()) >= min_batches:
            streams.append(feed.stream_stored(store.spark, path, min_batches))
        else:
            staging_dirs.append(
                Folder(store.spark, new_folder(store.spark, "replay", temporary=True))
            )
            num_batches = max(
                num_batches, _write_replay_batches(feed, df, staging_dirs[-1])
            )
            streams.append(feed.stream(store.spark, staging_dirs[-1].make("landing")))

    _publish_replay_batch(staging_dirs, 0)
    query = job.start_on(store, streams, every=timedelta(0))
    try:
        query.processAllAvailable()
        for batch_index in range(1, num_batches):
            _publish_replay_batch(staging_dirs, batch_index)
            query.processAllAvailable()
    finally:
        query.stop()


def _write_replay_batches(feed: Feed, df: DataFrame, staging_dir: Folder) -> int:
    """Write ``df`` as similarly sized batches in arrival order and return the batch count.

    One row count per arrival minute is collected to the driver. Rows within a minute are positioned
    by key hash, so even a bulk load with a single timestamp is split across batches.
    """
    spark = df.sparkSession
    with_minute = df.withColumn(
        "minute", zeroifnull(units_since_epoch(feed.arrival, ONE_MINUTE))
    )
    counts = with_minute.groupBy("minute").count().toArrow().sort_by("minute")
    total_rows = pc.sum(counts["count"]).as_py() or 1
    num_batches = max(
        MIN_REPLAY_BATCHES,
        ceil(total_rows / DROP_ROWS_PER_CORE / spark.sparkContext.defaultParallelism),
    )
    end_offsets = spark.createDataFrame(
        counts.append_column("end", pc.cumulative_sum(counts["count"]))
    )
    position = col("end") - 1 - pmod(xxhash64(*feed.table.key), "count")
    with_offsets = with_minute.join(
        broadcast_if_small(end_offsets, counts.num_rows), "minute"
    )
    batched = with_offsets.select(
        *feed.schema.names,
        integer_divide(position * num_batches, total_rows).alias("drop"),
    )
    feed.writer(batched).partitionBy("drop").save(staging_dir / "waiting")
    return num_batches


def _publish_replay_batch(staging_dirs: Collection[Folder], batch_index: int) -> None:
    for staging_dir in staging_dirs:
        if staging_dir.exists(f"waiting/drop={batch_index}"):
            staging_dir.publish(f"waiting/drop={batch_index}", f"landing/{batch_index}")
