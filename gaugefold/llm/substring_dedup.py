"""Remove all long duplicate substrings from a corpus using sharded suffix arrays.

A suffix array only finds duplicates within its shard, so sharding is content-based. Each window of
the minimum length selects an *anchor* (minimizer), its substring with the smallest hash. Adjacent
windows with the same anchor form a *segment*. Identical windows select identical anchors, so they
are assigned to the same shard.

Initially, only segment fingerprints are shuffled. Identical segments are counted and deduplicated
before suffix sorting, and a segment with a unique anchor needs no sorting. A hot anchor, one with
too many distinct segments for a shard, is split by re-segmenting them with longer anchors.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    make_valid_utf8,
    struct,
    substring,
    transform,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema

from gaugefold.llm.documents import (
    total_span_length,
    document_key,
    bind_once,
    map_data,
    merge_span_array,
    text_bytes,
)
from gaugefold.llm.hashing import (
    hash_byte_strings,
    run_start_mask,
    rolling_hashes,
    winnow,
)
from gaugefold.llm.staging import prefilter_by_keys, staged
from gaugefold.llm.suffix_array import find_repeated_spans

MIN_REPEAT_BYTES = 400

# The target shard size fits the CPU cache, but a single anchor may add up to MAX_ANCHOR_BYTES.
_SHARD_BYTES = 1 << 17
MAX_ANCHOR_BYTES = 1 << 20

# The slack (window length minus anchor length) shrinks by this factor when a hot anchor is split.
_NARROWING = 20

_BLOCK_WINDOWS = 1 << 16
_SEGMENT_FIELDS = ("offset", "size", "extent", "anchor", "digest")


def _segment_block(data: bytes, length: int, slack: int) -> np.ndarray:
    """Segment a block using anchors of ``length - slack`` bytes, returning one array row per field.

    Periodic text produces runs of identical segments. Each run is listed once, with an ``extent``
    that exceeds its ``size`` and reaches the end of the run.
    """
    hashes = rolling_hashes(
        np.frombuffer(data, np.uint8).astype(np.int64), length - slack
    )
    anchors, starts = winnow(hashes, slack + 1)
    stops = np.append(starts[1:] - 1 + length, len(data))
    digests = hash_byte_strings(
        [data[a:b] for a, b in zip(starts.tolist(), stops.tolist())]
    )
    run_indices = np.flatnonzero(run_start_mask(digests))
    run_stops = np.append(stops[run_indices[1:] - 1], len(data))
    starts, stops, anchors = (
        starts[run_indices],
        stops[run_indices],
        anchors[run_indices],
    )
    return np.array(
        [
            starts,
            stops - starts,
            run_stops - starts,
            hashes[anchors],
            digests[run_indices],
        ]
    )


def _segment_text(data: bytes, length: int, slack: int) -> np.ndarray:
    """Segment a text block by block to bound working memory on long texts."""
    blocks = [np.empty((len(_SEGMENT_FIELDS), 0), np.int64)]
    for start in range(0, len(data) - length + 1, _BLOCK_WINDOWS):
        blocks.append(
            _segment_block(
                data[start : start + _BLOCK_WINDOWS + length - 1], length, slack
            )
        )
        blocks[-1][0] += start
    return np.hstack(blocks)


def _extract_segments(pieces: DataFrame, length: int, slack: int) -> DataFrame:
    """Segment ``pieces``, whose rows hold the ``data`` of a ``doc`` starting at byte ``base``."""
    schema = ", ".join(f"{name} array<long>" for name in _SEGMENT_FIELDS)
    segmented = map_data(
        pieces, partial(_segment_text, length=length, slack=slack), schema
    )
    return staged(segmented.select("doc", "base", inline(arrays_zip(*_SEGMENT_FIELDS))))


def _stage_position_lists(position_lists: DataFrame) -> DataFrame:
    """Stage position lists with a sort-merge join hint.

    They are far larger in memory than on disk, so they must not be broadcast.
    """
    return staged(position_lists).hint("merge")


def _with_segment_data(segments: DataFrame, pieces: DataFrame) -> DataFrame:
    """Deduplicate segments and extract each one as a new piece with ``anchor`` and ``hot``."""
    segment_list = collect_list(struct("offset", "size", "anchor", "hot")).alias(
        "wanted"
    )
    join_keys = ["doc", "base"]
    distinct_segments = segments.dropDuplicates(["anchor", "digest"])
    positions = _stage_position_lists(
        distinct_segments.groupBy(join_keys).agg(segment_list)
    )

    def slice_segments(data: Column) -> Column:
        return transform(
            "wanted",
            lambda segment: struct(
                (col("base") + segment.offset).alias("base"),
                substring(data, segment.offset + 1, segment["size"]).alias("data"),
                segment.anchor.alias("anchor"),
                segment.hot.alias("hot"),
            ),
        )

    sources = (
        prefilter_by_keys(pieces, positions, "doc.doc_id")
        .join(positions, join_keys)
        .dropDuplicates(join_keys)
    )
    return staged(sources.select("doc", inline(bind_once(col("data"), slice_segments))))


def _classify_segments(
    pieces: DataFrame, length: int, slack: int, max_anchor_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of exact duplicate segments, and the distinct segments sharing an anchor."""
    segments = _extract_segments(pieces, length, slack)
    is_duplicate = (count("*") > 1) | bool_or(col("extent") > col("size"))
    variants = staged(
        segments.groupBy("anchor", "digest").agg(
            is_duplicate.alias("repeats"), F.max("size").alias("size")
        )
    )
    start = col("base") + col("offset")
    duplicate_spans = segments.join(
        variants.where("repeats"), ["anchor", "digest"], "semi"
    ).select("doc", start.alias("start"), (start + col("extent")).alias("stop"))
    # With zero slack, an anchor covers its whole window and cannot be split any further.
    is_hot = (F.sum("size") > max_anchor_bytes) & lit(slack > 0)
    anchors = variants.groupBy("anchor").agg(
        count("*").alias("variants"), is_hot.alias("hot")
    )
    shared_anchors = staged(anchors.where("variants > 1"))
    candidates = prefilter_by_keys(segments, shared_anchors, "anchor").join(
        shared_anchors, "anchor"
    )
    return duplicate_spans, _with_segment_data(candidates, pieces)


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Group rows sorted by anchor into shards, never splitting an anchor across shards."""
    rows = (row for batch in batches for row in batch.to_pylist())
    shard, shard_bytes = [], 0
    for _, anchor_rows in groupby(rows, itemgetter("anchor")):
        for row in anchor_rows:
            shard.append(row)
            shard_bytes += len(row["data"])
        if shard_bytes >= _SHARD_BYTES:
            yield shard
            shard, shard_bytes = [], 0
    if shard:
        yield shard


def _suffix_sorted_spans(pieces: DataFrame, length: int) -> DataFrame:
    schema = pieces.select(
        "doc", col("base").alias("start"), col("base").alias("stop")
    ).schema
    arrow_schema = to_arrow_schema(schema)

    def find_partition_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches):
            row_indices, starts, stops = find_repeated_spans(
                [row["data"] for row in shard], length
            )
            bases = np.array([row["base"] for row in shard])[row_indices]
            docs = [shard[i]["doc"] for i in row_indices]
            yield pa.record_batch(
                [docs, bases + starts, bases + stops], schema=arrow_schema
            )

    # Suffix sorting costs far more per byte than Spark assumes, so set an explicit partition count
    # to stop AQE from coalescing these partitions.
    n_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_anchor = pieces.repartition(n_partitions, "anchor").sortWithinPartitions(
        "anchor"
    )
    return by_anchor.mapInArrow(find_partition_spans, schema)


def _find_duplicate_spans(
    texts: DataFrame, length: int, max_anchor_bytes: int
) -> DataFrame:
    """Return overlapping ``(doc, start, stop)`` spans that cover exactly the repeated windows."""
    pieces = texts.withColumn("base", lit(0).cast("long"))
    slack = length * 2 // 3
    spans, sort_inputs = [], []
    while True:
        duplicate_spans, candidates = _classify_segments(
            pieces, length, slack, max_anchor_bytes
        )
        spans.append(duplicate_spans)
        sort_inputs.append(candidates.where("NOT hot").drop("hot"))
        pieces = candidates.where("hot").select("doc", "base", "data")
        slack = slack // _NARROWING
        if pieces.isEmpty():
            suffix_array_spans = _suffix_sorted_spans(
                reduce(DataFrame.union, sort_inputs), length
            )
            return reduce(DataFrame.union, spans, suffix_array_spans)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove ``spans`` from ``data`` and concatenate the remaining bytes."""
    starts = array_prepend(spans["stop"], 0)
    stops = array_append(spans["start"], F.length(data).cast("long"))
    gaps = zip_with(
        starts, stops, lambda a, b: substring(data, a + 1, b - a).cast("string")
    )
    return array_join(gaps, "").cast("binary")


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
) -> DataFrame:
    """Remove all occurrences of every ``min_bytes``-byte substring that appears more than once.

    Returns ``doc_id``, ``n_bytes``, the removed byte ``spans``, ``n_removed``, the ``kept`` bytes
    and their decoded ``text``, in which partially removed characters become U+FFFD. Matches may
    overlap or occur within one document, but never cross document boundaries. Texts are never
    truncated, and null texts are treated as empty. Each input row produces one output row,
    regardless of its id, and duplicate rows count as duplicate text. Extra columns are ignored, and
    empty input gives empty output. ``max_anchor_bytes`` bounds task memory without affecting the
    result.
    """
    texts = docs.select(document_key(), text_bytes())
    merged_spans = merge_span_array(collect_set(struct("start", "stop"))).alias("spans")
    doc_spans = _stage_position_lists(
        _find_duplicate_spans(texts, min_bytes, max_anchor_bytes)
        .groupBy("doc")
        .agg(merged_spans)
    )
    spans = coalesce("spans", array())
    return (
        texts.join(doc_spans, "doc", "left")
        .select(
            "doc.doc_id",
            F.length("data").cast("long").alias("n_bytes"),
            spans.alias("spans"),
            total_span_length(spans).alias("n_removed"),
            bind_once(col("data"), lambda data: _remove_spans(data, spans)).alias(
                "kept"
            ),
        )
        .withColumn("text", make_valid_utf8(col("kept").cast("string")))
    )
