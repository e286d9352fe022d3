"""Shared helpers for document DataFrames with ``doc_id`` and ``text`` columns.

Null text is treated as empty. Ids may be null or duplicated, so documents use a composite key of
id and text. Other columns are packed into a struct to avoid name collisions with temporary columns.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    lit,
    nullif,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Input bytes per slice, which limits the results a Python worker holds in memory at once.
_SLICE_BYTES = 2 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, aliased to ``data``."""
    return text_or_empty().cast("binary").alias("data")


def document_key() -> Column:
    """Build the composite key ``doc``, which identifies documents and sorts by id, nulls last."""
    doc_id = col("doc_id")
    key_fields = {
        "unnumbered": doc_id.isNull(),
        "doc_id": doc_id,
        "text_hash": xxhash64(text_or_empty()),
    }
    # Make fields nullable to match the stored schema, or joins cast the key and add a shuffle.
    nullable_fields = [
        nullif(field, lit(None)).alias(name) for name, field in key_fields.items()
    ]
    return struct(*nullable_fields).alias("doc")


def pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a ``row`` struct keyed by ``doc``. Unpack with ``select("row.*")``."""
    return docs.select(document_key(), struct("*").alias("row"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` uses it."""
    return transform(array(value), lambda bound: func(bound))[0]


def merge_span_array(spans: Column) -> Column:
    """Merge overlapping or adjacent ``(start, stop)`` spans into a sorted array of disjoint spans."""

    def merge_sorted(starts: Column, stops: Column) -> Column:
        # With endpoints sorted independently, a merged span ends where a stop precedes the next start.
        merged_starts = F.filter(
            starts, lambda pos, i: (i == 0) | (get(stops, i - 1) < pos)
        )
        merged_stops = F.filter(
            stops, lambda pos, i: coalesce(pos < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_stops,
            lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
        )

    return bind_once(
        sort_array(spans["start"]),
        lambda starts: bind_once(
            sort_array(spans["stop"]), lambda stops: merge_sorted(starts, stops)
        ),
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )


def split_batch(
    batch: pa.RecordBatch, max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of at most ``max_bytes``. An oversized row gets its own slice."""
    if batch.num_rows > 1 and batch.nbytes > max_bytes:
        midpoint = batch.num_rows // 2
        yield from split_batch(batch.slice(0, midpoint), max_bytes)
        yield from split_batch(batch.slice(midpoint), max_bytes)
    elif batch.num_rows:
        yield batch


def iter_column_values(column: pa.Array) -> Iterator:
    """Iterate over values as bytes for binary columns, or NumPy arrays for list columns."""
    return iter(column.to_numpy(zero_copy_only=False))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.Array], list[pa.Array]],
    schema: str,
    max_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to the ``data`` column and replace it with the output columns in ``schema``.

    Results are streamed per slice, so a worker never buffers the output of a whole Arrow batch.
    """
    passthrough_fields = [field for field in df.schema if field.name != "data"]
    output_schema = StructType(passthrough_fields + StructType.fromDDL(schema).fields)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in split_batch(batch, max_bytes):
                passthrough_cols = [
                    batch_slice[field.name] for field in passthrough_fields
                ]
                yield from split_batch(
                    pa.record_batch(
                        passthrough_cols + func(batch_slice["data"]),
                        names=output_schema.names,
                    )
                )

    return df.mapInArrow(process_batches, output_schema)


def map_data(df: DataFrame, func: Callable[[bytes], tuple], schema: str) -> DataFrame:
    """Apply ``map_slices`` with a row-wise function that maps each value to a tuple."""
    arrow_types = [
        to_arrow_type(field.dataType) for field in StructType.fromDDL(schema)
    ]

    def process_slice(data: pa.Array) -> list[pa.Array]:
        output_cols = zip(*map(func, iter_column_values(data)))
        return [
            pa.array(values, arrow_type)
            for values, arrow_type in zip(output_cols, arrow_types)
        ]

    return map_slices(df, process_slice, schema)
