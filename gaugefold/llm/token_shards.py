"""Write a corpus as binary shards of token ids, in training order.

Documents are packed into fixed-length sequences. A keyed permutation assigns each sequence a global
slot, and each range of slots becomes one file of fixed-size records. A trainer can therefore read
the files sequentially and resume at any slot with one seek. A complete output folder contains:

- ``shard-<number>.bin``: the records, as little-endian unsigned integers,
- ``index/``: a Parquet table that maps each slot to its documents,
- ``manifest.json``: the layout. It is written last, so a folder without it is incomplete.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from hashlib import sha256
from itertools import groupby, islice
from math import ceil
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    floor,
    length,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from gaugefold.llm.byte_bpe import ENCODE_BATCH_BYTES, Tokenizer
from gaugefold.llm.documents import split_batch, text_bytes, iter_column_values
from gaugefold.llm.feistel import permute
from gaugefold.llm.staging import frugal_writes, staged
from gaugefold.sources.files import Folder

# Documents are packed in independent streams, each of which pads only its last sequence.
_DOCUMENTS_PER_STREAM, _MAX_STREAMS = 256, 1 << 18

# Shards are written in multiple passes, so only a fraction of the tokens is shuffled at a time.
_PASSES = 3

_ROWS_PER_BATCH = 512
_MANIFEST_FILE = "manifest.json"


@dataclass(frozen=True)
class ShardLayout:
    """Sequence and shard sizes, and the permutation key that determines the training order."""

    sequence_length: int = 2048
    sequences_per_shard: int = 8192
    key: str = "epoch-0"


@dataclass(frozen=True)
class Manifest(ShardLayout):
    """A shard layout plus the token dtype, end-of-text (and padding) id, and sequence count."""

    dtype: str = "<u2"
    end_of_text: int = 0
    sequences: int = 0

    @property
    def stride(self) -> int:
        """The record size in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def shards(self) -> int:
        """The number of shard files; all but the last are full."""
        return ceil(self.sequences / self.sequences_per_shard)


def _shard_name(number: int) -> str:
    return f"shard-{number:08d}.bin"


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _to_record_batches(
    rows: Iterator[tuple], schema: StructType
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*batch_rows))), schema=to_arrow_schema(schema)
        )


def _pack_sequences(
    docs: Iterable[tuple], manifest: Manifest
) -> Iterator[tuple[int, list, bytes]]:
    """Pack ``(doc_id, token_ids)`` pairs into records, yielding ``(n_tokens, doc_ids, record)``."""
    record = np.empty(manifest.sequence_length, manifest.dtype)
    n_tokens, doc_ids = 0, []
    for doc_id, token_ids in docs:
        token_ids = np.append(token_ids, manifest.end_of_text)
        while len(token_ids):
            chunk_size = min(len(token_ids), len(record) - n_tokens)
            record[n_tokens : n_tokens + chunk_size] = token_ids[:chunk_size]
            n_tokens = n_tokens + chunk_size
            token_ids = token_ids[chunk_size:]
            doc_ids.append(doc_id)
            if n_tokens == len(record):
                yield n_tokens, doc_ids, record.tobytes()
                n_tokens, doc_ids = 0, []
    if n_tokens:
        record[n_tokens:] = manifest.end_of_text
        yield n_tokens, doc_ids, record.tobytes()


def _build_sequences(
    docs: DataFrame, tokenizer: Tokenizer, manifest: Manifest
) -> DataFrame:
    """Tokenize and pack documents into sequences keyed by ``stream`` and per-stream ``number``."""
    schema = (
        StructType.fromDDL("stream long, number long, n_tokens int")
        .add("doc_ids", ArrayType(docs.schema["doc_id"].dataType))
        .add("record", "binary")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for part in split_batch(batch, ENCODE_BATCH_BYTES):
                encoded = zip(
                    part["doc_id"].to_pylist(),
                    iter_column_values(tokenizer.encode(part["data"])),
                )
                yield from zip(part["stream"].to_pylist(), encoded)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for stream, group in groupby(encode_batches(batches), itemgetter(0)):
            for number, sequence in enumerate(
                _pack_sequences(map(itemgetter(1), group), manifest)
            ):
                yield stream, number, *sequence

    n_streams = min(docs.count() // _DOCUMENTS_PER_STREAM + 1, _MAX_STREAMS)
    return (
        docs.select("doc_id", text_bytes())
        .where(length("data") > 0)
        .withColumn("lot", xxhash64(lit(manifest.key), "doc_id", "data"))
        .withColumn("stream", pmod("lot", lit(n_streams)))
        .repartition("stream")
        .sortWithinPartitions("stream", "lot", "doc_id")
        .mapInArrow(
            lambda batches: _to_record_batches(pack_partition(batches), schema), schema
        )
    )


def _assign_slots(sequences: DataFrame, manifest: Manifest) -> DataFrame:
    """Assign each sequence a slot by permuting its global index across all streams."""

    @arrow_udf("long")
    def to_slot(indices: pa.Array) -> pa.Array:
        return pa.array(permute(indices.to_numpy(), manifest.sequences, manifest.key))

    # The number of streams is bounded, so a single-partition window and a broadcast are both safe.
    offset = F.sum("count").over(Window.orderBy("stream")) - col("count")
    offsets = staged(
        sequences.groupBy("stream").count().select("stream", offset.alias("first"))
    )
    with_offsets = sequences.join(broadcast(offsets), "stream")
    slotted = with_offsets.withColumn("slot", to_slot(col("first") + col("number")))
    return slotted.select(
        "slot",
        floor(col("slot") / manifest.sequences_per_shard).cast("int").alias("shard"),
        (col("slot") % manifest.sequences_per_shard * manifest.stride).alias("offset"),
        "n_tokens",
        "doc_ids",
        "record",
    )


def _write_range(slotted: DataFrame, shards: range, uri: str) -> DataFrame:
    """Write ``shards``, one per task, as a side effect of evaluating the returned index rows.

    Each file is renamed into place only once complete, and retries write identical bytes.
    """
    schema = StructType(slotted.drop("record").schema.fields).add("sha256", "string")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        fs, folder = _resolve_filesystem(uri)
        rows = (
            row
            for batch in batches
            for part in split_batch(batch)
            for row in part.to_pylist()
        )
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            temp_path = f"{folder}/_draft-{uuid4().hex}"
            with fs.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
                for row in shard_rows:
                    stream.write(record := row.pop("record"))
                    yield *row.values(), sha256(record).hexdigest()
            fs.move(temp_path, f"{folder}/{_shard_name(shard)}")

    return (
        slotted.where(col("shard").between(shards.start, shards.stop - 1))
        .repartitionById(len(shards), col("shard") - shards.start)
        .sortWithinPartitions("slot")
        .mapInArrow(
            lambda batches: _to_record_batches(write_partition(batches), schema), schema
        )
    )


def write_token_shards(
    docs: DataFrame,
    tokenizer: Tokenizer,
    path: str,
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Write token shards to ``path``, a new or empty folder accessible to both Spark and pyarrow.

    Returns the index: each ``slot`` with its ``shard``, byte ``offset``, ``n_tokens`` excluding
    padding, ``doc_ids`` and the record's ``sha256``. The first id beyond the vocabulary terminates
    each text, and long texts span multiple sequences. Null and empty texts are skipped. All other
    rows are written, including duplicates and rows with a null id. The output bytes depend only on
    the rows and the layout, not on row order or the cluster. Extra columns are ignored. Empty input
    produces a manifest and an empty index.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.glob("*"):
        raise FileExistsError(f"{path} is not empty.")
    dtype = "<u2" if tokenizer.size < 1 << 16 else "<u4"
    manifest = Manifest(**asdict(layout), dtype=dtype, end_of_text=tokenizer.size)
    sequences = staged(_build_sequences(docs, tokenizer, manifest))
    manifest = replace(manifest, sequences=sequences.count())
    slotted = _assign_slots(sequences, manifest)
    shards = range(max(manifest.shards, 1))
    shards_per_pass = ceil(len(shards) / _PASSES)
    with frugal_writes(spark):
        for start in shards[::shards_per_pass]:
            index = _write_range(
                slotted, shards[start : start + shards_per_pass], folder.uri
            )
            index.write.mode("append").parquet(folder / "index")
    folder.write_text(f"_{_MANIFEST_FILE}", json.dumps(asdict(manifest), indent=2))
    folder.publish(f"_{_MANIFEST_FILE}", _MANIFEST_FILE)
    return spark.read.parquet(folder / "index")


def read_sequences(uri: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield the sequences of a complete folder in training order, starting at ``first_slot``.

    Does not require Spark.
    """
    fs, folder = _resolve_filesystem(uri)
    with fs.open_input_stream(f"{folder}/{_MANIFEST_FILE}") as stream:
        manifest = Manifest(**json.loads(stream.read()))
    first_shard, n_skipped = divmod(
        min(first_slot, manifest.sequences), manifest.sequences_per_shard
    )
    for shard in range(first_shard, manifest.shards):
        with fs.open_input_file(f"{folder}/{_shard_name(shard)}") as stream:
            stream.seek(n_skipped * manifest.stride if shard == first_shard else 0)
            while record := stream.read(manifest.stride):
                yield np.frombuffer(record, manifest.dtype)
