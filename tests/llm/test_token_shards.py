"""Test the Feistel permutation and the write/read round trip of token shards."""

from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext

from gaugefold.llm import token_shards
from gaugefold.llm.feistel import permute
from gaugefold.llm.token_shards import ShardLayout, read_sequences, write_token_shards
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_text

LAYOUT = ShardLayout(sequence_length=128, sequences_per_shard=200)
ROWS = [*[(n, generate_text(n, n % 50)) for n in range(600)], *EDGE_CASE_DOCS]


def read_shard_files(shard_dir):
    return [file.read_bytes() for file in sorted(shard_dir.glob("shard-*.bin"))]


@pytest.fixture(scope="module")
def written(spark, tokenizer, tmp_path_factory):
    shard_dir = tmp_path_factory.mktemp("shards") / "with blank"
    index = write_token_shards(
        documents(spark, ROWS), tokenizer, str(shard_dir), LAYOUT
    )
    return shard_dir, index.orderBy("slot").collect()


@given(st.integers(0, 3000), st.text(st.characters(codec="utf-8")))
def test_permute_is_bijective_for_any_size_and_key(size, key):
    assert sorted(permute(np.arange(size), size, key)) == list(range(size))


def test_permutations_are_uncorrelated_with_input_and_each_other():
    indices = np.arange(10_000)
    permuted_a, permuted_b = (permute(indices, len(indices), key) for key in "ab")
    correlations = np.corrcoef(
        [indices, permuted_a, permuted_b, np.roll(permuted_a, 1)]
    ) - np.eye(4)
    assert np.abs(correlations).max() < 0.05
    assert permute(indices[777:778], len(indices), "a") == permuted_a[777]
    with pytest.raises(ValueError):
        permute(indices, 5, "a")


def test_inverting_permutation_recovers_each_text_exactly_once(
    written, tokenizer, tiktoken_ids
):
    shard_dir, index = written
    sequences = np.array(list(read_sequences(str(shard_dir))))
    tokens = (
        sequences[permute(np.arange(len(index)), len(index), LAYOUT.key)]
        .ravel()
        .tolist()
    )
    doc_tokens = [
        list(ids)
        for is_end, ids in groupby(tokens, tokenizer.size.__eq__)
        if not is_end
    ]
    assert sorted(doc_tokens) == sorted(tiktoken_ids(text) for _, text in ROWS if text)
    assert sum(row.n_tokens for row in index) == sum(map(len, doc_tokens)) + len(
        doc_tokens
    )
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        doc_id for doc_id, text in ROWS if text
    }


def test_index_offsets_point_to_fixed_length_records(written):
    shard_dir, index = written
    shards = read_shard_files(shard_dir)
    assert [row.slot for row in index] == list(range(sum(map(len, shards)) // 256))
    assert len(shards) > 3 and {len(shard) for shard in shards[:-1]} == {200 * 256}
    for row in index:
        assert (
            sha256(shards[row.shard][row.offset : row.offset + 256]).hexdigest()
            == row.sha256
        )


def test_reading_resumes_at_any_slot(written):
    shard_dir, index = written
    for slot in (1, 199, 200, 437, len(index), len(index) + 5):
        digests = [
            sha256(ids).hexdigest() for ids in read_sequences(str(shard_dir), slot)
        ]
        assert digests == [row.sha256 for row in index[slot:]]


def test_output_is_deterministic_across_row_order_and_task_retries(
    spark, tokenizer, written, tmp_path, monkeypatch
):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost, for the test")

    def flaky_write_range(*args):
        index = original_write_range(*args)
        return index.mapInArrow(fail_on_first_attempt, index.schema)

    original_write_range = token_shards._write_range
    monkeypatch.setattr(token_shards, "_write_range", flaky_write_range)
    docs = documents(spark, ROWS[::-1]).repartition(7)
    index = write_token_shards(docs, tokenizer, str(tmp_path), LAYOUT)
    assert read_shard_files(tmp_path) == read_shard_files(written[0])
    assert index.orderBy("slot").collect() == written[1]


def test_empty_table_writes_complete_output_that_cannot_be_overwritten(
    spark, tokenizer, tmp_path
):
    assert write_token_shards(documents(spark, []), tokenizer, str(tmp_path)).isEmpty()
    assert not list(read_sequences(str(tmp_path)))
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, ROWS), tokenizer, str(tmp_path))
