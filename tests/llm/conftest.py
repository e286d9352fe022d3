import base64
import os
from pathlib import Path

import pytest
import tiktoken

from gaugefold.llm.byte_bpe import DEFAULT_RANK_FILE, SPLIT_PATTERN, Tokenizer


@pytest.fixture(scope="session")
def corpus_dir():
    """A directory with 1,000 documents and their labels, benchmark and pages."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_rank_file()


@pytest.fixture(scope="session")
def tiktoken_ids():
    """A reference encoder that returns tiktoken's token IDs, using the same vocabulary."""
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")
