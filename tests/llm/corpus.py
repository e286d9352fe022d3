"""Small test corpora and helpers. All texts are synthetic."""

from collections.abc import Callable, Iterable, Sequence
from itertools import combinations, product
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit
from pyspark.sql.types import StructType

from tests.builders import make_dataframe

_VOCABULARY = [
    "".join(letters)
    for letters in product("bdfgklmnprst", "aeiouéñ", "lmnrst", "aeiou")
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "doc row data line lines place words tokens score kept spans host rule slot".split()
)


def generate_text(seed: object, n_words: int) -> str:
    return " ".join(Random(str(seed)).choices(_VOCABULARY, k=n_words))


def replace_random_words(text: str, n_edits: int, seed: object) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in Random(str(seed)).sample(range(len(words)), n_edits):
        words[index] = generate_text((seed, index), 1)
    return " ".join(words)


EDGE_CASE_DOCS = [
    (1001, None),
    (1002, ""),
    (1003, " \t\r\n\x0b\x0c \n"),
    (1004, "one"),
    (
        1005,
        "İ ẞ\u00a0non-breaking\u2003space 漢字 😀\x00 e\u0301\r\n\x1c <|endoftext|>",
    ),
    (1006, generate_text("very long", 60_000)),
    (None, generate_text("no id", 90)),
    (None, generate_text("no id either", 90)),
    (None, None),
    (1007, generate_text("repeated row", 90)),
    (1007, generate_text("repeated row", 90)),
    (1008, generate_text("repeated id", 90)),
    (1008, generate_text("the same id again", 90)),
    (-(2**63), generate_text("tie", 90)),
    (2**63 - 1, generate_text("tie", 90)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from rows of ID, text and optional language and source.

    Also adds extra columns that must not affect results.
    """
    schema = StructType.fromDDL("doc_id long, text string, lang string, source string")
    docs = make_dataframe(spark, schema, [(*row, None, None)[:4] for row in rows])
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return docs.withColumns({"n_chars": length("text").cast("long"), **extra_columns})


def find_component_roots(
    items: Sequence, is_linked: Callable[[object, object], bool]
) -> list[int]:
    """Return the lowest index in each item's connected component, by checking all pairs."""
    roots = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if roots[i] != roots[j] and is_linked(items[i], items[j]):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return roots


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that both contain the same rows in any order, including nulls and nested values."""

    def normalize(value: object) -> object:
        return (
            tuple(map(normalize, value)) if isinstance(value, tuple | list) else value
        )

    assert sorted(map(normalize, actual.collect()), key=repr) == sorted(
        map(normalize, expected), key=repr
    )


def find_true_runs(flags: Sequence[bool]) -> list[tuple[int, int]]:
    """Return the start and exclusive stop index of each maximal run of true flags."""
    boundaries = [
        i
        for i, (prev, curr) in enumerate(zip([False, *flags], [*flags, False]))
        if prev != curr
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))
