"""Group near-duplicate documents using bottom-k sketches of their shingle sets.

1. Deduplicate identical sets and build an inverted index over the sketch values.
2. Matching sets share at least about half of their sketches, so each set is indexed only by its
   rarer half. This prefix filter removes boilerplate and sets with no possible match.
3. Compare each remaining set with its representative (``home``), the most typical set in its
   posting lists. This resolves most of a group, however large, with one comparison per member.
4. Split each representative's sets into two *cells*: matched and unmatched. Cells that share a
   posting list are compared in tiles of bounded size, which emit spanning edges, never all pairs.

Each comparison is the union-sketch estimate followed by the exact Jaccard of the full sets.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from gaugefold.llm.bottom_k import JaccardConfig
from gaugefold.llm.documents import (
    document_key,
    map_data,
    pack_rows,
    text_bytes,
    iter_column_values,
)
from gaugefold.llm.staging import prefilter_by_keys, staged
from gaugefold.operators.components import find_connected_components

# Approximate number of shingles per tile side. Each set counts as at least the sketch size.
TILE_SHINGLES = 1 << 17


def _compute_sketches(docs: DataFrame, config: JaccardConfig) -> DataFrame:
    def compute_sketch(data: bytes) -> tuple:
        shingles = config.shingles(data)
        sketch = shingles[: config.sketch_size]
        return (
            len(shingles),
            xxh3_128_digest(shingles),
            sketch,
            config.min_overlap(len(shingles)),
        )

    schema = "n_shingles long, digest binary, sketch array<long>, min_overlap int"
    return staged(
        map_data(docs.select(document_key(), text_bytes()), compute_sketch, schema)
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with its first ``doc`` and a ``set_id``."""
    sketch_aggs = [first(name).alias(name) for name in ("sketch", "min_overlap")]
    sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc").alias("doc"), *sketch_aggs)
    )
    return staged(sets.withColumn("set_id", monotonically_increasing_id()))


def _find_candidate_sets(
    docs: DataFrame, sets: DataFrame, config: JaccardConfig
) -> DataFrame:
    """Return sets that may have a match, with their ``shingles`` and indexed values (``posted``).

    With values ordered by posting list length, the first value that two matching sets share
    is not among the last ``min_overlap - 1`` of either. ``oddness`` is low for typical sets.
    """
    postings = sets.select("set_id", explode("sketch").alias("value"))
    value_counts = staged(
        postings.groupBy("value").agg(count("*").alias("sets")).filter("sets > 1")
    )
    rarest_first = sort_array(collect_list(struct("sets", "value"))).alias("shared")
    prefix_length = size("shared") - col("min_overlap") + 1
    n_unshared = (col("retained") - size("shared")).cast("double")
    rarity = aggregate("shared", n_unshared, lambda acc, entry: acc + 1 / entry.sets)
    candidates = staged(
        postings.join(value_counts, "value")
        .groupBy("set_id")
        .agg(rarest_first)
        .join(sets.withColumn("retained", size("sketch")), "set_id")
        .filter(prefix_length > 0)
        .select(
            "doc",
            "set_id",
            (rarity / col("retained")).alias("oddness"),
            F.slice(col("shared")["value"], 1, prefix_length).alias("posted"),
        )
    )
    texts = prefilter_by_keys(
        docs.select(document_key(), text_bytes()), candidates, "doc.doc_id"
    )
    texts = texts.join(candidates, "doc").dropDuplicates(["doc"])
    return staged(
        map_data(texts, lambda data: (config.shingles(data),), "shingles array<long>")
    )


def _assign_cells(candidates: DataFrame, config: JaccardConfig) -> DataFrame:
    """Assign a ``cell`` (representative and match flag) to each set that shares a posting list."""

    @arrow_udf("boolean")
    def is_similar(left_sets: pa.Array, right_sets: pa.Array) -> pa.Array:
        pairs = zip(iter_column_values(left_sets), iter_column_values(right_sets))
        return pa.array(
            [config.links(left, [right])[0] for left, right in pairs], pa.bool_()
        )

    rank = struct("oddness", "set_id").alias("rank")
    postings = candidates.select("set_id", rank, explode("posted").alias("value"))
    heads = postings.groupBy("value").agg(
        F.min("rank").alias("head"), count("*").alias("sets")
    )
    assignments = (
        postings.join(staged(heads.filter("sets > 1")), "value")
        .groupBy("set_id")
        .agg(F.min("head")["set_id"].alias("home"))
    )
    representatives = candidates.select("set_id", "doc", "shingles").toDF(
        "home", "home_doc", "home_shingles"
    )
    cell = struct(
        "home", is_similar("shingles", "home_shingles").alias("settled")
    ).alias("cell")
    weight = greatest(size("shingles"), lit(config.sketch_size)).alias("weight")
    with_representatives = candidates.join(assignments, "set_id").join(
        representatives, "home"
    )
    return staged(
        with_representatives.select("set_id", "doc", "home_doc", "posted", weight, cell)
    )


def _tiles(cells: DataFrame, tile_shingles: int) -> DataFrame:
    """Return the sets in each ``tile`` with their ``side``. Same-side sets need no comparison."""
    cell, other_cell = col("cell"), col("other")
    postings = cells.select(
        "set_id", "weight", "cell", explode("posted").alias("value")
    )
    cells_by_value = staged(postings.select("value", cell.alias("other")).distinct())
    cell_pair = struct(
        least(cell, other_cell).alias("low"), greatest(cell, other_cell).alias("high")
    )
    pair_members = staged(
        postings.join(cells_by_value, "value")
        .filter((cell != other_cell) | ~cell.settled)
        .select("set_id", "weight", "cell", cell_pair.alias("meeting"))
        .distinct()
    )
    is_low = cell == col("meeting.low")
    is_high = cell == col("meeting.high")
    grid_sizes = pair_members.groupBy("meeting").agg(
        ceil(F.sum(when(is_low, col("weight"))) / tile_shingles).alias("rows"),
        ceil(F.sum(when(is_high, col("weight"))) / tile_shingles).alias("columns"),
    )
    block, other_block = col("own"), col("facing")
    n_blocks = when(is_low, col("rows")).otherwise(col("columns"))
    n_other_blocks = when(is_low, col("columns")).otherwise(col("rows"))
    # A cell paired with itself fills a triangle of tiles; diagonal tiles compare all their sets.
    in_row = is_low & (~is_high | (block <= other_block))
    position = when(in_row, array(block, other_block)).otherwise(
        array(other_block, block)
    )
    side = (
        when(is_low & is_high & (block == other_block), col("set_id"))
        .when(in_row, 0)
        .otherwise(1)
    )
    return (
        pair_members.join(staged(grid_sizes), "meeting")
        .withColumn("own", pmod(xxhash64("set_id"), n_blocks))
        .withColumn("facing", explode(sequence(lit(0), n_other_blocks - 1)))
        .select(
            "set_id",
            "cell",
            struct("meeting", position).alias("tile"),
            side.alias("side"),
        )
    )


def _find_similarity_edges(
    candidates: DataFrame, config: JaccardConfig, tile_shingles: int
) -> DataFrame:
    """Return document edges with the same connected components as the full similarity graph."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        sets = list(iter_column_values(tile["shingles"]))
        edges = config.spanning_links(
            sets, tile["side"].to_numpy(), tile["group"].to_numpy()
        )
        left_indices, right_indices = np.array(list(edges), np.int64).reshape(-1, 2).T
        return pa.table(
            {
                "doc": tile["doc"].take(left_indices),
                "home_doc": tile["doc"].take(right_indices),
            }
        )

    cells = _assign_cells(candidates, config)
    representative_edges = cells.filter("cell.settled AND cell.home != set_id").select(
        "doc", "home_doc"
    )
    group = when(col("cell.settled"), col("cell.home")).otherwise(col("set_id"))
    tile_edges = (
        _tiles(cells, tile_shingles)
        .join(candidates, "set_id")
        .select("tile", "side", group.alias("group"), "doc", "shingles")
        .groupBy("tile")
        .applyInArrow(find_tile_edges, representative_edges.schema)
    )
    endpoint_cols = representative_edges.columns
    return representative_edges.union(tile_edges).select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )


def _assign_components(
    docs: DataFrame, config: JaccardConfig, tile_shingles: int
) -> DataFrame:
    """Return each row's ``doc``, ``n_shingles`` and the ``first`` document of its component."""
    sketches = _compute_sketches(docs, config)
    sets = _deduplicate_sets(sketches)
    roots = find_connected_components(
        _find_similarity_edges(
            _find_candidate_sets(docs, sets, config), config, tile_shingles
        )
    )
    first_docs = sets.join(roots, col("doc") == col("node"), "left").select(
        "digest", coalesce("root", "doc").alias("first")
    )
    return sketches.join(first_docs, "digest", "left").select(
        "doc", "n_shingles", coalesce("first", "doc").alias("first")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    config: JaccardConfig = JaccardConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    A group is a connected component of the similarity graph. The document with the smallest id is
    kept and provides the component id. Null ids sort last, a hash of the text breaks ties, and rows
    with the same id and text get the same result. Texts are never truncated. Null, empty and blank
    texts have no shingles and match nothing. The similarity threshold is inclusive. Extra columns
    are ignored, and empty input produces empty output. ``tile_shingles`` does not affect results.
    """
    return _assign_components(docs, config, tile_shingles).select(
        "doc.doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        (col("doc") == col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, with all columns unchanged."""
    retained_keys = (
        _assign_components(docs, config, TILE_SHINGLES)
        .filter("doc = first")
        .select("doc")
    )
    return (
        pack_rows(docs)
        .dropDuplicates(["doc"])
        .join(staged(retained_keys), "doc", "semi")
        .select("row.*")
    )
