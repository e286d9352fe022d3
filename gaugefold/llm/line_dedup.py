"""Deduplicate similar lines across a corpus using only built-in Spark functions.

Lines are normalised to lower-case words, and exact duplicates are removed first. The remaining
lines are bucketed by their rarest word windows (shingles), using enough buckets that similar lines
are guaranteed to share one (prefix filtering; Chaudhuri et al., 2006). Windows are ranked by
frequency, so common phrases do not generate candidate pairs. Each line is compared with its
bucket's head, the most typical line. Only lines that remain unconnected are compared further.
"""

from dataclasses import dataclass, replace
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_join,
    array_min,
    array_position,
    bit_xor,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    decode,
    explode,
    expr,
    first,
    flatten,
    floor,
    get,
    greatest,
    isnotnull,
    lag,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from gaugefold.llm.documents import document_key, bind_once, pack_rows
from gaugefold.llm.simhash import hamming_distance
from gaugefold.llm.staging import prefilter_by_keys, staged
from gaugefold.operators.components import find_connected_components
from gaugefold.sources.scratch import run_with_intermediate_cleanup

# Words consist of letters, digits and combining marks. A phrase is a run of space-separated words.
# Explicitly listed Latin-1 characters match much faster than ranges or Unicode classes.
_WORD_CHAR_PATTERN = r"[\p{LD}\p{M}]"
_LATIN1_ALPHANUMERICS = "".join(
    char for char in map(chr, range(256)) if char.isalpha() or char.isdecimal()
)
_PHRASE_PATTERN = (
    _WORD_CHAR_PATTERN + f"[ {_LATIN1_ALPHANUMERICS}]*" + r"[ \p{LD}\p{M}]*"
)

# Longer windows match by chance less often. Window and bucket IDs are hashes of _BUCKET_BITS bits.
_WINDOW_WORDS, _BUCKET_BITS = 4, 48

# The windows take more space than the text, so they are counted in passes, one subset at a time.
_NUM_PASSES = 3

# Long lines saturate a short fingerprint, so candidate lines get one that is longer by this factor.
_REFINEMENT_FACTOR = 8

# Lines of a bucket that one task compares with its loose lines (those outside its largest group).
# A bucket with more loose lines than this is oversized.
_LINES_PER_PART = 1000

# Smaller buckets are also split into a few partitions, provided each gets enough pairs.
_FEW_PARTS, _PAIRS_PER_PART = 16, 10_000

# Spark's edit distance is character-based, so each word is encoded as one character in this range.
_FIRST_CHARACTER, _CHARACTERS = 0x1000, 0xC000


@dataclass(frozen=True)
class LineSimilarity:
    """Two lines match if 1 - word edit distance / longer line's word count reaches ``percent``.

    Fingerprints of ``longs`` 64-bit values prune most dissimilar pairs before their words are
    compared. They produce no false negatives, so ``longs`` affects only performance.
    """

    percent: int = 80
    longs: int = 2

    @property
    def fewest_words(self) -> int:
        """Minimum word count for a line to be similar to a different line."""
        return ceil(100 / max(100 - self.percent, 1)) - 1

    @property
    def window_words(self) -> int:
        """Window width at which the allowed edits leave at least one window unchanged."""
        return min(_WINDOW_WORDS, 100 // max(100 - self.percent, 1))

    def spoiled(self, words: Column, width: int) -> Column:
        """Return how many of a line's windows a similar line may lack, up to ``width`` per edit."""
        return floor(words.cast("long") * width * (100 - self.percent) / 100).cast(
            "int"
        )

    def outline(self, line: Column) -> Column:
        """Return the count of ``words`` and a ``fingerprint`` in which each word flips one bit."""
        # Sorted in with the bit positions, these sentinels mark where each long's bits begin.
        boundaries = lit([64 * n for n in range(self.longs + 1)])

        def build_outline(bits: Column) -> Column:
            def pack_long(start: Column, stop: Column) -> Column:
                segment = F.slice(bits, start + 1, stop - start - 1)
                return aggregate(segment, lit(0).cast("long"), _flip_bit)

            fingerprint = bind_once(
                transform(
                    boundaries,
                    lambda boundary: array_position(bits, boundary).cast("int"),
                ),
                lambda at: zip_with(
                    F.slice(at, 1, self.longs), F.slice(at, 2, self.longs), pack_long
                ),
            )
            words = F.size(bits) - F.size(boundaries)
            return struct(words.alias("words"), fingerprint.alias("fingerprint"))

        words = split(line, " ")
        bits = transform(words, lambda word: pmod(F.hash(word), lit(64 * self.longs)))
        return bind_once(sort_array(concat(bits, boundaries)), build_outline)

    def close(self, left: Column, right: Column) -> Column:
        """Check whether two outlines could belong to similar lines.

        Substituting a word flips at most two bits; inserting or deleting a word flips one.
        """
        max_edits = self._max_edits(left.words, right.words)
        length_diff = F.abs(left.words - right.words)
        bit_distance = hamming_distance(left.fingerprint, right.fingerprint, self.longs)
        return (length_diff <= max_edits) & (
            bit_distance + length_diff <= 2 * max_edits
        )

    def share_words(self, left: Column, right: Column) -> Column:
        """Check whether two structs of ``spelling`` and ``outline`` have enough words in common.

        A word missing from one line costs an edit regardless of its position in the other. This
        linear-time check prunes long or repetitive lines that fingerprints cannot distinguish.
        """
        word_counts = left.outline.words, right.outline.words
        num_missing = length(
            call_function("translate", right.spelling, left.spelling, lit(""))
        )
        return greatest(
            *word_counts
        ) - right.outline.words + num_missing <= self._max_edits(*word_counts)

    def links(self, left: Column, right: Column) -> Column:
        """Check whether two structs of normalised ``text``, ``spelling`` and ``outline`` match."""
        # A join evaluates this for every candidate pair, so avoid computing the spellings' lengths.
        max_edits = self._max_edits(left.outline.words, right.outline.words)

        def edits(*spellings: Column, limit: Column = max_edits) -> Column:
            return call_function("levenshtein", *spellings, limit)

        # Runtime grows with the limit, and most similar lines are well below it.
        low_limit = shiftright(max_edits, 2)
        is_clear_match = (max_edits > 0) & (
            edits(left.spelling, right.spelling, limit=low_limit) >= 0
        )
        # A hash collision between two words hides an edit, which matters only at the limit.
        is_confirmed = (
            edits(
                _encode_words_as_chars(left.text, seed=1),
                _encode_words_as_chars(right.text, seed=1),
            )
            >= 0
        )
        within_limit = bind_once(
            edits(left.spelling, right.spelling),
            lambda n: (n >= 0) & ((n < max_edits) | is_confirmed),
        )
        return self.share_words(left, right) & (is_clear_match | within_limit)

    def _max_edits(self, *words: Column) -> Column:
        return floor(greatest(*words).cast("long") * (100 - self.percent) / 100).cast(
            "int"
        )


def _flip_bit(bits: Column, at: Column) -> Column:
    return bits.bitwiseXOR(call_function("shiftleft", lit(1).cast("long"), at % 64))


def _normalise_line(line: Column) -> Column:
    """Return lower-case, single-spaced words. Whole phrases are matched to cut regex overhead."""

    def collapse_spaces(text: Column) -> Column:
        return when(text.contains("  "), regexp_replace(text, "  +", " ")).otherwise(
            text
        )

    phrases = regexp_extract_all(lower(line), lit(_PHRASE_PATTERN), 0)
    return rtrim(bind_once(array_join(phrases, " "), collapse_spaces))


def _encode_words_as_chars(text: Column, seed: int = 0) -> Column:
    """Encode a normalised line by hashing each word to a single character."""

    def to_hex_code_point(word: Column) -> Column:
        return F.hex(pmod(F.hash(word, lit(seed)), lit(_CHARACTERS)) + _FIRST_CHARACTER)

    return decode(
        unhex(array_join(transform(split(text, " "), to_hex_code_point), "")),
        "UTF-16BE",
    )


def get_distinct_lines(docs_df: DataFrame) -> DataFrame:
    """Return distinct normalised lines: ``line_id``, ``text``, first ``place`` and ``words``."""
    position = struct("doc", "number").alias("place")
    occurrences_df = (
        docs_df.select(document_key(), "text")
        .select("doc", posexplode(split("text", "\n")).alias("number", "line"))
        .select(position, _normalise_line(col("line")).alias("line"))
    )
    hash_cols = [xxhash64(lit(half), "line").alias(half) for half in ("high", "low")]
    distinct_df = (
        occurrences_df.groupBy(*hash_cols)
        .agg(F.min("place").alias("first"), first("line").alias("line"))
        .filter(col("line") != "")
    )
    word_count = octet_length("line") - octet_length(F.replace("line", lit(" "))) + 1
    indexed_df = distinct_df.select(
        monotonically_increasing_id(), "line", "first", word_count
    )
    return staged(indexed_df.toDF("line_id", "text", "place", "words"))


def _short_hash(*cols: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(*cols), 64 - _BUCKET_BITS)


def _find_shared_windows(lines: DataFrame, width: int, turns: int) -> DataFrame:
    """Return ``bucket`` and ``size`` per occurrence of a window shared by lines in a ``scope``.

    Windows that occur in the same lines share a bucket, so a copied passage produces only one.
    Lines are padded at both ends with half a window of empty words. Each pass frees its shuffle.
    """
    padding = lit(" " * (width // 2))
    pos = col("at")
    padded_df = lines.withColumn("padded", split(concat(padding, "text", padding), " "))
    # An inner explode would split the text a second time to check that the array is non-empty.
    starts_df = padded_df.select("*", posexplode_outer("padded").alias("at", "word"))
    starts_df = starts_df.filter(pos <= F.size("padded") - width)
    window_hash = _short_hash(
        "scope", *[get("padded", pos + n) for n in range(width)]
    ).alias("window")
    by_window_hash = Window.partitionBy("window")
    agg_funcs = {"first": F.min, "last": F.max, "parity": bit_xor}
    entry_stats = {
        name: agg_func("entry").over(by_window_hash)
        for name, agg_func in agg_funcs.items()
    }
    bucket = _short_hash("size", *entry_stats).alias("bucket")

    def run_pass(pass_index: int) -> DataFrame:
        pass_df = starts_df.filter(
            pmod(F.hash("word"), lit(turns)) == pass_index
        ).select("entry", window_hash)
        repeated_df = pass_df.withColumn(
            "size", count("*").over(by_window_hash)
        ).filter("size > 1")
        shared_df = repeated_df.withColumns(entry_stats).filter("first != last")
        return staged(shared_df.select("entry", bucket, "size"))

    return reduce(DataFrame.union, map(run_pass, range(turns)))


def _assign_buckets(
    lines: DataFrame, similarity: LineSimilarity, width: int, turns: int
) -> DataFrame:
    """Assign lines to buckets, returning ``bucket``, ``line_id`` and the ``head`` line's ID.

    Similar lines in a ``scope`` always share a bucket: every line ranks its windows in the same
    order, rarest first, and takes a prefix one longer than the number its edits can change. Most
    lines have that many unique windows and get no bucket. ``entry`` is the row key of ``lines``.
    """
    # A line's windows are spread across all tasks, so map-side aggregation would be wasted.
    shared_df = _find_shared_windows(lines, width, turns).repartition("entry")
    window_counts_df = shared_df.groupBy("entry", "size", "bucket").agg(
        count("*").alias("windows")
    )
    word_count = col("words")
    window_count = col("windows")
    by_entry = Window.partitionBy("entry")
    unshared_count = word_count + 1 - width % 2 - F.sum(window_count).over(by_entry)
    entry_stats = {
        "needed": similarity.spoiled(word_count, width) + 1 - unshared_count,
        "typicality": (
            F.sum(window_count * col("size")).over(by_entry) / word_count
        ).cast("float"),
    }
    rarest_first = by_entry.orderBy("size", "bucket")
    cumulative_frame = rarest_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rank_cols = {
        "rarer": F.sum(window_count).over(cumulative_frame) - window_count,
        "previous": coalesce(lag("bucket").over(rarest_first), "bucket"),
    }
    assignments_df = staged(
        window_counts_df.join(lines.select("entry", "line_id", "words"), "entry")
        .withColumns(entry_stats)
        .filter("needed > 0")
        .withColumns(rank_cols)
        .filter("rarer < needed")
        .select("bucket", "line_id", "typicality", "previous")
    )
    # If all lines in a bucket have the same preceding bucket, it is a subset of that bucket and
    # adds no candidate pairs.
    by_bucket = Window.partitionBy("bucket")
    previous = F.min("previous").over(by_bucket)
    is_subset = (previous == F.max("previous").over(by_bucket)) & (
        previous != col("bucket")
    )
    adds_pairs = ((count("*").over(by_bucket) > 1) & ~is_subset).alias("useful")
    head = F.max(struct("typicality", "line_id")).over(by_bucket).line_id.alias("head")
    return staged(
        assignments_df.select("bucket", "line_id", head, adds_pairs)
        .filter("useful")
        .drop("useful")
    )


def _find_mixed_buckets(members_df: DataFrame, line_groups_df: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple groups, joined with ``line_groups_df``.

    ``loose`` counts a bucket's lines outside its ``largest`` group; ``size`` counts all its lines.
    """
    joined_df = members_df.select("bucket", "line_id").join(line_groups_df, "line_id")
    group_sizes_df = joined_df.groupBy("bucket", "group").agg(count("*").alias("lines"))
    bucket_stats_df = group_sizes_df.groupBy("bucket").agg(
        F.max(struct("lines", "group")).group.alias("largest"),
        F.sum("lines").alias("size"),
        (F.sum("lines") - F.max("lines")).alias("loose"),
    )
    return staged(joined_df.join(bucket_stats_df.filter("loose > 0"), "bucket"))


def _merge_buckets(mixed_df: DataFrame) -> DataFrame:
    """Merge buckets with the same largest group when that lowers the estimated cost.

    Near-duplicates share many almost identical buckets. Shuffling a word to a bucket costs about
    as much as comparing two outlines.
    """
    line_costs_df = mixed_df.groupBy("largest", "line_id", "group").agg(
        F.sum(col("loose") + col("words")).alias("work")
    )
    merged_cost = count("*") * count_if(col("group") != col("largest"))
    merge_flags_df = line_costs_df.groupBy("largest").agg(
        (merged_cost <= F.sum("work")).alias("merge")
    )
    bucket = when(col("merge"), bitwise_not("largest")).otherwise(col("bucket"))
    return (
        mixed_df.join(merge_flags_df, "largest")
        .select(bucket.alias("bucket"), "line_id")
        .distinct()
    )


def _split_large_buckets(
    mixed_df: DataFrame,
    line_groups_df: DataFrame,
    lines: DataFrame,
    similarity: LineSimilarity,
) -> DataFrame:
    """Split each oversized bucket by its rarest individual words.

    This separates lines that share a long passage but too little else to be similar.
    """
    is_oversized = col("loose") > _LINES_PER_PART
    oversized_df = mixed_df.filter(is_oversized).select(
        col("bucket").alias("scope"), "line_id"
    )
    if oversized_df.isEmpty():
        return mixed_df
    texts_df = oversized_df.join(lines.select("line_id", "text", "words"), "line_id")
    entries_df = staged(texts_df.withColumn("entry", monotonically_increasing_id()))
    members_df = _assign_buckets(entries_df, similarity, width=1, turns=1)
    return mixed_df.filter(~is_oversized).unionByName(
        _find_mixed_buckets(members_df, line_groups_df)
    )


def _pairs_to_edges(pairs_df: DataFrame, *endpoint_cols: str) -> DataFrame:
    return pairs_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )


def _find_head_edges(
    members_df: DataFrame, lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return edges between lines and matching heads. Text is joined only for close outlines."""
    line, other = col("line"), col("other")

    def join_endpoints(pairs_df: DataFrame, features: Column) -> DataFrame:
        for join_key, alias in (("head", "other"), ("line_id", "line")):
            pairs_df = pairs_df.join(
                lines.select("line_id", features).toDF(join_key, alias), join_key
            )
        return pairs_df

    pairs_df = members_df.filter("line_id != head").select("line_id", "head").distinct()
    candidates_df = join_endpoints(pairs_df, col("outline")).filter(
        similarity.close(line, other)
    )
    text_features = struct("text", "spelling", struct("outline.words").alias("outline"))
    enriched_df = join_endpoints(
        staged(candidates_df.select("line_id", "head")), text_features
    )
    return staged(
        _pairs_to_edges(
            enriched_df.filter(similarity.links(line, other)), "line_id", "head"
        )
    )


def _group_links(
    mixed_df: DataFrame, lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return enough edges to connect all groups that have similar lines in ``mixed_df``.

    Two lines are compared in the join condition, in the first bucket they share, so only matching
    pairs are shuffled or stored. A line outside the largest group scans that group only until its
    first match. Lines that merge into that group are not compared with each other.
    """
    line = col("line")
    other = col("other")
    size = col("size")
    line_buckets_df = mixed_df.groupBy("line_id").agg(
        collect_list("bucket").alias("buckets")
    )
    min_partitions = least(size * col("loose") / _PAIRS_PER_PART, lit(_FEW_PARTS))
    members_df = staged(
        mixed_df.join(line_buckets_df.join(lines, "line_id"), "line_id").select(
            "bucket",
            "group",
            "largest",
            F.ceil(greatest(size / _LINES_PER_PART, min_partitions)).alias("parts"),
            struct("line_id", "group", "outline", "buckets", "text", "spelling").alias(
                "line"
            ),
        )
    )

    def join_similar(
        left_df: DataFrame, right_df: DataFrame, pair_filter: Column, how: str
    ) -> DataFrame:
        all_salts = explode(sequence(lit(0), col("parts") - 1))
        right_df = right_df.select(
            "bucket", pmod(F.hash(line.line_id), "parts"), "line"
        )
        condition = (
            expr("bucket = other_bucket AND part = other_part")
            & pair_filter
            & similarity.close(line.outline, other.outline)
            & (array_min(array_intersect(line.buckets, other.buckets)) == col("bucket"))
            & similarity.links(line, other)
        )
        right_df = right_df.toDF("other_bucket", "other_part", "other")
        return left_df.withColumn("part", all_salts).join(right_df, condition, how)

    minority_df = members_df.filter("group != largest")
    largest_df = members_df.filter("group = largest")
    matched_df = join_similar(minority_df, largest_df, lit(True), "semi").select(
        "bucket", "group", "largest"
    )
    matched_df = staged(matched_df.distinct())
    flags_df = matched_df.select("bucket", "group", lit(True).alias("joined"))
    flagged_df = minority_df.join(flags_df, ["bucket", "group"], "left")
    flagged_df = staged(
        flagged_df.withColumn("line", line.withField("joined", isnotnull("joined")))
    )
    is_canonical_pair = other.joined | (line.group < other.group)
    minority_pairs_df = join_similar(
        flagged_df.filter(~line.joined), flagged_df, is_canonical_pair, "inner"
    )
    minority_edges_df = staged(
        _pairs_to_edges(minority_pairs_df, "line.group", "other.group")
    )
    return minority_edges_df.union(_pairs_to_edges(matched_df, "group", "largest"))


def _find_duplicate_positions(
    lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the ``place`` of every line except the first in each connected component."""
    text = col("text")
    global_scope_cols = {"scope": lit(0), "entry": col("line_id")}
    entries_df = lines.filter(col("words") >= similarity.fewest_words).withColumns(
        global_scope_cols
    )
    members_df = _assign_buckets(
        entries_df, similarity, similarity.window_words, _NUM_PASSES
    )
    refined = replace(similarity, longs=similarity.longs * _REFINEMENT_FACTOR)
    feature_cols = {
        "spelling": _encode_words_as_chars(text),
        "outline": refined.outline(text),
    }
    candidates_df = staged(
        prefilter_by_keys(lines, members_df, "line_id").withColumns(feature_cols)
    )

    components_df = find_connected_components(
        _find_head_edges(members_df, candidates_df, refined)
    )
    with_roots_df = candidates_df.join(
        components_df.withColumnRenamed("node", "line_id"), "line_id", "left"
    )
    line_groups_df = staged(
        with_roots_df.select(
            "line_id", "words", coalesce("root", "line_id").alias("group")
        )
    )
    # Each head has already been compared with its whole bucket, resolving the many two-line buckets.
    mixed_df = _find_mixed_buckets(members_df.filter("line_id != head"), line_groups_df)
    if not mixed_df.isEmpty():
        mixed_df = _split_large_buckets(
            _find_mixed_buckets(staged(_merge_buckets(mixed_df)), line_groups_df),
            line_groups_df,
            candidates_df,
            refined,
        )
        components_df = find_connected_components(
            components_df.union(_group_links(mixed_df, candidates_df, refined))
        )

    connected_df = components_df.union(
        components_df.select("root", "root").distinct()
    ).toDF("line_id", "group")
    positions_df = staged(
        connected_df.join(candidates_df, "line_id").select("group", "place")
    )
    first_positions_df = positions_df.groupBy("group").agg(
        F.min("place").alias("place")
    )
    return positions_df.join(first_positions_df, "place", "anti").select("place")


def _collect_line_numbers(positions_df: DataFrame) -> DataFrame:
    """For each ``doc``, collect the line numbers that appear exactly once into ``staying``.

    Line numbers are packed into 64-bit bitmaps until after the shuffle. This allows map-side
    aggregation, and XOR cancels out any number that appears twice.
    """
    paged_df = positions_df.select("place.doc.*", "place.number").withColumn(
        "page", expr("number div 64")
    )
    doc_key_cols = paged_df.columns[:-2]
    bitmaps_df = paged_df.groupBy(*doc_key_cols, "page").agg(
        expr("bit_xor(shiftleft(1L, number % 64)) AS bits")
    )
    page_line_numbers = expr(
        "transform(filter(sequence(0, length(bin(bits)) - 1), n -> getbit(bits, n) = 1), "
        "n -> int(page * 64 + n))"
    )
    retained_numbers = flatten(collect_list(page_line_numbers)).alias("staying")
    return bitmaps_df.groupBy(struct(*doc_key_cols).alias("doc")).agg(retained_numbers)


def _find_retained_lines(docs_df: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Retain each line's first occurrence, unless its group contains an earlier line."""
    lines = get_distinct_lines(docs_df)
    return _collect_line_numbers(
        lines.select("place").union(_find_duplicate_positions(lines, similarity))
    )


def _rewrite_documents(docs_df: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each document's ``row`` with deduplicated text, ``n_lines`` and ``removed_lines``."""
    retained_df = run_with_intermediate_cleanup(
        docs_df.sparkSession, lambda: _find_retained_lines(docs_df, similarity), staged
    )
    doc_lines = col("lines")
    removed_numbers = col("removed_lines")
    line_numbers = coalesce(transform(doc_lines, lambda _, number: number), array())
    retained_numbers = coalesce("staying", array())

    def get_removed_numbers(text_lines: Column) -> Column:
        candidate_numbers = array_except(line_numbers, retained_numbers)
        return F.filter(
            candidate_numbers,
            lambda number: text_lines[number].rlike(_WORD_CHAR_PATTERN),
        )

    def get_remaining_lines(text_lines: Column) -> Column:
        return transform(
            array_except(line_numbers, removed_numbers),
            lambda number: text_lines[number],
        )

    deduplicated_text = array_join(bind_once(doc_lines, get_remaining_lines), "\n")
    text = when(F.size(removed_numbers) > 0, deduplicated_text).otherwise(
        col("row.text")
    )
    return (
        pack_rows(docs_df)
        .dropDuplicates(["doc"])
        .join(retained_df, "doc", "left")
        .withColumn("lines", split("row.text", "\n"))
        .withColumn("removed_lines", bind_once(doc_lines, get_removed_numbers))
        .select(
            col("row").withField("text", text).alias("row"),
            (F.size(retained_numbers) + F.size(removed_numbers))
            .cast("long")
            .alias("n_lines"),
            removed_numbers,
        )
    )


def deduplicate_lines(
    docs_df: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove duplicate and near-duplicate lines across documents.

    Returns ``doc_id``, the new ``text``, ``n_lines`` (the number of input lines containing words)
    and ``removed_lines`` (zero-based line numbers).

    Each connected component keeps its first line in the document with the smallest ID. Null IDs
    sort last, and a hash of the text breaks ties. Lines without a letter or digit are always kept,
    and null or empty texts are unchanged. Lines of any length are compared in full, in time
    quadratic in their word count. Rows with the same ID and text are deduplicated. Other columns
    are ignored, and empty input produces empty output.
    """
    rewritten_df = _rewrite_documents(docs_df.select("doc_id", "text"), similarity)
    return rewritten_df.select("row.*", "n_lines", "removed_lines")


def drop_duplicate_lines(
    docs_df: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Like ``deduplicate_lines``, but return the input columns and drop rows with no lines left."""
    all_lines_removed = (col("n_lines") > 0) & (
        F.size("removed_lines") == col("n_lines")
    )
    return (
        _rewrite_documents(docs_df, similarity)
        .filter(~all_lines_removed)
        .select("row.*")
    )
