"""Suffix arrays by induced sorting, and their permuted common prefixes, for use inside tasks.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting", and
Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (both 2009). A text is an
array of small positive integers followed by a single 0.
"""

import numpy as np

from gaugefold.llm.hashing import run_start_mask


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before the next one. All in a run of one symbol are alike."""
    runs = np.flatnonzero(run_start_mask(text))
    rising = np.append(np.diff(text[runs]) > 0, True)
    return np.repeat(rising, np.diff(runs, append=len(text)))


def _induced_sort(
    text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Order all suffixes from ``seeds``, the leftmost-smaller ones, in two linear scans."""
    counts = np.bincount(text)
    ends = np.cumsum(counts)
    symbols = text[seeds]
    from_end = np.searchsorted(symbols, symbols, "right") - np.arange(len(seeds))
    # An empty slot holds suffix 0, which has no suffix before it to place.
    order = np.zeros(len(text), np.int32)
    order[ends[symbols] - from_end] = seeds
    slots = memoryview(order)

    heads = (ends - counts).tolist()
    larger_before = memoryview(np.roll(text * ~smaller, 1))
    for suffix in slots:
        if symbol := larger_before[suffix]:
            slots[slot := heads[symbol]] = suffix - 1
            heads[symbol] = slot + 1
    tails = (ends - 1).tolist()
    smaller_before = memoryview(np.roll(text * smaller, 1))
    for suffix in slots[::-1]:
        if symbol := smaller_before[suffix]:
            slots[slot := tails[symbol]] = suffix - 1
            tails[symbol] = slot - 1
    return order


def _rank_lms_substrings(
    text: np.ndarray, seeds: np.ndarray, ordered: np.ndarray
) -> np.ndarray:
    """The rank of the substring from each seed to the next; equal substrings share one."""
    by_position = np.empty(len(text), np.int32)
    by_position[seeds] = np.diff(seeds, append=seeds[-1]) + 1
    lengths = by_position[ordered]
    is_new = run_start_mask(lengths)
    rivals = np.flatnonzero(~is_new)
    sizes = lengths[rivals]
    owners = np.repeat(rivals, sizes)
    offsets = np.arange(len(owners)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    is_new[
        owners[text[ordered[owners] + offsets] != text[ordered[owners - 1] + offsets]]
    ] = True
    by_position[ordered] = np.cumsum(is_new) - 1
    return by_position[seeds]


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in sorted order."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    smaller = _is_s_type(text)
    is_seed = smaller & ~np.roll(smaller, 1)
    seeds = np.flatnonzero(is_seed)
    by_substring = _induced_sort(text, smaller, seeds[np.argsort(text[seeds])])
    ordered = by_substring[is_seed[by_substring]]
    names = _rank_lms_substrings(text, seeds, ordered)
    if names.max() + 1 < len(seeds):
        ordered = seeds[build_suffix_array(names)]
    return _induced_sort(text, smaller, ordered)


def compute_permuted_lcp(
    text: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix in text order: the suffix sorted just before it, and their common prefix.

    Where the symbols before the two agree, the length is the previous one less 1. Only the other
    pairs are compared, all at once, one symbol further in each step.
    """
    previous = np.empty_like(order)
    previous[order] = np.roll(order, 1)
    positions = np.arange(len(text))
    ends = positions.copy()
    ours = np.flatnonzero(np.roll(text, 1) != text[previous - 1])
    theirs, matched = previous[ours], 0
    while len(ours):
        ends[ours] = ours + matched
        alike = text[ours + matched] == text[theirs + matched]
        ours = ours[alike]
        theirs = theirs[alike]
        matched = matched + 1
    return previous, np.maximum.accumulate(ends) - positions


def find_repeated_spans(
    pieces: list[bytes], length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece, start and stop of spans that cover the ``length``-byte strings found twice or more."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    # Each piece ends in a symbol of its own, so that no match runs from one into the next.
    symbols = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int32) + len(pieces)
    text = np.insert(symbols, np.cumsum(sizes), np.arange(len(pieces))[::-1])
    previous, common = compute_permuted_lcp(text, build_suffix_array(text))
    repeats = common >= length
    repeats[previous[repeats]] = True
    firsts, ends = np.flatnonzero(np.diff(repeats, prepend=False)).reshape(-1, 2).T
    piece_starts = np.cumsum(sizes + 1) - sizes - 1
    owners = np.searchsorted(piece_starts, firsts, "right") - 1
    return (
        owners,
        firsts - piece_starts[owners],
        ends - 1 + length - piece_starts[owners],
    )
