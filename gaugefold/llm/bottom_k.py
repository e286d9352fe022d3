"""Shingle sets and their bottom-k sketches, for use inside tasks.

A set is the sorted array of its shingles' 64-bit hashes, so its sketch is just its start.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np

from gaugefold.llm.hashing import hash_byte_strings, run_start_mask, rolling_hashes


def _look_up(one: np.ndarray, others: Sequence[np.ndarray]) -> tuple[np.ndarray, ...]:
    """For the values of ``others`` end to end: rank in ``one``, whether in it; starts and sizes."""
    sizes = np.fromiter(map(len, others), np.int64, len(others))
    values = np.concatenate(others)
    ranks = np.searchsorted(one, values)
    return (
        ranks,
        one.take(ranks, mode="clip") == values,
        np.cumsum(sizes) - sizes,
        sizes,
    )


@dataclass(frozen=True)
class JaccardConfig:
    """Texts are linked if their sets of ``words``-word shingles reach a Jaccard of ``percent``.

    Sketches of ``sketch_size`` values rule out other pairs early. They wrongly rule out a pair
    right on the threshold less often than once in ``miss_odds``, and closer pairs far more rarely.
    """

    words: int = 5
    percent: int = 75
    sketch_size: int = 128
    miss_odds: int = 10**9

    def shingles(self, data: bytes) -> np.ndarray:
        """The set of a text. With too few words, all of them make one shingle."""
        word_hashes = hash_byte_strings(data.lower().split())
        hashes = np.sort(rolling_hashes(word_hashes, min(self.words, len(word_hashes))))
        return hashes[run_start_mask(hashes)]

    @cached_property
    def min_shared(self) -> int:
        """How many values of a full union sketch two linked sets all but surely share."""
        size = self.sketch_size
        hit = self.percent
        miss = 100 - self.percent
        tails = accumulate(
            comb(size, n) * hit**n * miss ** (size - n) for n in range(size + 1)
        )
        return max(1, sum(tail * self.miss_odds <= 100**size for tail in tails))

    def min_overlap(self, size: int) -> int:
        """How many values the sketch of a set of that size shares with that of a linked set.

        Small sets leave little or nothing to chance, since most of their union is in the sketch.
        """
        most_unshared = size * (100 - self.percent) // self.percent
        sampled = max(self.min_shared, self.sketch_size - most_unshared)
        return min(-(-size * self.percent // 100), sampled)

    def estimates(self, one: np.ndarray, others: Sequence[np.ndarray]) -> np.ndarray:
        """For each other set, the share of the union's sketch that is in both sets."""
        size = self.sketch_size
        ranks, shared, starts, sizes = _look_up(
            one[:size], [other[:size] for other in others]
        )
        own_before = np.cumsum(~shared) - ~shared
        union_ranks = ranks + own_before - np.repeat(own_before[starts], sizes)
        union_sizes = len(one[:size]) + np.add.reduceat(~shared, starts)
        in_sketch = np.add.reduceat(shared & (union_ranks < size), starts)
        return in_sketch / np.minimum(union_sizes, size)

    def links(self, one: np.ndarray, others: Sequence[np.ndarray]) -> np.ndarray:
        """Which other sets pass the estimate, and then the exact test on the full sets."""
        passed = self.estimates(one, others) >= self.min_shared / self.sketch_size
        if passed.any():
            _, shared, starts, sizes = _look_up(
                one, [others[n] for n in np.flatnonzero(passed)]
            )
            common = np.add.reduceat(shared, starts)
            passed[passed.copy()] = 100 * common >= self.percent * (
                len(one) + sizes - common
            )
        return passed

    def spanning_links(
        self, sets: Sequence[np.ndarray], sides: np.ndarray, groups: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Links between sets of different ``sides``: just enough to join all that can be joined.

        Sets with equal ``groups`` count as joined already. Inverted lists of the sketches give
        each set its overlaps; the largest are tried first, and one link settles a whole group.
        """
        sketches = [one[: self.sketch_size] for one in sets]
        values = np.concatenate(sketches)
        order = np.argsort(values)
        values = values[order]
        holders = np.repeat(np.arange(len(sets)), list(map(len, sketches)))[order]
        needed = np.array([self.min_overlap(len(one)) for one in sets])
        groups = groups.copy()
        for n, sketch in enumerate(sketches):
            undecided = (sides > sides[n]) & (groups != groups[n])
            if not undecided.any():
                continue
            lists = zip(
                np.searchsorted(values, sketch),
                np.searchsorted(values, sketch, "right"),
            )
            met = np.concatenate([holders[start:stop] for start, stop in lists])
            overlaps = np.bincount(met, minlength=len(sets))
            queue = np.flatnonzero(
                undecided & (overlaps >= np.maximum(needed, needed[n]))
            )
            queue = queue[np.argsort(-overlaps[queue])]
            at_once = 4
            while len(queue):
                tried, queue = queue[:at_once], queue[at_once:]
                for other in tried[self.links(sets[n], [sets[m] for m in tried])]:
                    if groups[other] != groups[n]:
                        groups[groups == groups[other]] = groups[n]
                        yield n, other
                queue = queue[groups[queue] != groups[n]]
                at_once = at_once * 16
