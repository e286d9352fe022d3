"""A cache for the words that a task meets again and again."""

from collections.abc import Callable, Hashable

MAX_ENTRIES = 400_000
MAX_KEY_LENGTH = 64


class BoundedCache(dict):
    """A dict that calls ``compute(key)`` on a cache miss, so hits cost only a plain lookup.

    Memory is bounded: long keys are not cached, and the cache is cleared when full.
    """

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: Hashable):
        value = self._compute(key)
        if len(self) >= MAX_ENTRIES:
            self.clear()
        if len(key) <= MAX_KEY_LENGTH:
            self[key] = value
        return value
