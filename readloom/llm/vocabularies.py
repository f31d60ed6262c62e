"""Tokenizer file paths and a per-worker cache of encoded words."""

import os
from collections.abc import Callable, Sequence

MAX_CACHED_WORDS = 250_000

_MAX_CACHED_LENGTH = 64


def vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory` (default: TOKENIZER_DIR). Executors don't need the file."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


def encode_with_cache[T](
    cache: dict[str, T], encode: Callable[[str], T], words: Sequence[str]
) -> list[T]:
    """Apply `encode` to each word, caching the results. Long words are not cached.

    When the cache is full, the newest quarter of its entries is evicted, because frequent words tend to appear early.
    """

    def get_or_encode(word: str) -> T:
        if word in cache:
            return cache[word]
        if len(cache) >= MAX_CACHED_WORDS:
            for _ in range(MAX_CACHED_WORDS // 4):
                cache.popitem()
        return (
            cache.setdefault(word, encode(word))
            if len(word) <= _MAX_CACHED_LENGTH
            else encode(word)
        )

    return [cache.get(word) or get_or_encode(word) for word in words]
