"""Batch tokenization that encodes each distinct word once.

Words made of context-independent letters take a fast path with vectorized BPE merges. A word includes its leading
whitespace, and ends before a full stop or comma that follows a context-independent letter.
"""

import json
import re
from array import array
from collections.abc import Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from readloom.llm.vocabularies import encode_with_cache

# Unicode whitespace. Python's whitespace class also matches U+001C to U+001F, which tokenizers treat as text.
WHITESPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# The Latin, Greek and Cyrillic blocks, whose letters never compose with each other.
_ALPHABETS = range(0x250), range(0x370, 0x530)
_OTHER, _SPACE, _LETTER, _STOP = range(4)
_CODEC, _CODE_UNITS = "utf-16-le", 1 << 16
_MAX_PLAIN_LENGTH = 32
_NO_MERGE = np.iinfo(np.uint32).max
_PROBE_TEXT = "One  test, a Word.\n\n it's 42 ü. "


class Merges(NamedTuple):
    """BPE merge rules in rank order, stored as packed pairs of token IDs and the ID each pair merges into."""

    pairs: pd.Index
    products: np.ndarray

    @classmethod
    def of(cls, vocabulary: dict[str, int], rules: Sequence[Sequence[str]]) -> "Merges":
        """Build the merge table from pairs of tokens."""
        pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in rules],
            np.int64,
        )
        return cls(
            pairs,
            np.array([vocabulary[left + right] for left, right in rules], np.int32),
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.LargeListArray:
        """Return the token IDs of each word, given the words' concatenated `symbols` and their `lengths`.

        Words of equal length are processed as the rows of a matrix. Each iteration merges the lowest-rank pair in each
        row, then batches the shortened rows with the words that were originally one symbol shorter.
        """
        starts = np.cumsum(lengths) - lengths
        initial_ranks = self._ranks(symbols, np.roll(symbols, -1))
        initial_ranks[starts + lengths - 1] = _NO_MERGE
        merged = np.full_like(symbols, -1)
        counts = np.zeros(len(lengths) + 1, np.int64)
        words = starts[:0]
        tokens = symbols[:0]
        ranks = initial_ranks[:0]
        for width in range(lengths.max(initial=0), 0, -1):
            new_words = np.flatnonzero(lengths == width)
            symbol_idx = starts[new_words, None] + np.arange(width)
            words = np.append(words, new_words)
            tokens = np.append(tokens, symbols[symbol_idx])
            ranks = np.append(ranks, initial_ranks[symbol_idx])
            columns = ranks.reshape(-1, width).argmin(axis=1)
            merge_idx = columns + np.arange(0, len(ranks), width)
            is_done = ranks[merge_idx] == _NO_MERGE
            merged[starts[words[is_done], None] + np.arange(width)] = tokens.reshape(
                -1, width
            )[is_done]
            counts[words[is_done] + 1] = width
            words = words[~is_done]
            merge_idx = merge_idx[~is_done]
            columns = columns[~is_done]
            tokens[merge_idx], ranks[merge_idx] = (
                self.products[ranks[merge_idx]],
                _NO_MERGE,
            )
            idx_with_prev = merge_idx[columns > 0]
            idx_with_next = merge_idx[columns < width - 2]
            ranks[idx_with_prev - 1] = self._ranks(
                tokens[idx_with_prev - 1], tokens[idx_with_prev]
            )
            ranks[idx_with_next] = self._ranks(
                tokens[idx_with_next], tokens[idx_with_next + 2]
            )
            keep_mask = np.repeat(~is_done, width)
            keep_mask[merge_idx + 1] = False
            tokens = tokens[keep_mask]
            ranks = ranks[keep_mask]
        return pa.LargeListArray.from_arrays(np.cumsum(counts), merged[merged >= 0])


def _context_independent_symbols(tokenizer: Tokenizer, model: dict) -> dict[str, str]:
    """Return the BPE symbols for a leading space and for each letter whose symbols are the same anywhere in a word.

    The mapping is empty if anything other than merge rules affects how a run of letters is tokenized.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            pre_token
            for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def is_context_independent(letter: str, symbols: str) -> bool:
        variants = [
            symbol + suffix
            for symbol in symbols
            for suffix in ("", model["end_of_word_suffix"] or "")
        ]
        is_stable = pre_tokenize(f"{letter}a{letter}{letter}") == [
            f"{symbols}{pre_tokenize('a')[0]}{symbols}{symbols}"
        ]
        return (
            bool(symbols)
            and is_stable
            and all(variant in model["vocab"] for variant in variants)
        )

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if not tokenizer.pre_tokenizer or any(
        token.strip().isalpha() or re.search("[.,]", token) for token in added_tokens
    ):
        return {}
    if model["type"] != "BPE" or any(
        map(model.get, ["dropout", "continuing_subword_prefix", "ignore_merges"])
    ):
        return {}
    letters = (
        (letter, "".join(pre_tokenize(letter)))
        for letter in filter(str.isalpha, map(chr, chain(*_ALPHABETS)))
    )
    return {ch: syms for ch, syms in letters if is_context_independent(ch, syms)} | {
        " ": pre_tokenize(" a")[0][:-1]
    }


class WordEncoder:
    """Produces the same token IDs as a tokenizer with special tokens, truncation and padding disabled."""

    def __init__(self, path: str):
        """Load a tokenizer from a JSON file. Raise ValueError if it doesn't encode words independently."""
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        model = json.loads(self.tokenizer.to_str())["model"]
        vocabulary = self.tokenizer.get_vocab()
        symbol_map = _context_independent_symbols(self.tokenizer, model)
        self.id_type = np.min_scalar_type(max(vocabulary.values()))
        self._merges = tuple(
            Merges.of(vocabulary, model["merges"] if symbol_map else [])
        )
        self._cache: dict[bytes, bytes] = {}
        self._kinds = np.full(_CODE_UNITS, _OTHER, np.uint8)
        whitespace = re.findall(
            f"[{WHITESPACE}]", "".join(map(chr, range(_CODE_UNITS)))
        )
        for char_class, characters in (
            (_LETTER, symbol_map),
            (_SPACE, whitespace),
            (_STOP, ".,"),
        ):
            self._kinds[list(map(ord, characters))] = char_class
        self._symbols = np.full(
            (_ALPHABETS[-1].stop, max(map(len, symbol_map.values()), default=1)),
            -1,
            np.int32,
        )
        self._word_ends = np.arange(max(vocabulary.values()) + 1, dtype=np.int32)
        for character, symbols in symbol_map.items():
            for i, symbol in enumerate(symbols):
                self._symbols[ord(character), i] = vocabulary[symbol]
                self._word_ends[vocabulary[symbol]] = vocabulary[
                    symbol + (model["end_of_word_suffix"] or "")
                ]
        if self.encode([_PROBE_TEXT])[0].tobytes() != self._by_tokenizer(
            _PROBE_TEXT.encode(_CODEC)
        ):
            raise ValueError(
                f"{path} doesn't encode words independently, so its chunks can't be joined exactly."
            )

    @classmethod
    def from_fields(cls, fields: dict) -> "WordEncoder":
        """Rebuild an encoder from its `vars`, which can be broadcast to executors that don't have this package."""
        encoder = cls.__new__(cls)
        vars(encoder).update(fields)
        return encoder

    def _by_tokenizer(self, word: bytes) -> bytes:
        return array(
            "i",
            self.tokenizer.encode(word.decode(_CODEC), add_special_tokens=False).ids,
        ).tobytes()

    def _by_merges(
        self, code_units: np.ndarray, lengths: np.ndarray
    ) -> pa.LargeListArray:
        ends = np.cumsum((self._symbols >= 0).sum(axis=1).take(code_units))[
            np.cumsum(lengths) - 1
        ]
        symbols = self._symbols.take(code_units, axis=0).ravel()
        symbols = symbols.compress(symbols >= 0)
        symbols[ends - 1] = self._word_ends[symbols[ends - 1]]
        return Merges(*self._merges).apply(symbols, np.diff(ends, prepend=0))

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.LargeListArray:
        offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1) // 2
        code_units = np.frombuffer(words.buffers()[2], "<u2", offsets[-1])
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_supported = self._kinds[code_units] == _LETTER
        is_supported[starts] |= (code_units[starts] == ord(" ")) & (lengths > 1)
        is_fast_path = np.logical_and.reduceat(is_supported, starts) & (
            lengths <= _MAX_PLAIN_LENGTH
        )
        fast_path_ids = self._by_merges(
            code_units[np.repeat(is_fast_path, lengths)], lengths[is_fast_path]
        )
        packed = encode_with_cache(
            self._cache, self._by_tokenizer, words.filter(~is_fast_path).to_pylist()
        )
        ids = np.frombuffer(b"".join(packed), np.int32)
        fallback_ids = pa.LargeListArray.from_arrays(
            np.cumsum([0, *map(len, packed)]) // ids.itemsize, ids
        )
        indices = (
            np.where(
                is_fast_path,
                np.cumsum(is_fast_path),
                len(fast_path_ids) + np.cumsum(~is_fast_path),
            )
            - 1
        )
        return pa.concat_arrays([fast_path_ids, fallback_ids]).take(indices)

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token IDs of each text."""
        utf16_texts = [text.encode(_CODEC) for text in texts]
        code_units = np.frombuffer(b"".join(utf16_texts), "<u2")
        if not len(code_units):
            return [np.zeros(0, np.int32)] * len(texts)
        text_offsets = np.cumsum([0, *map(len, utf16_texts)]) // 2
        char_classes = self._kinds[code_units]
        before = char_classes[:-1]
        after = char_classes[1:]
        is_boundary = np.pad(
            (after == _SPACE) & (before != _SPACE)
            | (after == _STOP) & (before == _LETTER),
            1,
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(2 * word_offsets), pa.py_buffer(code_units)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        ids = encoded.values.to_numpy()
        bounds = encoded.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
        return [ids[start:stop] for start, stop in pairwise(bounds.tolist())]
