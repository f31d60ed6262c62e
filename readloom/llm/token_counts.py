"""Incremental token counts, updated after edits without re-encoding the whole text.

Byte-level BPE never merges across pre-tokens, so a text's token count is the sum over its pre-tokens. Each document has
a segment tree whose leaves are short runs of pre-tokens and whose nodes sum characters and tokens. An edit locates its
leaves by the character sums, re-splits the text from just before the edit until a split matches an existing leaf
boundary, and updates the ancestors of those leaves. Trees are ordinary array columns, to be persisted between edits.
"""

import base64
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_sort, collect_set, lit, struct

from readloom.llm.documents import pack_row, text_or_empty, with_udf_columns
from readloom.llm.vocabularies import encode_with_cache

# Byte-level BPE pre-tokens: contractions; letters, digits or other symbols with an optional leading space; whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The pattern reads at most this many characters past a pre-token to determine where it ends.
_LOOKAHEAD = 2
_LEAF_SIZE, _MAX_LEAF_SIZE = 8, 32


class TokenCounter:
    """Pre-tokenizes text and counts tokens using a BPE rank file. Special tokens are treated as ordinary text."""

    def __init__(self, spark: SparkSession, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        encoding = tiktoken.Encoding(
            "ranks", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        # Each worker deserializes a broadcast once, so the cache inside it is reused across tasks.
        self._shipped = spark.sparkContext.broadcast((encoding, {}))
        self.splitter = regex.compile(SPLIT_PATTERN)

    def count(self, pre_tokens: Sequence[str]) -> list[int]:
        """Return the number of tokens in each pre-token."""
        encoding, cache = self._shipped.value
        return encode_with_cache(
            cache,
            lambda pre_token: len(encoding.encode_ordinary(pre_token)),
            pre_tokens,
        )


def _build_sum_tree(leaves: list[int]) -> list[int]:
    """Build a complete binary tree in heap order: node 1 is the root, and node n sums nodes 2n and 2n + 1."""
    levels = [np.zeros(1 << max(len(leaves) - 1, 0).bit_length(), np.int64)]
    levels[0][: len(leaves)] = leaves
    while len(levels[-1]) > 1:
        levels.append(levels[-1][::2] + levels[-1][1::2])
    return np.concatenate([[0], *reversed(levels)]).tolist()


def _leaf_sums(values: list[int], n_leaves: int) -> list[int]:
    """Split the values evenly into `n_leaves` contiguous chunks and return the sum of each."""
    boundaries = (len(values) * leaf // n_leaves for leaf in range(n_leaves + 1))
    return [sum(values[start:stop]) for start, stop in pairwise(boundaries)]


class SegmentTree:
    """A text and a segment tree of its character and token counts."""

    def __init__(
        self, counter: TokenCounter, text: str, chars: list[int], tokens: list[int]
    ):
        self.counter = counter
        self.text = text
        self.chars = chars
        self.tokens = tokens

    @classmethod
    def build(cls, counter: TokenCounter, text: str) -> "SegmentTree":
        """Build a tree by encoding the whole text."""
        pre_tokens = counter.splitter.findall(text)
        counts = list(map(len, pre_tokens)), counter.count(pre_tokens)
        return cls(
            counter,
            text,
            *(
                _build_sum_tree(_leaf_sums(vals, 1 + len(vals) // _LEAF_SIZE))
                for vals in counts
            ),
        )

    def _locate(self, position: int) -> tuple[int, int]:
        """Return the leaf containing `position` and its start offset. The end of the text maps to the last leaf."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def _replace_leaves(self, first: int, last: int, pre_tokens: list[str]) -> None:
        """Replace the pre-tokens in leaves `first` through `last`, rebuilding the tree only if they overflow."""
        fits = len(pre_tokens) <= _MAX_LEAF_SIZE * (last - first + 1)
        n_leaves = last - first + 1 if fits else len(pre_tokens) // _LEAF_SIZE
        for sums, values in (self.chars, list(map(len, pre_tokens))), (
            self.tokens,
            self.counter.count(pre_tokens),
        ):
            if not fits:
                leaves = (
                    sums[len(sums) // 2 : first]
                    + _leaf_sums(values, n_leaves)
                    + sums[last + 1 :]
                )
                sums[:] = _build_sum_tree([leaf for leaf in leaves if leaf])
                continue
            sums[first : last + 1] = _leaf_sums(values, n_leaves)
            for height in range(1, first.bit_length()):
                for node in range(first >> height, (last >> height) + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]

    def edit(self, position: int, n_deleted: int, inserted: str) -> int:
        """Apply an edit, clamped to the bounds of the text, and return the number of characters re-encoded."""
        position = min(max(position, 0), len(self.text))
        n_deleted = min(max(n_deleted, 0), len(self.text) - position)
        first_leaf, start = self._locate(max(position - _LOOKAHEAD, 0))
        self.text = self.text[:position] + inserted + self.text[position + n_deleted :]
        pre_tokens, old_stop = [], position + n_deleted
        for match in self.counter.splitter.finditer(self.text, start):
            pre_tokens.append(match[0])
            old_stop = match.end() - len(inserted) + n_deleted
            if (
                old_stop > position + n_deleted
                and self._locate(old_stop)[1] == old_stop
            ):
                break
        self._replace_leaves(
            first_leaf, self._locate(max(old_stop - 1, 0))[0], pre_tokens
        )
        return sum(map(len, pre_tokens))


_TREE_SCHEMA = "n_tokens long, char_sums array<int>, token_sums array<int>"


def count_tokens(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Add `n_tokens` and the segment tree columns `char_sums` and `token_sums`. A null or empty text has 0 tokens."""

    def build_tree(text: str) -> tuple:
        tree = SegmentTree.build(counter, text)
        return tree.tokens[1], tree.chars, tree.tokens

    return with_udf_columns(docs, build_tree, _TREE_SCHEMA, text_or_empty())


def with_edits(docs: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Aggregate a log of doc_id, edit_no, position, n_deleted and inserted into an `edits` array per document.

    Edits are sorted by all these columns, so ties are broken deterministically. Log rows are deduplicated, and those
    that match no document ID are dropped.
    """
    edit = struct("edit_no", "position", "n_deleted", "inserted")
    doc_edits = edit_log.groupBy("doc_id").agg(
        array_sort(collect_set(edit)).alias("edits")
    )
    return (
        docs.select(pack_row(docs, "edits"), "doc_id")
        .join(doc_edits, "doc_id", "left")
        .select("row.*", "edits")
    )


def apply_edits(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Apply each row's `edits` to its `text`, `n_tokens` and segment tree, building the tree first if it is missing.

    An edit replaces `n_deleted` characters at `position` with `inserted`. Positions are zero-based, refer to the text
    after all earlier edits, and are clamped to its bounds, as are deletions. An edit with a null position is skipped.
    A null `n_deleted` is treated as 0, and a null `inserted` or `text` as empty. Adds `n_tokens_before` and
    `n_chars_encoded`, the number of characters re-encoded by the edits. Does not shuffle.
    """

    def update(
        text: str,
        chars: list[int] | None,
        tokens: list[int] | None,
        edits: list[dict | None] | None,
    ) -> tuple:
        tree = (
            SegmentTree(counter, text, chars, tokens)
            if chars and tokens
            else SegmentTree.build(counter, text)
        )
        n_tokens_before = tree.tokens[1]
        valid_edits = (e for e in edits or () if e and e["position"] is not None)
        n_chars_encoded = sum(
            tree.edit(e["position"], e["n_deleted"] or 0, e["inserted"] or "")
            for e in valid_edits
        )
        return (
            tree.text,
            n_tokens_before,
            n_chars_encoded,
            tree.tokens[1],
            tree.chars,
            tree.tokens,
        )

    sums = (
        name if name in docs.columns else lit(None).cast("array<int>")
        for name in ("char_sums", "token_sums")
    )
    output_schema = (
        f"text string, n_tokens_before long, n_chars_encoded long, {_TREE_SCHEMA}"
    )
    return with_udf_columns(
        docs, update, output_schema, text_or_empty(), *sums, "edits"
    ).drop("edits")
