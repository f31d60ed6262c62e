"""BPE encoding with chunk-level deduplication across documents, and decoding.

Texts are split by content-defined chunking with a rolling hash, so a shared passage yields the same chunks at any
offset. Chunks that occur in multiple documents are encoded once and joined back to them. A chunk boundary may fall
inside a word, so the text around it is re-encoded up to where the tokens provably match the chunks' own.

This is exact for tokenizers that add no prefix, and always split where whitespace follows other text or a period
or comma follows a letter, as word-level and byte-level BPE do.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from hashlib import blake2b
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, collect_set, count, struct, xxhash64
from tokenizers import Tokenizer

from readloom.llm.arrays import rolling_hashes
from readloom.llm.documents import (
    iter_batches,
    map_rows,
    pack_row,
    text_bytes,
    with_udf_columns,
    with_batch_udf_columns,
)
from readloom.llm.salting import Salting
from readloom.llm.word_encoding import WHITESPACE, WordEncoder
from readloom.workspace import materialize_as_parquet, temporary_table

# A core holds packed token ids and their start and stop offsets in the chunk. A chunk is its text and core, if encoded.
Core = tuple[bytes, int, int]
Chunk = tuple[str, Core | None]

_ENCODED_CHUNK_SCHEMA = "digest binary, ids binary, start int, stop int"
_HASH_WINDOW = 16
_HASH_BATCH_BYTES = 1 << 20
_BATCH_CHARS = 1 << 20
_FIRST_WORD_END = re.compile(f"[^{WHITESPACE}](?=[{WHITESPACE}])")
_LAST_WORD_END = re.compile(f".*{_FIRST_WORD_END.pattern}", re.DOTALL)


def split_into_chunks(data: bytes, mean_bytes: int) -> list[bytes]:
    """Split where the rolling hash is below a threshold, except mid-character or too soon after another candidate."""
    candidates = [np.zeros(0, np.int64)]
    for offset in range(0, len(data) - _HASH_WINDOW, _HASH_BATCH_BYTES):
        hashes = rolling_hashes(
            data[offset : offset + _HASH_BATCH_BYTES + _HASH_WINDOW], _HASH_WINDOW
        )[:-1]
        candidates.append(
            np.flatnonzero(hashes <= ((1 << 64) - 1) // mean_bytes)
            + offset
            + _HASH_WINDOW
        )
    candidate_pairs = pairwise([0, *np.concatenate(candidates).tolist()])
    boundaries = (
        pos
        for previous, pos in candidate_pairs
        if pos - previous >= mean_bytes // 8 and data[pos] & 0xC0 != 0x80
    )
    return [
        data[start:stop]
        for start, stop in pairwise([0, *boundaries, len(data)])
        if stop
    ]


def _digest(chunk: bytes) -> bytes:
    return blake2b(chunk, digest_size=16).digest()


def _stretches(
    data: bytes, cores_by_digest: dict[bytes, Core], mean_bytes: int
) -> Iterator[Chunk]:
    """Yield a text's chunks with their pre-encoded cores, merging consecutive chunks that have none."""
    chunks = (
        (
            (chunk, cores_by_digest.get(_digest(chunk)))
            for chunk in split_into_chunks(data, mean_bytes)
        )
        if cores_by_digest
        else [(data, None)]
    )
    for is_unshared, group in groupby(chunks, lambda pair: pair[1] is None):
        for chunk, core in (
            [(b"".join(map(itemgetter(0), group)), None)] if is_unshared else group
        ):
            yield chunk.decode(), core


def encode_cores(encoder: WordEncoder, chunks: Sequence[str]) -> list[Core]:
    """Encode each chunk between its first and last word boundaries, where ids don't depend on adjacent chunks."""
    word_ends = (
        (_FIRST_WORD_END.search(chunk), _LAST_WORD_END.match(chunk)) for chunk in chunks
    )
    spans = [
        (first.end(), last.end()) if first else (0, 0) for first, last in word_ends
    ]
    encoded = encoder.encode(
        [chunk[start:stop] for chunk, (start, stop) in zip(chunks, spans)]
    )
    return [
        (ids.astype(encoder.id_type).tobytes(), *span)
        for ids, span in zip(encoded, spans)
    ]


def _split_gaps_and_cores(chunks: Sequence[Chunk]) -> tuple[list[str], list[bytes]]:
    """Return the unencoded text before, between and after the cores, and the cores' packed token ids."""
    gaps, cores = [[]], []
    for text, core in chunks:
        ids, start, stop = core or (b"", 0, 0)
        if stop:
            gaps[-1].append(text[:start])
            gaps.append([])
            cores.append(ids)
        gaps[-1].append(text[stop:])
    return list(map("".join, gaps)), cores


def join_chunks(
    encoder: WordEncoder, chunked_texts: Sequence[Sequence[Chunk]]
) -> Iterator[np.ndarray]:
    """Yield the token ids of each chunked text, reusing its cores and encoding the gaps around them.

    The span re-encoded at a chunk boundary extends, across whole chunks if needed, to a word boundary inside a
    chunk. The full text and the chunk both split there, so their ids match exactly from that point on.
    """
    gaps_and_cores = list(map(_split_gaps_and_cores, chunked_texts))
    encoded_gaps = iter(
        encoder.encode([gap for gaps, _ in gaps_and_cores for gap in gaps])
    )
    for gaps, cores in gaps_and_cores:
        segments = [None] * (len(gaps) + len(cores))
        segments[::2] = islice(encoded_gaps, len(gaps))
        segments[1::2] = (np.frombuffer(ids, encoder.id_type) for ids in cores)
        yield np.concatenate(segments, dtype=np.int32)


def _make_decoder(
    spark: SparkSession, tokenizer: Tokenizer
) -> Callable[[np.ndarray], str]:
    """Return a function that decodes token ids to text on executors, including special tokens."""
    if tokenizer.decoder is not None:
        broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
        return lambda ids: broadcast_tokenizer.value.decode(
            ids.tolist(), skip_special_tokens=False
        )
    # Without a decoder the output is just the space-joined tokens, so a lookup table is much faster.
    tokens = map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1))
    broadcast_vocab = spark.sparkContext.broadcast(np.array(list(tokens), object))
    return lambda ids: " ".join(broadcast_vocab.value[ids].tolist())


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    mean_chunk_bytes: int = 512,
    with_decoded: bool = False,
) -> DataFrame:
    """Replace `text` with its token `ids`, and add `n_shared_bytes`, the number of its bytes in shared chunks.

    The ids match tokenizing the full text without adding special tokens; null text yields no ids. Texts are compressed
    before shuffling. `with_decoded` adds the same column as `decode_documents`, computed in the same Python worker.
    """
    encoder = WordEncoder(tokenizer_path)
    # Each worker deserializes a broadcast only once, so the encoder's cache persists across tasks.
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(vars(encoder))
    decode = (
        _make_decoder(docs.sparkSession, encoder.tokenizer) if with_decoded else None
    )

    def iter_chunk_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, data in rows:
            yield from (
                (key, _digest(chunk))
                for chunk in dict.fromkeys(split_into_chunks(data, mean_chunk_bytes))
            )

    def iter_assigned_chunks(rows: Iterator[tuple]) -> Iterator[tuple[bytes, str]]:
        for compressed, assigned_digests in rows:
            chunks = {
                _digest(chunk): chunk
                for chunk in split_into_chunks(
                    zstandard.decompress(compressed), mean_chunk_bytes
                )
            }
            yield from (
                (digest, chunks[digest].decode())
                for digest in assigned_digests
                if digest in chunks
            )

    def encode_shared_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in iter_batches(
            iter_assigned_chunks(rows), lambda pair: len(pair[1]), _BATCH_CHARS
        ):
            digests, chunks = zip(*batch)
            cores = encode_cores(
                WordEncoder.from_fields(broadcast_encoder.value), chunks
            )
            yield from ((digest, *core) for digest, core in zip(digests, cores))

    def iter_chunked_texts(rows: Iterator[tuple]) -> Iterator[list[Chunk]]:
        for compressed, shared_chunks in rows:
            cores_by_digest = {
                chunk["digest"]: (chunk["ids"], chunk["start"], chunk["stop"])
                for chunk in shared_chunks or ()
            }
            yield list(
                _stretches(
                    zstandard.decompress(compressed), cores_by_digest, mean_chunk_bytes
                )
            )

    def encode_rows(
        rows: Iterator[tuple],
    ) -> Iterator[tuple[np.ndarray, int, str | None]]:
        for batch in iter_batches(
            iter_chunked_texts(rows),
            lambda chunks: sum(len(text) for text, _ in chunks),
            _BATCH_CHARS,
        ):
            for chunks, ids in zip(
                batch,
                join_chunks(WordEncoder.from_fields(broadcast_encoder.value), batch),
            ):
                yield ids, sum(
                    len(text.encode()) for text, core in chunks if core
                ), decode and decode(ids)

    output_columns = ["ids", "n_shared_bytes", *(["decoded"] if with_decoded else [])]
    join_key = xxhash64("doc_id", "text").alias("key")
    keyed_df = docs.select(
        pack_row(docs, "text", *output_columns), join_key, text_bytes().alias("data")
    )
    # Hint a sort-merge join: a broadcast join would compress and decompress in one task, needing two Python workers per core.
    compressed_df = with_udf_columns(
        keyed_df, lambda data: (zstandard.compress(data, 1),), "data binary", "data"
    ).hint("merge")
    with temporary_table(
        map_rows(keyed_df.drop("row"), iter_chunk_digests, "key long, digest binary")
    ) as occurrences_df:
        owners_df = (
            occurrences_df.groupBy("digest")
            .agg(count("*").alias("uses"), F.min("key").alias("key"))
            .filter("uses > 1")
        )
        owner_docs_df = compressed_df.join(
            owners_df.groupBy("key").agg(collect_list("digest").alias("wanted")), "key"
        )
        shared_df = map_rows(
            owner_docs_df.select("data", "wanted"),
            encode_shared_chunks,
            _ENCODED_CHUNK_SCHEMA,
        )
        with temporary_table(shared_df.dropDuplicates(["digest"])) as shared_df:
            grouped_chunks = (
                Salting(occurrences_df, "digest")
                .join(occurrences_df, shared_df)
                .groupBy("key")
            )
            doc_chunks_df = materialize_as_parquet(
                grouped_chunks.agg(
                    collect_set(struct(*shared_df.columns)).alias("delivered")
                )
            )
    joined_df = compressed_df.join(doc_chunks_df, "key", "left")
    output_schema = "ids array<int>, n_shared_bytes long, decoded string"
    encoded_df = with_batch_udf_columns(
        joined_df, encode_rows, output_schema, "data", "delivered"
    )
    return encoded_df.select("row.*", *output_columns)


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `ids` into a `decoded` column, including special tokens. Empty ids yield an empty string; null stays null."""
    decode = _make_decoder(encoded_df.sparkSession, Tokenizer.from_file(tokenizer_path))

    def decode_row(ids: list[int] | None) -> tuple[str | None]:
        return (None if ids is None else decode(np.array(ids, np.int32)),)

    return with_udf_columns(encoded_df, decode_row, "decoded string", "ids")
