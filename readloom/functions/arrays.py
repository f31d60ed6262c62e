"""NumPy views of Arrow string columns, for vectorized per-base operations on a batch of reads.

Exploding reads to one row per base multiplies the row count by about 100. Per-base operators therefore
aggregate within each batch, and leave partitioning, joins and the final aggregation to Spark.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from readloom.functions.sequences import BASES

OTHER_BASE = len(BASES)

_BASE_CODES = np.full(256, OTHER_BASE, np.uint8)
_BASE_CODES[list(BASES.encode())] = _BASE_CODES[list(BASES.lower().encode())] = range(
    len(BASES)
)


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the byte length of each value. Values must not be null."""
    binary = texts.cast(pa.large_binary())
    binary = binary.combine_chunks() if isinstance(binary, pa.ChunkedArray) else binary
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def flatten(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and the character length of each string. Strings must not be null."""
    codes, byte_lengths = flatten_bytes(texts)
    if codes.max(initial=0) < 128:
        return codes, byte_lengths
    code_points = np.frombuffer(codes.tobytes().decode().encode("utf-32-le"), np.int32)
    return code_points, pc.utf8_length(texts).to_numpy().astype(np.int64)


def unflatten_strings(codes: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow string array from concatenated ASCII codes and string lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(lengths), pa.py_buffer(offsets), pa.py_buffer(codes.astype(np.uint8))
    )


def translate_bytes(codes: np.ndarray, table: bytes | np.ndarray) -> np.ndarray:
    """Map bytes through a 256-byte lookup table. Avoids NumPy's `take`, which upcasts each byte to an 8-byte index."""
    return np.frombuffer(bytearray(codes.tobytes()).translate(table), np.uint8).reshape(
        codes.shape
    )


def base_codes(codes: np.ndarray) -> np.ndarray:
    """Encode A, C, G and T (case-insensitive) as 0 to 3, and anything else as `OTHER_BASE`."""
    return (
        translate_bytes(codes, _BASE_CODES)
        if codes.dtype == np.uint8
        else _BASE_CODES.take(codes, mode="clip")
    )


def flattened_positions(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return each flattened character's position: its string's start plus its offset within that string."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def sum_per_text(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the flattened values for each string."""
    totals = np.zeros(len(lengths), np.int64)
    is_nonempty = lengths > 0
    totals[is_nonempty] = np.add.reduceat(
        values, (np.cumsum(lengths) - lengths)[is_nonempty], dtype=np.int64
    )
    return totals


def to_padded_matrix(texts: pa.Array, height: int) -> np.ndarray:
    """Return a zero-padded matrix of ASCII codes with one column per string."""
    codes, lengths = flatten(texts)
    padded = np.concatenate([codes, np.zeros(height, np.uint8)]).astype(
        np.uint8, copy=False
    )
    matrix = np.lib.stride_tricks.sliding_window_view(padded, height)[
        np.cumsum(lengths) - lengths
    ]
    rows_to_pad = np.flatnonzero(lengths < height)
    matrix[rows_to_pad] *= np.arange(height) < lengths[rows_to_pad, None]
    return np.ascontiguousarray(matrix.T)


def batch_by_size(
    lengths: np.ndarray, widths: np.ndarray | int, max_cells: int = 2_000_000
) -> Iterator[np.ndarray]:
    """Bucket rows by length and width, and yield their indices in batches sized to fit `max_cells` matrix cells."""
    widths = np.broadcast_to(widths, lengths.shape)
    size_buckets = np.ceil(np.log2(lengths)) * 1000 + np.ceil(2 * np.log2(widths))
    for bucket in np.unique(size_buckets):
        indices = np.flatnonzero(size_buckets == bucket)
        batch_size = max(
            1, max_cells // int(lengths[indices].max() * widths[indices].max())
        )
        yield from np.split(indices, range(batch_size, len(indices), batch_size))


def group_indices_by_label(labels: pa.Table) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield each distinct row of `labels` with the indices at which it occurs."""
    indexed = labels.append_column("row", pa.array(np.arange(len(labels))))
    groups = indexed.group_by(labels.column_names, use_threads=False).aggregate(
        [("row", "list")]
    )
    for label, indices in zip(
        groups.select(labels.column_names).to_pylist(), groups["row_list"]
    ):
        yield tuple(label.values()), indices.values.to_numpy()
