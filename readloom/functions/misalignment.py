"""Base alignment quality (BAQ), computed with a banded profile HMM (Li, Bioinformatics 27:8, 2011).

BAQ measures how likely it is that the CIGAR aligns a base correctly. Cell (i, k) of a read's band aligns read base i
to base i + k of its reference slice. The computation is vectorized across a batch of reads, one read base per step.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from readloom.functions.arrays import (
    OTHER_BASE,
    to_padded_matrix,
    base_codes,
    flattened_positions,
    flatten,
    batch_by_size,
    sum_per_text,
    unflatten_strings,
)
from readloom.functions.sequences import QUALITY_OFFSET

GAP_OPEN = 0.001
GAP_EXTEND = 0.1

_STAY = 1 - 2 * GAP_OPEN
_CLOSE = 1 - GAP_EXTEND
_ANY_BASE = 0.25
_ERROR_BY_CODE = np.minimum(0.75, 10 ** ((QUALITY_OFFSET - np.arange(128)) / 10))
# Each base lowers a path's probability by at most ten orders of magnitude, so rescaling this often avoids underflow.
_ROWS_PER_SCALING = 8
_MANY_READS = 256
_RESULT = pa.struct({"qual": pa.string(), "n_lowered": pa.int32()})


def _propagate_deletions(probs: np.ndarray) -> np.ndarray:
    """Propagate deletion probabilities along the band in place, decaying by `GAP_EXTEND` per cell.

    A sequential scan does the least arithmetic but is only faster for large batches; small ones use a doubling scan.
    """
    if probs.shape[1] >= _MANY_READS:
        for previous, current in pairwise(probs):
            current += GAP_EXTEND * previous
        return probs
    stride = 1
    while stride < len(probs):
        probs[stride:] += GAP_EXTEND**stride * probs[:-stride]
        stride *= 2
    return probs


def _match_posteriors(
    emissions: Sequence[np.ndarray], lengths: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Run forward-backward over one (band, read) emission matrix per base; reads may start and end anywhere.

    Return the posterior match probability at the band `columns`, indexed by base and read. Other cells are not stored.
    """
    cell_indices = columns * len(lengths) + np.arange(len(lengths))
    posteriors = np.empty(columns.shape)
    likelihoods = np.empty(len(lengths))
    scales = {}
    incoming = np.ones_like(emissions[0])
    fwd_insertion = np.zeros_like(emissions[0])
    fwd_insertion[:-1] = _ANY_BASE * GAP_OPEN
    for row, emission in enumerate(emissions):
        fwd_match = incoming * emission
        ending_reads = np.flatnonzero(lengths == row + 1)
        posteriors[row] = fwd_match.take(cell_indices[row])
        likelihoods[ending_reads] = (
            fwd_match[:, ending_reads] + fwd_insertion[:, ending_reads]
        ).sum(axis=0)
        incoming = _STAY * fwd_match
        incoming += _CLOSE * fwd_insertion
        incoming[1:] += _propagate_deletions(GAP_OPEN * _CLOSE * fwd_match[:-1])
        np.add(
            _ANY_BASE * GAP_OPEN * fwd_match[1:],
            _ANY_BASE * GAP_EXTEND * fwd_insertion[1:],
            out=fwd_insertion[:-1],
        )
        if row % _ROWS_PER_SCALING == 0:
            scales[row] = 1 / incoming.sum(axis=0)
            incoming *= scales[row]
            fwd_insertion *= scales[row]

    bwd_match = np.zeros_like(incoming)
    bwd_insertion = np.zeros_like(incoming)
    for row in reversed(range(len(emissions))):
        if row in scales:
            bwd_match *= scales[row]
            bwd_insertion *= scales[row]
        ending_reads = np.flatnonzero(lengths == row + 1)
        bwd_match[:, ending_reads] = bwd_insertion[:, ending_reads] = (
            1 / likelihoods[ending_reads]
        )
        posteriors[row] *= bwd_match.take(cell_indices[row])
        next_match = bwd_match * emissions[row]
        next_insertion = bwd_insertion[:-1]
        bwd_match = _STAY * next_match
        bwd_insertion = _CLOSE * next_match
        bwd_match[1:] += _ANY_BASE * GAP_OPEN * next_insertion
        bwd_match[:-1] += _propagate_deletions(GAP_OPEN * _CLOSE * next_match[:0:-1])[
            ::-1
        ]
        bwd_insertion[1:] += _ANY_BASE * GAP_EXTEND * next_insertion
    return posteriors


def _emission_probabilities(
    reads: np.ndarray, qual: np.ndarray, ref: np.ndarray, widths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a (band, read) matrix of emission probabilities for each read position."""
    width = widths.max()
    out_of_band = np.flatnonzero(np.arange(width)[:, None] >= widths)
    error_probs = np.where(reads == OTHER_BASE, 1 - _ANY_BASE, _ERROR_BY_CODE[qual])
    is_unknown = ref == OTHER_BASE
    for row, (base, error_prob) in enumerate(zip(reads, error_probs)):
        # A mismatch is never more likely than a match, so the maximum selects the right value without branching.
        emission = (ref[row : row + width] == base) * (1 - error_prob)
        np.maximum(emission, error_prob / 3, out=emission)
        np.copyto(emission, _ANY_BASE, where=is_unknown[row : row + width])
        emission.put(out_of_band, 0)
        yield emission


def _cap_quality_batch(
    seq: pa.Array, qual: pa.Array, genome_slice: pa.Array, blocks: pa.Array
) -> pa.Array:
    quals, lengths = flatten(qual)
    widths = pc.binary_length(genome_slice).to_numpy() - lengths + 1
    starts = np.cumsum(lengths) - lengths
    offset, size, column = (field.to_numpy() for field in blocks.flatten().flatten())
    aligned_columns = np.full(len(quals), -1)
    aligned_columns[
        flattened_positions(
            np.repeat(starts, pc.list_value_length(blocks)) + offset, size
        )
    ] = np.repeat(column, size)

    capped_quals = quals.copy()
    for batch in batch_by_size(lengths, widths, max_cells=3_000_000):
        height = lengths[batch].max()
        width = widths[batch].max()
        reads = base_codes(to_padded_matrix(seq.take(batch), height))
        ref = base_codes(to_padded_matrix(genome_slice.take(batch), height + width - 1))
        emissions = list(
            _emission_probabilities(
                reads, to_padded_matrix(qual.take(batch), height), ref, widths[batch]
            )
        )

        row = flattened_positions(0, lengths[batch])
        read_idx = np.repeat(np.arange(len(batch)), lengths[batch])
        base_idx = starts[batch][read_idx] + row
        columns = np.zeros(reads.shape, np.int64)
        columns[row, read_idx] = aligned_columns[base_idx]
        misalignment_prob = (
            1 - _match_posteriors(emissions, lengths[batch], columns)[row, read_idx]
        )
        baq = np.rint(-10 * np.log10(misalignment_prob.clip(1e-10))) + QUALITY_OFFSET
        capped_quals[base_idx] = np.where(
            aligned_columns[base_idx] >= 0,
            np.fmin(quals[base_idx], baq),
            quals[base_idx],
        )
    n_lowered = pa.array(sum_per_text(capped_quals != quals, lengths), pa.int32())
    return pa.StructArray.from_arrays(
        [unflatten_strings(capped_quals, lengths), n_lowered], fields=list(_RESULT)
    )


def cap_by_alignment_quality(
    seq: Column, qual: Column, genome_slice: Column, blocks: Column
) -> Column:
    """Cap each aligned base's quality at its BAQ, returning a struct of the new `qual` and `n_lowered`.

    Each block aligns `length` bases, starting at `read_offset`, to band column `column`.
    """
    return arrow_udf(_cap_quality_batch, from_arrow_type(_RESULT))(
        seq, qual, genome_slice, blocks
    )
