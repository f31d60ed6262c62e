"""Count per-base codes with map-side partial aggregation."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from readloom.functions.arrays import group_indices_by_label

# A task aggregates and flushes its buffer once it holds this many codes.
_MAX_PENDING_CODES = 8_000_000


def count_codes(
    df: DataFrame,
    group_keys: Sequence[str],
    extract_codes: Callable[[pa.Table], np.ndarray],
    max_pending: int = _MAX_PENDING_CODES,
) -> DataFrame:
    """Return partial `count` values for each integer `code` that `extract_codes` derives from a group's rows.

    Summing them is equivalent to exploding and counting the codes, but only per-task counts are emitted as rows.
    """
    schema = df.select(*group_keys).schema.add("code", "long").add("count", "long")

    def flush_counts(
        pending: dict[tuple, list], key_types: list[pa.DataType]
    ) -> Iterator[pa.RecordBatch]:
        while pending:
            key, chunks = pending.popitem()
            codes, counts = np.unique(np.concatenate(chunks), return_counts=True)
            key_columns = [
                pa.repeat(pa.scalar(value, dtype), len(codes))
                for value, dtype in zip(key, key_types)
            ]
            yield pa.record_batch(
                [*key_columns, codes.astype(np.int64), counts],
                [*group_keys, "code", "count"],
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = defaultdict(list)
        n_pending = 0
        key_types = []
        for batch in map(pa.table, batches):
            key_columns = batch.select(group_keys)
            key_types = key_columns.schema.types
            for key, row_indices in group_indices_by_label(key_columns):
                pending[key].append(extract_codes(batch.take(row_indices)))
                n_pending += len(pending[key][-1])
            if n_pending >= max_pending:
                yield from flush_counts(pending, key_types)
                n_pending = 0
        yield from flush_counts(pending, key_types)

    return df.mapInArrow(count_partition, schema)
