"""Near-duplicate detection with SimHash, using the anchor points of a covering code as join keys.

Anchors are the codewords of the length-31 Hamming code, which has covering radius 1. Each fingerprint is indexed under
its nearest anchor and probes every anchor within that radius plus the distance threshold, so the triangle inequality
guarantees that all its neighbours are found (Afrati et al., 2012). Covering all 64 bits would need over 100,000 probes
per fingerprint, so each half is covered separately: if two fingerprints differ in 4 bits, their low halves differ in
at most 2 bits or their high halves in at most 1. This finds every edge with about 170 probes each, among 2^27 anchors.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    inline,
    isnull,
    lit,
    shiftright,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from readloom.llm.documents import pack_row, text_bytes, with_udf_columns
from readloom.llm.salting import ROWS_PER_SALT, Salting
from readloom.operators.components import connected_components
from readloom.workspace import materialize_as_parquet

HASH_SEED = 42
MAX_DISTANCE = 7

_CHECK_BITS = 5
_CODE_LENGTH = (1 << _CHECK_BITS) - 1
_SHINGLE_BATCH_SIZE = 65_535
_PROBE_BATCH_SIZE = 2048


def fingerprint(data: bytes, shingle_words: int) -> int:
    """Return the SimHash (bitwise majority of the shingle hashes) as a signed integer, or 0 if there are no words."""
    words = data.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(">i8")[0])


def _flips_by_syndrome(radius: int) -> Column:
    """Map each syndrome to all XOR masks of up to `radius` bits that yield a codeword. Bit i has syndrome i + 1."""
    flips = [[] for _ in range(1 << _CHECK_BITS)]
    for weight in range(radius + 1):
        for syndromes in combinations(range(1, _CODE_LENGTH + 1), weight):
            flips[reduce(xor, syndromes, 0)].append(
                sum(1 << (syndrome - 1) for syndrome in syndromes)
            )
    return from_json(lit(str(flips)), "array<array<int>>")


def _explode_anchors(fingerprints: DataFrame, radii: list[int]) -> DataFrame:
    """Emit a row per fingerprint and `anchor` within `radii[0]` of its low half or, if given, `radii[1]` of its high."""
    parities = [
        sum(1 << bit for bit in range(_CODE_LENGTH) if (bit + 1) >> check & 1)
        for check in range(_CHECK_BITS)
    ]
    halves = []
    for half, radius in enumerate(radii):
        word = shiftright("fingerprint", 32 * half).bitwiseAND((1 << _CODE_LENGTH) - 1)
        syndrome = sum(
            bit_count(word.bitwiseAND(mask)) % 2 * (1 << check)
            for check, mask in enumerate(parities)
        )
        flips = _flips_by_syndrome(radius)[syndrome]
        halves.append(
            struct((word + (half << _CODE_LENGTH)).alias("word"), flips.alias("flips"))
        )
    exploded = fingerprints.select("fingerprint", inline(array(*halves))).withColumn(
        "flip", explode("flips")
    )
    return exploded.select(
        col("word").bitwiseXOR(col("flip")).alias("anchor"), "fingerprint"
    )


def spanning_edges(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to a spanning forest that connects each node to the smallest node in its component."""
    nodes, endpoints = np.unique_inverse(np.stack([sources, targets]))
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots[is_non_root]]


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = ROWS_PER_SALT
) -> DataFrame:
    """Build `source`, `target` edges with the same connectivity as all distinct pairs within `max_distance`.

    To handle skew, the fingerprints indexed under a hot anchor are salted into buckets of about `bucket_size`. Its
    probes are split into as many groups, each joined to every bucket. A task reduces its matches to a spanning forest.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}.")
    thresholds = [
        threshold
        for threshold in (max_distance // 2, (max_distance - 1) // 2)
        if threshold >= 0
    ]
    index = _explode_anchors(fingerprints, [1] * len(thresholds))
    probes = _explode_anchors(fingerprints, [1 + threshold for threshold in thresholds])
    salting = Salting(index, "anchor", bucket_size)
    buckets = (
        salting.deal(index)
        .groupBy("anchor", "salt")
        .agg(collect_list("fingerprint").alias("residents"))
    )
    joined = salting.deal(probes).join(
        salting.replicate(buckets.drop("salt")).hint("shuffle_hash"), ["anchor", "salt"]
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PROBE_BATCH_SIZE):
                sources, bucket_lists = batch.slice(start, _PROBE_BATCH_SIZE).columns
                sources = sources.to_numpy().repeat(
                    pc.list_value_length(bucket_lists).to_numpy()
                )
                targets = bucket_lists.flatten().to_numpy()
                is_match = (
                    np.bitwise_count((sources ^ targets).view(np.uint64))
                    <= max_distance
                )
                yield pa.record_batch(
                    list(spanning_edges(sources[is_match], targets[is_match])),
                    ["source", "target"],
                )

    candidates = joined.filter(col("fingerprint") < array_max("residents"))
    return (
        candidates.select("fingerprint", "residents")
        .mapInArrow(find_edges, "source long, target long")
        .distinct()
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return only `doc_id`, `fingerprint` and `component_id` (the smallest ID in the connected component) for each row.

    Null texts and texts with no words get fingerprint 0 and are matched as usual. `component_id` is null only if every
    ID in the component is null. Fingerprints are deduplicated before the search.
    """
    hashed = with_udf_columns(
        docs,
        lambda data: (fingerprint(data, shingle_words),),
        "fingerprint long",
        text_bytes(),
    )
    hashed = materialize_as_parquet(hashed.select("doc_id", "fingerprint"))
    nodes = materialize_as_parquet(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    # Repartition before exploding the probes: this narrow table has too few partitions to keep most cores busy.
    partitioned = nodes.repartition(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fingerprint"
    )
    labels = connected_components(
        build_fingerprint_edges(partitioned, max_distance)
    ).toDF("fingerprint", "component")
    members = materialize_as_parquet(nodes.join(labels, "fingerprint"))
    min_ids = members.groupBy("component").agg(F.min("first_id").alias("leader"))
    joined = nodes.join(
        Salting(members, "component").join(members.drop("first_id"), min_ids),
        "fingerprint",
        "left",
    )
    component_ids = joined.select(
        "fingerprint", coalesce("leader", "first_id").alias("component_id")
    )
    return (
        Salting(hashed, "fingerprint")
        .join(hashed, component_ids)
        .select("doc_id", "fingerprint", "component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest ID in each component. Null IDs sort last, and a hash of the text breaks ties."""
    sort_key = struct(isnull("doc_id"), coalesce("doc_id", lit(0)), xxhash64("text"))
    keyed_docs = docs.select(pack_row(docs), sort_key.alias("doc_id"), "text")
    representatives = find_near_duplicates(
        keyed_docs, shingle_words, max_distance
    ).filter("doc_id = component_id")
    representative_docs = keyed_docs.drop("text").join(
        representatives.select("doc_id"), "doc_id", "left_semi"
    )
    return representative_docs.dropDuplicates(["doc_id"]).select("row.*")
