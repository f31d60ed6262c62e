"""Catalogs of known variants: their alleles, sites and indels."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, split, struct, upper

from readloom.functions.coordinates import is_valid_position
from readloom.functions.text import matches
from readloom.operators.genome import (
    build_genome_windows,
    single_interval_array,
    with_genome_slice,
)
from readloom.workspace import materialize

SITE = ["contig", "pos", "ref_allele", "alt_allele"]
SITES_CATALOG = "sites"
INDELS_CATALOG = "indels"
PLAIN_ALLELE = "[ACGTNacgtn]++"

_MAX_LOOK_BACK = 1 << 17


def filter_by_catalog(known_variants: DataFrame, catalog_name: str) -> DataFrame:
    """Return the known variants in the given catalog."""
    return known_variants.filter(col("catalog_name") == catalog_name)


def known_alleles(known_variants: DataFrame) -> DataFrame:
    """Return the distinct ACGTN alleles in uppercase, each with its smallest `variant_name`."""
    return (
        known_variants.filter(
            is_valid_position(col("pos")) & matches("ref_allele", PLAIN_ALLELE)
        )
        .withColumn("alt_allele", explode(split("alt_alleles", ",")))
        .filter(matches("alt_allele", PLAIN_ALLELE))
        .withColumns(
            {"ref_allele": upper("ref_allele"), "alt_allele": upper("alt_allele")}
        )
        .groupBy(*SITE)
        .agg(F.min("variant_name").alias("variant_name"))
    )


def known_indels(known_variants: DataFrame) -> DataFrame:
    """Return the alleles in the indel catalog that insert or delete bases after a single anchor base."""
    is_anchored = """least(length(ref_allele), length(alt_allele)) = 1 AND length(ref_allele) != length(alt_allele)
        AND left(ref_allele, 1) = left(alt_allele, 1)"""
    return (
        known_alleles(filter_by_catalog(known_variants, INDELS_CATALOG))
        .filter(is_anchored)
        .select(*SITE)
    )


def known_positions(known_variants: DataFrame) -> DataFrame:
    """Return every position covered by a `ref_allele` in the sites catalog, without deduplicating."""
    sites = filter_by_catalog(known_variants, SITES_CATALOG).filter("ref_allele != ''")
    covered = sites.selectExpr(
        "contig",
        "explode(sequence(bigint(pos), bigint(pos) + length(ref_allele) - 1)) AS pos",
    )
    return covered.filter(is_valid_position(col("pos")))


def _shift_left_once(indels: DataFrame, windows: DataFrame, lookback: int) -> DataFrame:
    """Shift each indel's current representation left by up to `lookback` bases.

    The longer allele is appended to the upstream reference bases. The indel shifts while the preceding base
    is A, C, G or T and the sequence repeats with a period equal to the indel length.
    """
    flank_length = f"least(new_pos, {lookback})"
    ref_interval = single_interval_array(
        expr(f"new_pos - {flank_length}"), expr(f"{flank_length} + length(new_ref)")
    )
    with_context = with_genome_slice(indels, windows, ref_interval).selectExpr(
        *SITE,
        "new_pos",
        "endswith(genome_slice, new_ref) AS matches_reference",
        f"binary(concat(left(genome_slice, {flank_length}), greatest(new_ref, new_alt))) AS text",
        f"int({flank_length} + 1) AS anchor",
        "abs(length(ref_allele) - length(alt_allele)) AS period",
    )
    stop_index = """coalesce(array_max(filter(sequence(2, anchor), i ->
        substr(text, i, 1) != substr(text, i + period, 1) OR NOT contains('ACGT', substr(text, i - 1, 1)))), 1)"""
    return with_context.withColumn(
        "stop", expr(f"if(matches_reference, {stop_index}, NULL)")
    ).selectExpr(
        *SITE,
        "matches_reference",
        "new_pos - anchor + stop AS new_pos",
        "string(substr(text, stop, length(ref_allele))) AS new_ref",
        "string(substr(text, stop, length(alt_allele))) AS new_alt",
        "stop <=> 1 AS may_go_on",
    )


def shift_left(indels: DataFrame, genome: DataFrame, lookback: int = 128) -> DataFrame:
    """Left-align each distinct indel, setting `new_pos`, `new_ref` and `new_alt` where `matches_reference` is true.

    Indels that shift by the full `lookback` continue in another iteration with a larger, capped lookback.
    """
    windows = build_genome_windows(genome)
    pending = indels.selectExpr(
        *SITE, "pos AS new_pos", "ref_allele AS new_ref", "alt_allele AS new_alt"
    )
    completed = []
    while not completed or not pending.isEmpty():
        shifted = materialize(_shift_left_once(pending, windows, lookback))
        completed.append(shifted.filter("NOT may_go_on").drop("may_go_on"))
        pending = shifted.filter("may_go_on").select(*pending.columns)
        lookback = min(32 * lookback, _MAX_LOOK_BACK)
    return reduce(DataFrame.unionByName, completed)


def left_align(indels: DataFrame, genome: DataFrame, lookback: int = 128) -> DataFrame:
    """Apply `shift_left` and add `n_spellings`, the number of indels sharing each left-aligned representation."""
    aligned = shift_left(indels, genome, lookback)
    join_keys = ["contig", "new_pos", "new_ref", "new_alt"]
    counts = (
        aligned.filter("matches_reference")
        .groupBy(*join_keys)
        .agg(count("*").alias("n_spellings"))
    )
    matching = aligned.join(counts, join_keys)
    return aligned.filter("NOT matches_reference").unionByName(
        matching, allowMissingColumns=True
    )


def merge_catalog(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into the catalog and label each allele with its `change_kind`.

    The last update for each allele (by file, then line) is applied; if its name is null, the existing name is kept.
    """
    latest_updates = updates.groupBy(*SITE).agg(
        F.max(struct("file_name", "line_no", "alt_no", "variant_name"))[
            "variant_name"
        ].alias("new_name")
    )
    change_kind = """CASE WHEN is_stored IS NULL THEN 'inserted'
        WHEN new_name IS NULL OR new_name <=> variant_name THEN 'unchanged' ELSE 'updated' END"""
    return (
        catalog.withColumn("is_stored", lit(True))
        .join(latest_updates, SITE, "full")
        .selectExpr(
            *SITE,
            "coalesce(new_name, variant_name) AS variant_name",
            f"{change_kind} AS change_kind",
        )
    )
