"""Diploid genotype calling for SNPs and short indels."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, expr, when

from readloom.functions import cigar, flags
from readloom.functions.coordinates import region_index
from readloom.functions.evaluation import evaluate_once
from readloom.functions.sequences import BASES
from readloom.functions.statistics import pooled_t_statistic, student_tail
from readloom.functions.text import matches
from readloom.operators.alignments import gap_operations, has_valid_bases
from readloom.operators.genome import (
    build_genome_windows,
    single_interval_array,
    with_genome_slice,
)
from readloom.operators.intervals import SHORT_RANGES, join_overlapping
from readloom.operators.known import SITE, shift_left
from readloom.operators.pileup import (
    LOG_UNIT,
    letter,
    sum_over_bases,
    filter_pileup_reads,
    site_tallies,
)
from readloom.workspace import materialize

# Genotype prior probabilities, in tie-breaking order.
PRIORS = {"0/0": 0.9985, "0/1": 0.001, "1/1": 0.0005}
# Calls below CALL_CONFIDENCE are flagged LowQual; calls below EMIT_CONFIDENCE are dropped.
CALL_CONFIDENCE = 30.0
EMIT_CONFIDENCE = 0.0
# Per-read probability of a false positive or false negative indel observation.
INDEL_ERROR = 0.01
MIN_INDEL_READS = 2

GAINS = ["homozygous_gain", "heterozygous_gain"]
# SQL for the three genotype log-likelihoods, scaled by `LOG_UNIT`, given a tally with allele indexes `ref` and `alt`.
LIKELIHOODS = [
    "homozygous_gain[ref]",
    "(heterozygous_gain[ref] + heterozygous_gain[alt])",
    "homozygous_gain[alt]",
]
# Measures tested for bias between the two alleles, mapped to their pileup sum columns.
BIAS_MEASURES = {
    "base_quality": "sum_quality",
    "mapq": "sum_mapq",
    "end_distance": "sum_end_distance",
}

PER_SAMPLE = ("sample_name",)
PER_RUN_AND_SAMPLE = ("run_name", "sample_name")


def _with_best_genotype(sites: DataFrame, likelihoods: Iterable[str]) -> DataFrame:
    """Add `gt` and `qual` from log10 likelihood SQL expressions; log space avoids underflow at high depth."""
    log_posteriors = ", ".join(
        f"{value} + log10({prior}D)"
        for value, prior in zip(likelihoods, PRIORS.values())
    )
    evidence = " + ".join(
        f"pow(10, logs[{index}] - array_max(logs))" for index in range(len(PRIORS))
    )
    return sites.select("*", evaluate_once(logs=f"array({log_posteriors})")).selectExpr(
        "* EXCEPT (logs)",
        f"array{tuple(PRIORS)}[array_position(logs, array_max(logs)) - 1] AS gt",
        f"round(10 * (log10({evidence}) + (array_max(logs) - logs[0])), 2) AS qual",
    )


def with_genotype(tallies: DataFrame) -> DataFrame:
    """Add allele depths, Phred-scaled likelihoods, `gt` and `qual` to tallies with the `GAINS` and `alt` columns."""
    deltas = [
        f"(greatest({', '.join(LIKELIHOODS)}) - {likelihood})"
        for likelihood in LIKELIHOODS
    ]
    unit = LOG_UNIT // 10
    phred = (
        f"({value} + {unit // 2}) div {unit} AS pl_{name}"
        for name, value in zip(("rr", "ra", "aa"), deltas)
    )
    sites = tallies.selectExpr(
        "*", "n_bases[ref] AS ad_ref", "n_bases[alt] AS ad_alt", *phred
    )
    return _with_best_genotype(sites, (f"-{value} / {LOG_UNIT}" for value in deltas))


def likelihood_list() -> Column:
    """Return the three likelihoods as a `pl` array capped at the int32 maximum, or null if they are missing."""
    values = ", ".join(
        f"int(least(pl_{name}, {2**31 - 1}))" for name in ("rr", "ra", "aa")
    )
    return expr(f"if(pl_rr IS NULL, NULL, array({values})) AS pl")


def genotype_quality() -> Column:
    """Return the genotype quality (GQ): the difference between the two lowest `pl` values, capped at 99."""
    return expr(
        "if(size(pl) = 3, int(least(99, bigint(array_sort(pl)[1]) - array_min(pl))), NULL)"
    )


def call_genotypes(
    tagged_reads: DataFrame,
    genome: DataFrame,
    group_keys: Sequence[str] = PER_SAMPLE,
    measures: Sequence[str] = (),
) -> DataFrame:
    """Compute the likelihoods and most probable genotype at each position with a non-reference base.

    The alternate allele is the most frequent non-reference base. Additional pileup `measures` are included as
    arrays, with `ref` and `alt` giving the indexes of the two alleles.
    """
    tallies = site_tallies(
        tagged_reads, genome, [*GAINS, *measures], group_keys, varying_only=True
    )
    non_ref_counts = ", ".join(
        f"if(ref = {index}, 0, n_bases[{index}])" for index in range(4)
    )
    alt = evaluate_once(
        alt=f"int(array_position(array({non_ref_counts}), greatest({non_ref_counts}))) - 1"
    )
    alleles = f"{letter('ref')} AS ref_allele", f"{letter('alt')} AS alt_allele"
    return with_genotype(tallies.select("*", alt).selectExpr("*", *alleles))


def filter_variant_sites(genotypes: DataFrame) -> DataFrame:
    """Return the sites whose called genotype contains an alternate allele."""
    return genotypes.filter(col("gt").isin("0/1", "1/1"))


def apply_confidence_thresholds(
    variants: DataFrame,
    call_confidence: float = CALL_CONFIDENCE,
    emit_confidence: float = EMIT_CONFIDENCE,
) -> DataFrame:
    """Drop calls below `emit_confidence`; set `filter_status` to 'LowQual' below `call_confidence`, else 'PASS'."""
    status = when(col("qual") < call_confidence, "LowQual").otherwise("PASS")
    return variants.filter(col("qual") >= emit_confidence).withColumn(
        "filter_status", status
    )


def call_confident_variants(
    tagged_reads: DataFrame,
    genome: DataFrame,
    group_keys: Sequence[str] = PER_SAMPLE,
    confidence: float = CALL_CONFIDENCE,
) -> DataFrame:
    """Call variant sites and return their allele depths, genotype, confidence and likelihoods."""
    variants = filter_variant_sites(call_genotypes(tagged_reads, genome, group_keys))
    columns = [*SITE, "dp", "ad_ref", "ad_alt", "gt", "qual", likelihood_list()]
    return apply_confidence_thresholds(
        variants.select(*group_keys, *columns), confidence
    )


def _with_filter_measures(variants: DataFrame) -> DataFrame:
    """Derive each allele's forward read count from its reverse count, and `rms_mapq` from the sum of squares `mapq2`."""
    forward_counts = (
        f"ad_{allele} - {allele}_rev AS {allele}_fwd" for allele in ("ref", "alt")
    )
    return variants.selectExpr("*", *forward_counts, "sqrt(mapq2 / dp) AS rms_mapq")


def _call_snps_with_measures(
    tagged_reads: DataFrame,
    genome: DataFrame,
    group_keys: Sequence[str],
    measures: Sequence[str] = (),
) -> DataFrame:
    genotypes = call_genotypes(
        tagged_reads,
        genome,
        group_keys,
        list(dict.fromkeys(["n_reverse", "sum_mapq2", *measures])),
    )
    reverse_counts = {
        f"{allele}_rev": expr(f"n_reverse[{allele}]") for allele in ("ref", "alt")
    }
    return _with_filter_measures(
        filter_variant_sites(genotypes).withColumns(
            reverse_counts | {"mapq2": sum_over_bases("sum_mapq2")}
        )
    )


def measure_read_biases(tagged_reads: DataFrame, genome: DataFrame) -> DataFrame:
    """Return per-sample variants with filter measures, plus t-statistics (`t_*`) and p-values (`p_*`) for `BIAS_MEASURES`.

    The statistic is positive when the reference allele has the higher mean; only then can the p-value be below 1.
    """

    def get_moments(measure: str, allele: str) -> tuple[Column, ...]:
        return tuple(
            expr(f"{name}[{allele}]") for name in ("n_bases", measure, f"{measure}2")
        )

    sum_columns = [
        f"{measure}{power}" for measure in BIAS_MEASURES.values() for power in ("", "2")
    ]
    t_statistics = {
        f"t_{name}": F.round(
            pooled_t_statistic(
                get_moments(measure, "ref"), get_moments(measure, "alt")
            ),
            6,
        )
        for name, measure in BIAS_MEASURES.items()
    }
    p_values = {
        f"p_{name}": student_tail(col(f"t_{name}"), expr("ad_ref + ad_alt - 2"))
        for name in BIAS_MEASURES
    }
    return (
        _call_snps_with_measures(tagged_reads, genome, PER_SAMPLE, sum_columns)
        .withColumns(t_statistics)
        .withColumns(p_values)
    )


def _explode_contiguous_spans(reads: DataFrame) -> DataFrame:
    """Explode each read into one row per contiguous aligned span, from `first` to `last`."""
    merged_spans = f"""aggregate(blocks, cast(array() AS array<struct<first: bigint, last: bigint>>), (done, block) ->
        if(contains('{cigar.ALIGNED_OPS}', block.previous_op),
           array_prepend(slice(done, 2, size(done)), struct(done[0].first, done[0].last + block.length AS last)),
           array_prepend(done, struct(pos + block.ref_offset AS first,
                                      pos + block.ref_offset + block.length - 1 AS last))))"""
    return reads.withColumn("blocks", cigar.operations(cigar.ALIGNED_OPS)).selectExpr(
        "*", f"inline({merged_spans})"
    )


def _allele_support_aggregates(allele: str) -> list[Column]:
    """Return aggregates over an allele's supporting reads: count, reverse-strand count and sum of squared MAPQ."""
    return [
        count("*").alias(f"ad_{allele}"),
        count_if(flags.has(flags.REVERSE)).alias(f"{allele}_rev"),
        expr(f"sum(bigint(mapq) * mapq) AS {allele}_mapq2"),
    ]


def _aggregate_observed_indels(
    reads: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Aggregate read support for each indel that follows an aligned base, without left-aligning it."""
    indel_columns = {
        "anchor_pos": col("anchor_pos").cast("int"),
        "inserted": expr(
            "if(op = 'I', upper(substr(seq, read_offset + 1, length)), '')"
        ),
        "deleted_length": expr("int(if(op = 'D', length, 0))"),
    }
    observed = (
        gap_operations(reads)
        .filter(col("previous_op").isin(*cigar.ALIGNED_OPS))
        .withColumns(indel_columns)
    )
    return observed.groupBy(*indel_columns, "contig", *group_keys).agg(
        *_allele_support_aggregates("alt")
    )


def _genotype_indels(
    observed: DataFrame, reads: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Genotype indels with at least `MIN_INDEL_READS` reads, counting ungapped spanning reads as reference support.

    Reads with identical spans are aggregated before the join, so the join size does not grow with depth.
    """
    join_keys = ["contig", *group_keys]
    anchor_keys = ["anchor_pos", "deleted_length", *join_keys]
    candidates = materialize(observed.filter(col("ad_alt") >= MIN_INDEL_READS))
    anchors = candidates.select(*anchor_keys).distinct()
    spans = (
        _explode_contiguous_spans(reads)
        .groupBy("first", "last", *join_keys)
        .agg(*_allele_support_aggregates("ref"))
    )
    sum_columns = ["ad_ref", "ref_rev", "ref_mapq2"]
    ref_support = (
        join_overlapping(
            spans,
            ("first", "last"),
            anchors,
            ("anchor_pos", "anchor_pos"),
            join_keys,
            SHORT_RANGES,
        )
        .filter("last > anchor_pos + deleted_length")
        .groupBy(*anchor_keys)
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
    )
    alt_fractions = (INDEL_ERROR, 0.5, 1 - INDEL_ERROR)
    likelihoods = [
        f"(ad_alt * log10({fraction}D) + ad_ref * log10(1 - {fraction}D))"
        for fraction in alt_fractions
    ]
    phred = (
        f"bigint(round(10 * (greatest({', '.join(likelihoods)}) - {likelihood}))) AS pl_{name}"
        for name, likelihood in zip(("rr", "ra", "aa"), likelihoods)
    )
    allele_counts = candidates.join(ref_support, anchor_keys, "left").fillna(
        0, sum_columns
    )
    return _with_best_genotype(allele_counts.selectExpr("*", *phred), likelihoods)


def call_indels(
    tagged_reads: DataFrame, group_keys: Sequence[str] = PER_SAMPLE
) -> DataFrame:
    """Genotype each indel supported by at least two of a sample's reads at the same position."""
    reads = filter_pileup_reads(tagged_reads).filter(has_valid_bases())
    return _genotype_indels(
        _aggregate_observed_indels(reads, group_keys), reads, group_keys
    )


def _with_alleles(indels: DataFrame, genome: DataFrame) -> DataFrame:
    """Add `pos` and both alleles, starting at the anchor base. As with SNPs, rows with non-ACGT bases are dropped."""
    ref_interval = single_interval_array(col("anchor_pos"), col("deleted_length") + 1)
    annotated = with_genome_slice(
        indels, build_genome_windows(genome), ref_interval
    ).selectExpr(
        "*",
        "anchor_pos AS pos",
        "genome_slice AS ref_allele",
        "left(genome_slice, 1) || inserted AS alt_allele",
    )
    return annotated.filter(matches(concat("ref_allele", "alt_allele"), f"[{BASES}]++"))


def _merge_equivalent_indels(
    indels: DataFrame, genome: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Left-align the observed indels and sum read support across equivalent representations."""
    materialized = materialize(indels)
    column_mapping = {
        "pos": "new_pos",
        "anchor_pos": "new_pos",
        "ref_allele": "new_ref",
        "alt_allele": "new_alt",
    }
    return (
        materialized.join(
            shift_left(materialized.select(*SITE).distinct(), genome), SITE
        )
        .withColumns({name: col(source) for name, source in column_mapping.items()})
        .groupBy(*column_mapping, "deleted_length", "contig", *group_keys)
        .agg(*(F.sum(name).alias(name) for name in ("ad_alt", "alt_rev", "alt_mapq2")))
    )


def _as_raw_calls(variants: DataFrame) -> DataFrame:
    region_no = region_index(col("pos")).alias("region_no")
    measures = [
        "gt",
        "qual",
        "dp",
        "ref_fwd",
        "ref_rev",
        "alt_fwd",
        "alt_rev",
        "rms_mapq",
        likelihood_list(),
    ]
    return variants.select(
        *PER_RUN_AND_SAMPLE,
        "contig",
        "pos",
        region_no,
        "ref_allele",
        "alt_allele",
        *measures,
    )


def call_raw_snps(tagged_reads: DataFrame, genome: DataFrame) -> DataFrame:
    """Call SNPs per run and sample, with their likelihoods and the measures used by the hard filters."""
    return _as_raw_calls(
        _call_snps_with_measures(tagged_reads, genome, PER_RUN_AND_SAMPLE)
    )


def call_raw_indels(
    tagged_reads: DataFrame, genome: DataFrame, left_align: bool = False
) -> DataFrame:
    """Call indels per run and sample in the schema of `call_raw_snps`; `left_align` merges equivalent representations."""
    reads = filter_pileup_reads(tagged_reads).filter(has_valid_bases())
    observed = _with_alleles(
        _aggregate_observed_indels(reads, PER_RUN_AND_SAMPLE), genome
    )
    indels = (
        _merge_equivalent_indels(observed, genome, PER_RUN_AND_SAMPLE)
        if left_align
        else observed
    )
    variants = filter_variant_sites(_genotype_indels(indels, reads, PER_RUN_AND_SAMPLE))
    totals = "ad_ref + ad_alt AS dp", "ref_mapq2 + alt_mapq2 AS mapq2"
    return _as_raw_calls(_with_filter_measures(variants.selectExpr("*", *totals)))
