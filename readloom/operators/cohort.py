"""Joint genotyping and per-lane sample identity checks at a given set of sites.

Both run a pileup against a genome masked to those sites, so every covered site yields a row and no other position does.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    log10,
    row_number,
    when,
)

from readloom.functions.sequences import BASES
from readloom.operators.alignments import UNKNOWN
from readloom.operators.calls import estimate_frequencies
from readloom.operators.filters import LOW_QUAL, PASS
from readloom.operators.genome import keep_positions
from readloom.operators.genotypes import (
    CALL_CONFIDENCE,
    GAINS,
    LIKELIHOODS,
    PER_SAMPLE,
    call_genotypes,
    genotype_quality,
    likelihood_list,
    filter_variant_sites,
    with_genotype,
)
from readloom.operators.known import (
    SITE,
    SITES_CATALOG,
    filter_by_catalog,
    known_alleles,
)
from readloom.operators.pileup import LOG_UNIT, letter, site_tallies
from readloom.operators.ranking import explode_names
from readloom.workspace import materialize_as_parquet

# Prior probabilities of the three genotypes at a marker.
MARKER_WEIGHTS = (0.25, 0.5, 0.25)
# Floor on each marker's likelihood ratio, so that one erroneous marker cannot rule out a sample match.
MIN_MARKER_RATIO = 0.001

_LOGS = ["rr", "ra", "aa"]


def _tally_at_snps(
    tagged: DataFrame, genome: DataFrame, snps: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute per-group pileup tallies at covered SNPs whose ref_allele matches the reference base."""
    tallies = site_tallies(tagged, keep_positions(genome, snps), GAINS, by)
    snp_tallies = tallies.withColumn("ref_allele", expr(letter("ref"))).join(
        snps, SITE[:3]
    )
    return snp_tallies.withColumn("alt", expr(f"instr('{BASES}', alt_allele) - 1"))


def genotype_jointly(
    tagged: DataFrame,
    genome: DataFrame,
    samples: Sequence[str],
    confidence: float = CALL_CONFIDENCE,
) -> DataFrame:
    """Genotype every sample at each site where any sample has a variant, adding site allele counts and frequency.

    A sample that matches the reference gets '0/0' with its likelihoods; only samples without coverage get './.'.
    """
    sites = materialize_as_parquet(
        filter_variant_sites(call_genotypes(tagged, genome)).select(*SITE).distinct()
    )
    evidence_columns = [
        "dp",
        "ad_ref",
        "ad_alt",
        "pl_rr",
        "pl_ra",
        "pl_aa",
        "gt",
        "qual",
    ]
    status = when(
        (col("gt") != "0/0") & (col("qual") < confidence), LOW_QUAL
    ).otherwise(PASS)
    genotypes = with_genotype(_tally_at_snps(tagged, genome, sites, PER_SAMPLE))
    genotypes = genotypes.select(
        *SITE, "sample_name", *evidence_columns, likelihood_list()
    )
    genotypes = materialize_as_parquet(
        genotypes.withColumns({"gq": genotype_quality(), "filter_status": status})
    )
    counts = genotypes.groupBy(*SITE).agg(
        expr("count_if(gt = '0/1') + 2 * count_if(gt = '1/1') AS allele_count"),
        expr("2 * count(*) AS allele_number"),
    )
    return (
        counts.join(estimate_frequencies(genotypes), SITE)
        .withColumn("sample_name", explode_names(samples))
        .join(genotypes, [*SITE, "sample_name"], "left")
        .fillna({"dp": 0, "ad_ref": 0, "ad_alt": 0, "gt": "./."})
        .select(*genotypes.columns, "allele_count", "allele_number", "alt_frequency")
    )


def _marker_log_ratio() -> Column:
    """Return a marker's log10 likelihood ratio of `lane` and `pool` sharing a genotype versus being independent."""

    def relative_likelihoods(prefix: str) -> list[Column]:
        log_likelihoods = [col(f"{prefix}_{name}") for name in _LOGS]
        return [
            F.pow(10.0, (value - greatest(*log_likelihoods)) / LOG_UNIT)
            for value in log_likelihoods
        ]

    def weighted_sum(values: Sequence[Column]) -> Column:
        return sum(value * weight for value, weight in zip(values, MARKER_WEIGHTS))

    lane = relative_likelihoods("lane")
    pool = relative_likelihoods("pool")
    ratio = weighted_sum([p_lane * p_pool for p_lane, p_pool in zip(lane, pool)]) / (
        weighted_sum(lane) * weighted_sum(pool)
    )
    return log10(greatest(ratio, lit(MIN_MARKER_RATIO)))


def compare_lanes(tagged: DataFrame, known: DataFrame, genome: DataFrame) -> DataFrame:
    """Compute the `log_odds` that each read group belongs to each sample, using the known SNPs that both cover.

    A sample's evidence is pooled across its read groups, excluding the read group being compared.
    """
    alleles = known_alleles(filter_by_catalog(known, SITES_CATALOG))
    is_snp = (
        col("ref_allele").isin(*BASES)
        & col("alt_allele").isin(*BASES)
        & expr("ref_allele != alt_allele")
    )
    markers = materialize_as_parquet(alleles.filter(is_snp).select(*SITE))
    metrics = dict(zip(["dp", *_LOGS], ["dp", *LIKELIHOODS]))
    lanes = _tally_at_snps(
        tagged.filter("rg IS NOT NULL"), genome, markers, ["rg", "sample_name"]
    )
    lane_exprs = (f"{sql} AS lane_{name}" for name, sql in metrics.items())
    lanes = materialize_as_parquet(
        lanes.selectExpr(*SITE, "rg", "sample_name AS declared", *lane_exprs)
    )
    pools = lanes.filter(col("declared") != UNKNOWN).groupBy(
        *SITE, col("declared").alias("sample_name")
    )
    pools = pools.agg(
        *(F.sum(f"lane_{name}").alias(f"pool_{name}") for name in metrics)
    )
    rank_window = Window.partitionBy("rg").orderBy(desc("log_odds"), "sample_name")
    return (
        lanes.join(pools, SITE)
        .withColumn("is_declared", col("declared") == col("sample_name"))
        .withColumns(
            {
                f"pool_{name}": expr(f"pool_{name} - if(is_declared, lane_{name}, 0)")
                for name in metrics
            }
        )
        .filter("pool_dp > 0")
        .groupBy("rg", "sample_name", "is_declared")
        .agg(
            count("*").alias("n_markers"),
            F.round(F.sum(_marker_log_ratio()), 6).alias("log_odds"),
        )
        .select("rg", "sample_name", "n_markers", "log_odds", "is_declared")
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )


def doubtful_lanes(comparisons: DataFrame, lanes: DataFrame) -> DataFrame:
    """Return the lanes that best match another sample or could not be compared with their declared sample_name."""
    match_summary = comparisons.groupBy("rg").agg(
        expr("max(if(is_best, sample_name, NULL)) AS best_sample"),
        expr("max(log_odds) AS best_log_odds"),
        expr("max(if(is_declared, log_odds, NULL)) AS declared_log_odds"),
    )
    flag_reason = """CASE WHEN declared_log_odds IS NULL THEN 'not_compared'
        WHEN best_sample != sample_name THEN 'mismatch' END"""
    return (
        lanes.join(match_summary, "rg", "left")
        .withColumn("doubt", expr(flag_reason))
        .dropna(subset="doubt")
    )
