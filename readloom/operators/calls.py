"""Deduplicate and annotate stored genotype calls, and compute cohort statistics from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    lit,
    map_from_entries,
    sort_array,
    struct,
    upper,
    when,
)

from readloom.functions.coordinates import region_index
from readloom.operators.filters import PASS
from readloom.operators.genotypes import PRIORS, filter_variant_sites
from readloom.operators.intervals import join_overlapping, merge_ranges
from readloom.operators.known import SITE, known_alleles, known_positions
from readloom.operators.ranking import first_per_group

GENOTYPES = list(PRIORS)

MAX_FREQUENCY_STEPS = 50
FREQUENCY_TOLERANCE = 0.00001


def upper_alleles(calls: DataFrame) -> DataFrame:
    """Convert both alleles to upper case."""
    return calls.withColumns(
        {"ref_allele": upper("ref_allele"), "alt_allele": upper("alt_allele")}
    )


def latest_first_order() -> list[Column]:
    """Return the sort order that puts the latest call first, breaking ties by call_id."""
    return [desc("called_at"), desc("call_id")]


def final_calls(calls: DataFrame) -> DataFrame:
    """Return the latest call for each run, sample and site."""
    dedup_keys = [
        "pos",
        "contig",
        "ref_allele",
        "alt_allele",
        "sample_name",
        "run_name",
    ]
    return first_per_group(upper_alleles(calls), dedup_keys, latest_first_order())


def current_calls(calls: DataFrame) -> DataFrame:
    """Return the latest call for each sample and site across all runs."""
    dedup_keys = ["pos", "contig", "ref_allele", "alt_allele", "sample_name"]
    return first_per_group(upper_alleles(calls), dedup_keys, latest_first_order())


def filter_final_variants(calls: DataFrame) -> DataFrame:
    """Return the final calls whose genotype has an alternative allele."""
    return filter_variant_sites(final_calls(calls))


def with_known_allele(calls: DataFrame, known: DataFrame) -> DataFrame:
    """Add `is_known`, true if the call's allele is in any catalog, and the matching `variant_name`."""
    alleles = known_alleles(known).withColumn("is_known", lit(True))
    return calls.join(alleles, SITE, "left").fillna(False, ["is_known"])


def annotate(calls: DataFrame, known: DataFrame, targets: DataFrame) -> DataFrame:
    """Annotate each call with `novelty`, `variant_name` and `is_on_target`."""
    known_sites = (
        known_positions(known).distinct().withColumn("is_known_site", lit(True))
    )
    on_target = join_overlapping(
        calls.select("contig", "pos").distinct(),
        ("pos", "pos"),
        merge_ranges(targets, ["contig"]),
        ("start_pos", "end_pos"),
    ).select("contig", "pos", lit(True).alias("is_on_target"))
    novelty = (
        when(col("is_known"), "known_allele")
        .when(col("is_known_site"), "known_site")
        .otherwise("novel")
    )
    return (
        with_known_allele(calls, known)
        .join(known_sites, ["contig", "pos"], "left")
        .join(on_target, ["contig", "pos"], "left")
        .fillna(False, ["is_on_target"])
        .select(
            *calls.columns, novelty.alias("novelty"), "variant_name", "is_on_target"
        )
    )


def summarise_call_sets(flagged_calls: DataFrame, known: DataFrame) -> DataFrame:
    """Summarise variant types, zygosity, known alleles and Ti/Tv ratio by run, sample and pass/fail status."""
    bases = "('A', 'C', 'G', 'T')"
    is_snp = (
        f"ref_allele IN {bases} AND alt_allele IN {bases} AND ref_allele != alt_allele"
    )
    is_transition = "concat(ref_allele, alt_allele) IN ('AG', 'GA', 'CT', 'TC')"
    metrics = {
        "n_calls": "count(*)",
        "n_snps": f"count_if({is_snp})",
        "n_insertions": "count_if(length(alt_allele) > length(ref_allele))",
        "n_deletions": "count_if(length(alt_allele) < length(ref_allele))",
        "n_het": "count_if(gt = '0/1')",
        "n_known": "count_if(is_known)",
        "ti_tv": f"try_divide(count_if({is_snp} AND {is_transition}), count_if({is_snp} AND NOT {is_transition}))",
    }
    return (
        with_known_allele(flagged_calls, known)
        .groupBy(
            "run_name", "sample_name", (col("filter_status") == PASS).alias("is_pass")
        )
        .agg(*(expr(sql).alias(name) for name, sql in metrics.items()))
    )


def compare_runs(calls: DataFrame) -> DataFrame:
    """Compute genotype concordance counts per sample and pair of runs, in regions where both runs called the sample.

    Sites are first aggregated by their genotype pattern across all runs, so only the few distinct patterns are
    exploded into run pairs.
    """
    region_keys = ["region_no", "contig", "sample_name"]
    state = when(col("gt").isin(GENOTYPES), col("gt")).otherwise("no_call")
    region_calls = calls.withColumn("region_no", region_index(col("pos")))
    runs_by_region = region_calls.groupBy(*region_keys).agg(
        sort_array(collect_set("run_name")).alias("runs")
    )
    sites = final_calls(region_calls).groupBy(
        "pos", *region_keys, "ref_allele", "alt_allele"
    )
    patterns = (
        sites.agg(
            map_from_entries(collect_list(struct("run_name", state))).alias("state_of")
        )
        .join(runs_by_region.filter("size(runs) > 1"), region_keys)
        .groupBy(
            "sample_name",
            "runs",
            expr("transform(runs, run -> nvl(state_of[run], 'absent')) AS states"),
        )
        .agg(count("*").alias("n_sites"))
    )
    return (
        patterns.withColumn("b", expr("explode(sequence(1, size(runs) - 1))"))
        .withColumn("a", expr("explode(sequence(0, b - 1))"))
        .filter("states[a] != 'absent' OR states[b] != 'absent'")
        .selectExpr(
            "*",
            "runs[a] AS run_a",
            "runs[b] AS run_b",
            "states[a] AS state_a",
            "states[b] AS state_b",
        )
        .groupBy("sample_name", "run_a", "run_b", "state_a", "state_b")
        .agg(F.sum("n_sites").alias("n_sites"))
    )


def allele_frequencies(calls: DataFrame) -> DataFrame:
    """Run `estimate_frequencies` on the latest stored call for each sample and site."""
    return estimate_frequencies(current_calls(calls))


def estimate_frequencies(genotypes: DataFrame) -> DataFrame:
    """Estimate each site's alternative allele frequency by expectation-maximisation over one `pl` per sample.

    Samples with identical likelihoods are grouped to keep the per-site array small for any cohort size. All
    iterations for a site run in a single expression instead of one Spark job each.
    """
    valid_genotypes = genotypes.filter(
        "size(pl) = 3 AND forall(pl, value -> value >= 0)"
    )
    pl_counts = valid_genotypes.groupBy(
        *SITE, expr("transform(pl, value -> value - array_min(pl)) AS pl")
    ).count()
    likelihoods = ", ".join(
        f"pow(10, pl[{index}] / -10D) AS {name}"
        for index, name in enumerate(("rr", "ra", "aa"))
    )
    sites = pl_counts.groupBy(*SITE).agg(
        F.sum("count").alias("n_samples"),
        expr(f"sort_array(collect_list(struct({likelihoods}, count))) AS groups"),
    )
    het_weight = "g.ra * 2 * guess.f * (1 - guess.f)"
    hom_alt_weight = "g.aa * guess.f * guess.f"
    expected_dosage = f"({het_weight} + 2 * {hom_alt_weight}) / (g.rr * (1 - guess.f) * (1 - guess.f) + {het_weight} + {hom_alt_weight})"
    frequency = f"""aggregate(
        sequence(1, {MAX_FREQUENCY_STEPS}),
        struct(0.5D AS f, -1D AS previous),
        (guess, step) -> if(abs(guess.f - guess.previous) < {FREQUENCY_TOLERANCE}, guess, struct(
            aggregate(groups, 0D, (total, g) -> total + g.count * ({expected_dosage})) / n_samples / 2 AS f,
            guess.f AS previous)),
        guess -> round(guess.f, 6))"""
    return sites.selectExpr(*SITE, "n_samples", f"{frequency} AS alt_frequency")
