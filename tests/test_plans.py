"""Tests for physical plans: join strategies, predicate pushdown, column pruning and skew handling."""

import re

import pytest
from pyspark.sql.functions import arrow_udf

from readloom import workspace
from readloom.operators.alignments import filter_by_region
from readloom.operators.reads import valid_reads
from readloom.queries import (
    alignments,
    calling,
    calls,
    coverage,
    placement,
    realignment,
    recalibration,
)
from readloom.sources.tables import read_table
from tests.brute_force import terms
from tests.helpers import (
    make_alignment,
    load_tables,
    random_bases,
    collect_tuples,
    tiles,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        alignments.query_regions,
        alignments.fan_out_chromosome_keys,
        alignments.read_mismatches,
        calling.genotype_indels,
        calls.annotate_known_calls,
        calls.flag_variant_filters,
        calls.run_concordance,
        coverage.capture_target_coverage,
        placement.place_read_pairs,
        realignment.merge_intervals,
        recalibration.count_covariates,
    ],
)
def test_plan_avoids_keyless_joins_single_partitions_and_python_row_udfs(
    spark, small_dir, plan_of, query
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|BatchEvalPython",
        plan_of(query(spark, small_dir)),
    )


def test_base_depth_prunes_seq_and_qual_columns(spark, small_dir, plan_of):
    scans = re.findall("ReadSchema: .*", plan_of(coverage.base_depth(spark, small_dir)))
    assert scans and not any("seq" in scan or "qual" in scan for scan in scans)


def test_latest_call_deduplication_applies_partial_limit_before_shuffle(
    spark, small_dir, plan_of
):
    assert re.search(
        r"row_number\(\), 1, Partial", plan_of(calls.strand_bias(spark, small_dir))
    )


def test_region_filter_is_pushed_down_and_returns_overlaps(spark, awkward_dir, plan_of):
    actual_df = filter_by_region(
        read_table(spark, awkward_dir, "alignments"), "chr1", 990, 1000
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(contig,chr1\).*LessThanOrEqual\(pos,1000\)",
        plan_of(actual_df),
    )
    rows = [
        row
        for row in load_tables(awkward_dir).alignments
        if terms.is_placed(row) and row.contig == "chr1"
    ]
    expected = [
        (row.aln_id,) for row in rows if row.pos <= 1000 and terms.end_pos(row) >= 990
    ]
    assert sorted(collect_tuples(actual_df.select("aln_id"))) == sorted(expected) != []


def test_query_regions_pushes_down_bounds_and_uses_only_required_bin_width(
    spark, tmp_path, plan_of, configure
):
    configure({"maxMetadataStringLength": "1000"})
    rows = [
        make_alignment(n, 50 * n + 1, "50M", "A" * 50, contig=f"chr{n % 2 + 1}")
        for n in range(40)
    ]
    requests = [("requests", "chr2:90-160"), ("requests", "chr2:700")]
    data_dir = write_tables(tmp_path, alignments=rows, interval_lists=requests)
    actual_df = alignments.query_regions(spark, data_dir)
    plan = plan_of(actual_df)
    assert re.search(
        r"PushedFilters: .*EqualTo\(contig,chr2\).*LessThanOrEqual\(pos,700\)", plan
    )
    assert "explode([512])" in plan and sorted(
        collect_tuples(actual_df.select("aln_id"))
    ) == [(1,), (3,), (13,)]


def steps_from_index_to_join(df, capsys):
    """Return the plan lines from the bucketed index scan up to its nearest ancestor join."""
    df.explain()
    lines = capsys.readouterr().out.splitlines()
    (scan_line_no,) = [n for n, line in enumerate(lines) if "Bucketed: true" in line]
    nodes = [lines[scan_line_no]]
    for line in reversed(lines[:scan_line_no]):
        if (
            "Join" not in nodes[-1]
            and re.search(r"\w", line).start() < re.search(r"\w", nodes[-1]).start()
        ):
            nodes.append(line)
    return "\n".join(nodes)


def test_large_join_side_is_computed_once(spark, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 5)
    rows_evaluated = spark.sparkContext.accumulator(0)
    counting_udf = arrow_udf(lambda ids: rows_evaluated.add(len(ids)) or ids, "bigint")
    right_df = workspace.broadcast_if_small(
        spark.range(50).select(counting_udf("id").alias("id"))
    )
    assert spark.range(90).join(right_df, "id").count() == rows_evaluated.value == 50


def test_join_side_is_broadcast_only_within_row_limit(spark, plan_of, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 5)
    small_df, large_df = (
        spark.range(9).join(workspace.broadcast_if_small(spark.range(size)), "id")
        for size in (5, 7)
    )
    assert "BroadcastHashJoin" in plan_of(small_df) and small_df.count() == 5
    assert "SortMergeJoin" in plan_of(large_df) and large_df.count() == 7


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (alignments.read_mismatches, "window_no"),
        (alignments.query_regions, "_bin"),
    ],
)
def test_skewed_join_key_is_split_across_tasks(
    spark, tmp_path, capsys, configure, query, key
):
    genome = random_bases(30_000)
    data_dir = write_tables(
        tmp_path,
        genome_tiles=tiles(chr1=genome),
        alignments=[
            make_alignment(n, 101, "16M", genome[100:116]) for n in range(20_000)
        ],
        interval_lists=[
            ("requests", f"chr1:{start}-{start + 200}")
            for start in range(1, 30_000, 500)
        ],
    )
    configure(
        {
            "files.maxPartitionBytes": "100k",
            "adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    configure({"adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k"})
    actual_df = query(spark, data_dir)
    assert len(actual_df.collect()) == 20_000
    actual_df.explain()
    assert re.search(rf"Join\(skew=true\) \[[^]]*{key}", capsys.readouterr().out)
