"""Check that streaming results match a single pass despite out-of-order input, restarts and replayed batches."""

import random
import shutil

import pyarrow.parquet as pq
import pytest
from readloom.schemas import TABLES
from readloom.sinks.versions import UpsertTable
from readloom.sources.tables import read_table, stream_files, stream_table
from readloom.streaming.alignments import (
    ChromosomeIngest,
    HourlyProgress,
    RegionCoverage,
)
from readloom.streaming.reads import MatePairing
from readloom.streaming.results import CallUpsert, RecalibrationMerge
from tests.brute_force import alignments, calls, coverage, reads, recalibration, terms
from tests.helpers import assert_same_rows, make_df, load_tables, collect_tuples


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path):
    """Stream a table to a job in two batches, simulating a crash and restart just before the first batch commits."""

    def run(table_name, make_job):
        table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        shuffled_indices = random.Random(3).sample(range(len(table)), len(table))
        (tmp_path / "arrivals").mkdir()
        for batch_no in range(2):
            for commits_dir in tmp_path.glob("job/checkpoints/*/commits"):
                shutil.rmtree(commits_dir)
            pq.write_table(
                table.take(shuffled_indices[batch_no::2]),
                tmp_path / f"arrivals/{batch_no}.parquet",
            )
            stream_df = stream_files(spark, f"{tmp_path}/arrivals", TABLES[table_name])
            result_df = make_job(f"{tmp_path}/job").catch_up(stream_df)
        return result_df

    return run


@pytest.fixture
def tables(awkward_dir):
    return load_tables(awkward_dir)


def test_mate_pairing_state_survives_restart(spark, deliver, tables, tmp_path):
    actual_df = deliver("fastq_records", lambda job_dir: MatePairing(spark, job_dir))
    assert_same_rows(collect_tuples(actual_df), reads.stream_pair_mates(tables))
    quarantined_df = spark.read.parquet(f"{tmp_path}/job/quarantine").select(
        "file_name", "read_no"
    )
    invalid_keys = [
        record["file_name read_no"]
        for record in tables.fastq_records
        if not terms.is_valid(record)
    ]
    assert_same_rows(collect_tuples(quarantined_df), invalid_keys)


def test_ingest_deduplicates_redelivered_records(spark, deliver, tables):
    actual_df = deliver("alignments", lambda job_dir: ChromosomeIngest(spark, job_dir))
    keys_df = actual_df.select(*ChromosomeIngest.IDENTITY, "chr_bucket")
    assert_same_rows(
        collect_tuples(keys_df), alignments.stream_chromosome_ingest(tables)
    )


def test_late_rows_update_hourly_aggregates(spark, deliver, tables):
    actual_df = deliver("alignments", lambda job_dir: HourlyProgress(spark, job_dir))
    assert_same_rows(
        collect_tuples(actual_df), alignments.stream_hourly_progress(tables)
    )


def test_changed_hours_filter_is_pushed_down_to_chunk_scan(
    spark, awkward_dir, tmp_path, capsys
):
    job = HourlyProgress(spark, str(tmp_path))
    job.catch_up(stream_table(spark, awkward_dir, "alignments"))
    job.chunks_of_changed_hours(0).explain("formatted")
    scans = [
        node
        for node in capsys.readouterr().out.split("\n\n")
        if "ReadSchema" in node and "n_rows" in node
    ]
    assert scans
    assert all(
        "GreaterThanOrEqual(hour_start" in scan and "LessThanOrEqual(hour_start" in scan
        for scan in scans
    )
    schemas = [
        pq.read_metadata(path).schema for path in tmp_path.glob("chunks/*/*.parquet")
    ]
    assert {
        column.physical_type
        for schema in schemas
        for column in schema
        if column.name == "hour_start"
    } == {"INT64"}


def test_empty_batch_produces_no_hourly_aggregates(spark, awkward_dir, tmp_path):
    (tmp_path / "arrivals").mkdir()
    pq.write_table(
        pq.read_table(f"{awkward_dir}/alignments.parquet")[:0],
        tmp_path / "arrivals/0.parquet",
    )
    stream_df = stream_files(spark, f"{tmp_path}/arrivals", TABLES["alignments"])
    assert HourlyProgress(spark, f"{tmp_path}/job").catch_up(stream_df).isEmpty()


def test_coverage_accumulates_across_batches(spark, deliver, tables, awkward_dir):
    actual_df = deliver(
        "alignments",
        lambda job_dir: RegionCoverage(
            read_table(spark, awkward_dir, "read_groups"), job_dir
        ),
    )
    assert_same_rows(collect_tuples(actual_df), coverage.stream_region_coverage(tables))


def test_recalibration_merge_deduplicates_redelivered_counts(spark, deliver, tables):
    actual_df = deliver(
        "recal_counts", lambda job_dir: RecalibrationMerge(spark, job_dir)
    )
    assert_same_rows(
        collect_tuples(actual_df), recalibration.stream_recal_merge(tables)
    )


def test_upsert_keeps_latest_call(spark, deliver, tables):
    actual_df = deliver("raw_calls", lambda job_dir: CallUpsert(spark, job_dir))
    assert_same_rows(collect_tuples(actual_df), calls.stream_call_upsert(tables))


def test_stream_sets_state_partitions_without_changing_session_conf(
    spark, awkward_dir, tmp_path
):
    original_conf = spark.conf.getAll
    HourlyProgress(spark, str(tmp_path)).catch_up(
        stream_table(spark, awkward_dir, "alignments"), state_partitions=3
    )
    assert len(list(tmp_path.glob("checkpoints/hours/state/0/[0-9]*"))) == 3
    assert spark.conf.getAll == original_conf


def test_snapshots_and_uncommitted_batches_do_not_affect_read_results(spark, tmp_path):
    schema = "key int, value int"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], snapshot_every=2)
    for batch_id in range(4):
        table.upsert(
            make_df(spark, [(batch_id, batch_id), (9, batch_id)], schema), batch_id
        )
    make_df(spark, [(9, 99)], schema).write.parquet(f"{tmp_path}/version=4")
    assert_same_rows(
        collect_tuples(table.read()), [(0, 0), (1, 1), (2, 2), (3, 3), (9, 3)]
    )
    assert not any("version=1" in path for path in table.read().inputFiles())
