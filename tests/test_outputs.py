"""Tests for job outputs: ordering within and across files, reruns, restarts and store updates."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when
from readloom.plans import exporting
from readloom.plans.stores import ChunkStore
from readloom.sinks import versions
from readloom.sources.tables import read_table, read_tables
from tests.brute_force import alignments, calls, formats, terms
from tests.helpers import (
    assert_same_rows,
    load_tables,
    part_files,
    collect_records,
    collect_tuples,
    snapshot_mtimes,
    text_lines,
)


def read_column_values(directory, column):
    return [
        value
        for part in part_files(directory)
        for value in pq.ParquetFile(part).read()[column].to_pylist()
    ]


def inject_failure(df, column):
    return df.withColumn(
        column,
        when(col(column).isNotNull(), raise_error("made-up failure")).otherwise(""),
    )


def test_sam_export_writes_header_first_and_null_contigs_last(
    spark, small_dir, tmp_path, like_a_cluster
):
    exporting.export_sam(
        *read_tables(spark, small_dir, "alignments", "read_groups", "genome_tiles"),
        str(tmp_path),
    )
    tables = load_tables(small_dir)
    lengths = sorted(
        terms.contig_lengths(tables).items(),
        key=lambda item: terms.contig_order(item[0]),
    )
    rows = [row for row in tables.alignments if row.run_name == "alder"]
    rows.sort(
        key=lambda row: (
            row.contig is None,
            terms.contig_order(row.contig or ""),
            row.pos,
            row.aln_id,
        )
    )
    lines = text_lines(tmp_path / "sam/run_name=alder")
    assert lines[: len(lengths) + 1] == [
        "@HD\tVN:1.6\tSO:coordinate",
        *(f"@SQ\tSN:{c}\tLN:{n}" for c, n in lengths),
    ]
    rg_headers = [line.split("\t")[:3] for line in lines[len(lengths) + 1 : -len(rows)]]
    assert rg_headers == sorted(
        ["@RG", f"ID:{group.rg}", f"SM:{group.sample_name}"]
        for group in tables.read_groups
    )
    assert lines[-len(rows) :] == [
        line for *_, line in formats.export_sam_text(tables.but(alignments=rows))
    ]


def test_cohort_vcf_lists_samples_and_is_sorted(
    spark, awkward_dir, tmp_path, like_a_cluster
):
    exporting.export_cohort_vcf(
        read_table(spark, awkward_dir, "raw_calls"), str(tmp_path)
    )
    sites = calls.export_cohort_vcf(load_tables(awkward_dir))
    expected = sorted(sites, key=lambda row: (terms.contig_order(row[0]), row))
    header, *lines = [
        line for line in text_lines(tmp_path / "vcf") if not line.startswith("##")
    ]
    assert header.endswith("FORMAT\tBo\tann\tÅsa") and lines == [
        row[-1] for row in expected
    ]


def test_exported_mate_files_have_matching_read_order(
    spark, small_dir, tmp_path, like_a_cluster
):
    exported = collect_records(
        exporting.export_fastq(
            read_table(spark, small_dir, "alignments"), str(tmp_path)
        )
    )
    mate1, mate2, unpaired = (
        text_lines(path)[::4]
        for path in sorted(tmp_path.glob("fastq/run_name=alder/*/"))
    )
    assert (
        [header.removesuffix("/1") for header in mate1]
        == [header.removesuffix("/2") for header in mate2]
        != []
    )
    assert sorted(mate1 + mate2 + unpaired) == sorted(
        read.header_line for read in exported if read.run_name == "alder"
    )


def test_chunk_store_ignores_stale_and_duplicate_attempts(spark, awkward_dir, tmp_path):
    df = read_table(spark, awkward_dir, "alignments")
    store = ChunkStore(spark, str(tmp_path))
    for batch_df in (
        df.filter("day(written_at) = 5"),
        df.filter("day(written_at) = 4"),
        df,
    ):
        store.apply(batch_df)
    actual_df = store.read().select(
        "aln_id", "run_name", "sample_chunk", "written_at", "attempt_no"
    )
    assert_same_rows(
        collect_tuples(actual_df),
        alignments.replace_retried_chunks(load_tables(awkward_dir)),
    )


def test_retry_preserves_existing_files_and_failed_commit_preserves_rows(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def fail_attempt_log_commit(
        session, path, original_mark_finished=versions.mark_finished
    ):
        if "/attempts/" in path:
            raise RuntimeError("made-up failure")
        original_mark_finished(session, path)

    def read_stored_rows():
        return collect_tuples(
            store.read().select(
                "aln_id", "run_name", "sample_chunk", "written_at", "attempt_no"
            )
        )

    df = read_table(spark, awkward_dir, "alignments")
    store = ChunkStore(spark, str(tmp_path))
    store.apply(df.filter("day(written_at) = 4"))
    initial_rows = read_stored_rows()
    initial_mtimes = snapshot_mtimes(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made-up"):
        patch.setattr(versions, "mark_finished", fail_attempt_log_commit)
        store.apply(df)
    assert_same_rows(read_stored_rows(), initial_rows)
    store.apply(df)
    assert_same_rows(
        read_stored_rows(), alignments.replace_retried_chunks(load_tables(awkward_dir))
    )
    assert initial_rows and initial_mtimes.items() < snapshot_mtimes(tmp_path).items()
