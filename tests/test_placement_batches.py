"""Tests for micro-batch execution in the read placement stream."""

from readloom import workspace
from readloom.queries.streams import stream_place_reads
from readloom.sinks.versions import VersionedFolders
from tests.helpers import (
    random_bases,
    make_read_pairs,
    collect_tuples,
    tiles,
    write_tables,
)


def test_batch_uses_session_shuffle_partitions_and_removes_temp_tables(
    spark, tmp_path, monkeypatch, configure
):
    partitions_by_path = {}
    original_store = workspace._store

    def record_and_store(df, path):
        partitions_by_path[path] = df.sparkSession.conf.get(
            "spark.sql.shuffle.partitions"
        )
        return original_store(df, path)

    configure({"shuffle.partitions": "11"})
    monkeypatch.setattr(workspace, "_store", record_and_store)
    genome = random_bases(1000)
    data_dir = write_tables(
        tmp_path,
        fastq_records=make_read_pairs(genome, [50]),
        genome_tiles=tiles(chr1=genome),
    )
    assert collect_tuples(stream_place_reads(spark, data_dir)) == [
        ("L1", "chr1", 2, 2, 200, 0)
    ]
    assert set(partitions_by_path.values()) == {"11"}
    assert not any(workspace.exists(spark, path) for path in partitions_by_path)


def test_batch_joins_candidates_to_genome_with_shuffled_hash_join(
    spark, tmp_path, monkeypatch, capsys, like_a_cluster
):
    original_write = VersionedFolders.write

    def explain_and_write(sink, df, version):
        df.collect()
        df.explain()
        original_write(sink, df, version)

    monkeypatch.setattr(VersionedFolders, "write", explain_and_write)
    genome = random_bases(1000)
    data_dir = write_tables(
        tmp_path,
        fastq_records=make_read_pairs(genome, [50]),
        genome_tiles=tiles(chr1=genome),
    )
    assert collect_tuples(stream_place_reads(spark, data_dir)) == [
        ("L1", "chr1", 2, 2, 200, 0)
    ]
    assert "ShuffledHashJoin [window_no" in capsys.readouterr().out
