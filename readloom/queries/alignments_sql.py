"""DuckDB SQL equivalents of the alignment storage and analysis queries."""

from readloom.queries.terms_sql import (
    ALIGNMENTS,
    CONTIG_ORDER,
    GENOME,
    INTERVALS,
    CANONICAL_BASES,
)

_MANIFEST = r"""manifest AS (
    SELECT run_name, regexp_extract_all(line_text, '[^ \t\r\n]+') AS f, f[1] AS sample_chunk
    FROM chunk_manifest WHERE len(f) > 0
)"""

AUDIT_CHUNK_OUTPUTS = f"""
WITH {_MANIFEST}
SELECT run_name, sample_chunk, count(f) AS n_lines,
    count(*) FILTER (f <> [sample_chunk, sample_chunk || '_R1.fastq', sample_chunk || '_R2.fastq']) AS n_bad_lines,
    count(aln_id) AS n_alignments, count(DISTINCT written_at) AS n_attempts,
    CASE WHEN n_lines = 0 THEN 'unlisted' WHEN n_bad_lines > 0 THEN 'bad_line' WHEN n_alignments = 0 THEN 'no_output'
        WHEN n_attempts > 1 THEN 'rewritten' ELSE 'ok' END AS status
FROM (FROM manifest UNION ALL BY NAME FROM alignments) GROUP BY run_name, sample_chunk"""

FAN_OUT_CHROMOSOME_KEYS = f"""
WITH {ALIGNMENTS}, {_MANIFEST}, tasks AS (
    SELECT DISTINCT run_name, sample_chunk, 'chr' || unnest(range(1, 24)) AS chr_bucket FROM manifest WHERE len(f) = 3
)
SELECT run_name, chr_bucket, chr_bucket || ';' || run_name AS stage_key, count(DISTINCT sample_chunk) AS n_chunks,
    count(aln_id) AS n_alignments, count(DISTINCT bucketed.sample_chunk) AS n_chunks_with_reads
FROM tasks LEFT JOIN bucketed USING (run_name, sample_chunk, chr_bucket) GROUP BY ALL"""

RESUME_STOPPED_RUNS = rf"""
WITH {ALIGNMENTS}, tasks AS (
    SELECT DISTINCT run_name, 'chr' || unnest(range(1, 24)) AS chr_bucket FROM chunk_manifest
), states AS (
    SELECT run_name, chr_bucket, ['compare', 'recalibrate', 'detect'] AS stages, list(stage_name) AS keys
    FROM tasks LEFT JOIN stage_keys ON regexp_extract(line_text, '[^ \t\r\n]+') = chr_bucket || ';' || run_name
    GROUP BY run_name, chr_bucket
), plans AS (
    SELECT *, [stage FOR stage IN stages IF NOT list_contains(keys, stage)] AS lacking FROM states
)
SELECT run_name, chr_bucket, lacking[1] AS next_stage,
    coalesce(4 - list_position(stages, lacking[1]), 0)::INT AS stages_to_run,
    (stages_to_run - len(lacking))::INT AS stale_keys,
    (SELECT count(*) FROM bucketed b WHERE b.run_name = p.run_name AND b.chr_bucket = p.chr_bucket) AS n_alignments
FROM plans p"""

PARTITION_BY_CHROMOSOME = f"""
WITH {ALIGNMENTS}
SELECT aln_id, run_name, sample_chunk, chr_bucket, contig, pos, mapq, rg, sample_name, library_name, platform
FROM bucketed WHERE mapq >= 10"""

MERGE_SORT_CHROMOSOMES = f"""
WITH {ALIGNMENTS}
SELECT aln_id, run_name, chr_bucket, contig, pos,
    row_number() OVER (PARTITION BY run_name, chr_bucket ORDER BY {CONTIG_ORDER}, pos, read_name, aln_id) AS sort_no
FROM bucketed"""

PARTITION_REGIONS = f"""
WITH {ALIGNMENTS}
SELECT run_name, contig, printf('%04d', n) AS region_no, (n * 1000 + 1)::INT AS start_pos,
    if(n < max(n) OVER (PARTITION BY run_name, contig), n * 1000 + 1000, NULL)::INT AS end_pos,
    count(*) AS n_reads, count(*) FILTER (pos > n * 1000) AS n_starting
FROM (SELECT *, unnest(generate_series((pos - 1) // 1000, (end_pos - 1) // 1000)) AS n FROM placed)
GROUP BY run_name, contig, n"""

REPLACE_RETRIED_CHUNKS = """
SELECT aln_id, run_name, sample_chunk, written_at, (count(DISTINCT written_at) OVER chunk)::INT AS attempt_no
FROM alignments WINDOW chunk AS (PARTITION BY run_name, sample_chunk) QUALIFY written_at = max(written_at) OVER chunk"""

QUERY_REGIONS = f"""
WITH {ALIGNMENTS}, {INTERVALS}
SELECT DISTINCT text AS request_text, aln_id, run_name,
    (least(p.end_pos, r.end_pos) - greatest(pos, start_pos) + 1)::INT AS overlap_bases,
    pos >= start_pos AND p.end_pos <= r.end_pos AS is_contained
FROM placed p JOIN intervals r USING (contig) WHERE list_name = 'requests' AND overlap_bases > 0"""

FLAG_BAD_CIGARS = """
SELECT aln_id, cigar, CASE
    WHEN NOT regexp_full_match(coalesce(cigar, ''), '([1-9][0-9]{0,5}[MIDNSHP=X])+') THEN 'malformed'
    WHEN regexp_matches(core, '[ID]{2}') THEN 'adjacent_indels'
    WHEN 'D' IN (core[1], core[-1]) THEN 'edge_deletion'
    WHEN regexp_matches(core, '[SH]') THEN 'inner_clip'
    WHEN length(seq) <> list_sum([0] || regexp_extract_all(cigar, '([0-9]+)[MIS=X]', 1)::BIGINT[])
        THEN 'length_mismatch' END AS reason
FROM (SELECT *, trim(regexp_replace(cigar, '[0-9]', '', 'g'), 'SH') AS core FROM alignments) WHERE flag & 4 = 0"""

ALIGNED_BLOCKS = f"""
WITH {ALIGNMENTS}
SELECT aln_id, (row_number() OVER (PARTITION BY aln_id ORDER BY step_no))::INT AS block_no, contig,
    ref_start::INT AS ref_start, (ref_start + n - 1)::INT AS ref_end, read_start::INT AS read_start,
    (pos - n_leading)::INT AS unclipped_start, (end_pos + n_trailing)::INT AS unclipped_end
FROM blocks"""

READ_MISMATCHES = f"""
WITH {ALIGNMENTS}, {GENOME}, compared AS (
    SELECT aln_id, quality, read_base <> ref_base AS differs
    FROM bases JOIN genome USING (contig, pos) WHERE read_base IN {CANONICAL_BASES} AND ref_base IN {CANONICAL_BASES}
)
SELECT aln_id, count(differs)::INT AS n_compared, (count(*) FILTER (differs))::INT AS n_mismatch,
    sum(if(differs, quality, 0))::BIGINT AS mismatch_quality, (n_mismatch + n_gap)::BIGINT AS edit_distance
FROM placed LEFT JOIN compared USING (aln_id) WHERE is_sound GROUP BY aln_id, n_gap"""

ALIGNMENT_SUMMARY = """
SELECT run_name, coalesce(rg, 'unknown') AS rg, count(*) AS n_rows, count(*) FILTER (flag & 256 > 0) AS n_secondary,
    count(*) FILTER (flag & 2048 > 0) AS n_supplementary, count(*) FILTER (is_primary) AS n_primary,
    count(*) FILTER (is_primary AND flag & 512 > 0) AS n_failed, count(*) FILTER (is_mapped) AS n_mapped,
    count(*) FILTER (is_mapped AND mapq >= 10) AS n_mapq10, count(*) FILTER (is_mapped AND flag & 3 = 3) AS n_proper,
    count(*) FILTER (is_mapped AND flag & 9 = 9) AS n_singletons,
    count(*) FILTER (is_mapped AND flag & 9 = 1 AND contig <> mate_contig) AS n_mate_elsewhere
FROM (SELECT *, flag & 2304 = 0 AS is_primary, flag & 2308 = 0 AS is_mapped FROM alignments) GROUP BY ALL"""

STREAM_CHROMOSOME_INGEST = f"""
WITH {ALIGNMENTS} SELECT DISTINCT run_name, sample_chunk, read_name, flag, contig, pos, chr_bucket FROM bucketed"""

STREAM_HOURLY_PROGRESS = """
SELECT run_name, to_timestamp(floor(epoch(written_at) / 3600) * 3600) AS hour_start, count(*) AS n_rows,
    count(*) FILTER (flag & 4 = 0) AS n_mapped, count(*) FILTER (flag & 4 = 0 AND mapq >= 10) AS n_mapq10,
    count(DISTINCT sample_chunk) AS n_chunks
FROM alignments GROUP BY ALL"""
