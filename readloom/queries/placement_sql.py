"""DuckDB reference SQL for the genome and read mapping queries."""

from readloom.queries.terms_sql import (
    BUCKET,
    CONTIG_ORDER,
    GENOME,
    CANONICAL_BASES,
    RECORDS,
)

GENOME_DICTIONARY = f"""
WITH {GENOME}
SELECT contig, (row_number() OVER (ORDER BY {CONTIG_ORDER}))::INT AS contig_no, {BUCKET} AS chr_bucket,
    max(pos) AS contig_length, max(pos) - count(*) AS n_missing, count(*) FILTER (ref_base NOT IN {CANONICAL_BASES}) AS n_unknown,
    count(*) FILTER (stored BETWEEN 'a' AND 'z') AS n_masked,
    avg((ref_base IN ('G', 'C'))::INT) FILTER (ref_base IN {CANONICAL_BASES}) AS gc_share
FROM genome GROUP BY contig"""

_INDEX = f"""{GENOME}, words AS (
    SELECT contig, pos::INT AS pos,
        string_agg(ref_base, '') OVER (PARTITION BY contig ORDER BY pos RANGE BETWEEN CURRENT ROW AND 15 FOLLOWING)
            AS kmer
    FROM genome
), rare_words AS (
    SELECT *, (count(*) OVER (PARTITION BY kmer))::INT AS n_occurrences
    FROM words WHERE regexp_full_match(kmer, '[ACGT]{{16}}') QUALIFY n_occurrences <= 64
)"""

BUILD_KMER_INDEX = f"WITH {_INDEX} FROM rare_words"

_RANKED = f"""{_INDEX}, {RECORDS}, strands AS (
    SELECT file_name, read_no, unnest([false, true]) AS is_reverse,
        unnest([upper(seq), reverse(translate(upper(seq), 'ACGT', 'TGCA'))]) AS strand
    FROM records WHERE is_valid
), voted AS (
    SELECT file_name, read_no, is_reverse, strand, contig, (pos - n)::INT AS start, count(*)::INT AS votes
    FROM (SELECT *, unnest(range(0, length(strand), 8)) AS n FROM strands)
    JOIN rare_words ON kmer = substr(strand, n + 1, 16) WHERE pos > n GROUP BY ALL
), compared AS (
    SELECT file_name, read_no, contig, start AS pos, is_reverse, votes,
        (count(*) FILTER (strand[pos - start + 1] IS DISTINCT FROM nullif(ref_base, 'N')))::INT AS mismatches
    FROM (SELECT *, start + unnest(range(length(strand))) AS pos FROM voted) LEFT JOIN genome USING (contig, pos)
    GROUP BY file_name, read_no, contig, start, is_reverse, votes
), ranked AS (
    SELECT file_name, read_no, lane, mate, read_name, length(seq) AS n_bases, contig, pos, is_reverse, votes,
        mismatches, row_number() OVER best_first AS rank,
        if(pos IS NULL, 0, greatest(0, least(60, 10 * (lead(mismatches) OVER best_first - mismatches)))) AS mapq
    FROM records LEFT JOIN compared USING (file_name, read_no) WHERE is_valid
    WINDOW best_first AS (
        PARTITION BY file_name, read_no ORDER BY votes DESC, mismatches, {CONTIG_ORDER}, pos, is_reverse)
)"""

PLACE_READS = f"""
WITH {_RANKED}
SELECT file_name, read_no, contig, pos, is_reverse, votes, mismatches, mapq FROM ranked WHERE rank = 1"""

STREAM_PLACE_READS = f"""
WITH {_RANKED}
SELECT lane, coalesce(contig, '*') AS contig, count(*) AS n_reads, count(*) FILTER (mapq >= 10) AS n_mapq10,
    sum(n_bases)::BIGINT AS n_bases, coalesce(sum(mismatches), 0)::BIGINT AS n_mismatches
FROM ranked WHERE rank = 1 GROUP BY ALL"""

_SELECTED_PLACEMENTS = f"""{_RANKED}, options AS (
    FROM ranked WHERE rank <= 4
    QUALIFY rank() OVER (PARTITION BY lane, read_name, mate ORDER BY file_name, read_no) = 1
), winners AS (
    SELECT [a, b] AS mates, (greatest(a.pos + a.n_bases, b.pos + b.n_bases) - least(a.pos, b.pos))::INT AS insert_size
    FROM options a JOIN options b USING (lane, read_name, contig)
    WHERE a.mate = 1 AND b.mate = 2 AND a.is_reverse <> b.is_reverse AND insert_size <= 1000
    QUALIFY row_number() OVER (PARTITION BY lane, read_name ORDER BY a.mismatches + b.mismatches, a.rank, b.rank) = 1
), chosen AS (
    SELECT r.* REPLACE (if(r.rank = 1, r.mapq, 0) AS mapq), insert_size
    FROM ranked r LEFT JOIN (SELECT unnest(mates, recursive := true), insert_size FROM winners) w
        USING (file_name, read_no)
    WHERE r.rank = coalesce(w.rank, 1)
)"""

PLACE_READ_PAIRS = f"""
WITH {_SELECTED_PLACEMENTS}
SELECT file_name, read_no, contig, pos, is_reverse, mismatches, insert_size IS NOT NULL AS is_proper, insert_size, mapq
FROM chosen"""

MAP_CHUNKS_MIN_MAPQ = f"""
WITH {_SELECTED_PLACEMENTS}
SELECT printf('%s_%04d', lane, read_no // 10000) AS sample_chunk, count(*) AS n_reads, count(pos) AS n_placed,
    count(*) FILTER (mapq >= 10) AS n_kept, sum(if(mapq >= 10, mismatches, 0))::BIGINT AS kept_mismatches
FROM chosen GROUP BY ALL"""
