"""DuckDB SQL equivalents of the read depth and fragment length queries."""

from readloom.queries.terms_sql import ALIGNMENTS, GENOME, INTERVALS, PAIRS

_DEPTH = f"""{ALIGNMENTS}, depths AS (
    SELECT sample_name, contig, pos::INT AS pos, count(*) AS dp FROM bases WHERE flag & 1792 = 0 GROUP BY ALL
), samples AS (SELECT DISTINCT sample_name FROM tagged)"""

BASE_DEPTH = f"WITH {_DEPTH} FROM depths"

CONTIG_COVERAGE = f"""
WITH {_DEPTH}, {GENOME}, extents AS (
    SELECT sample_name, contig, count(*) AS n_reads, min(pos) AS first_pos, max(end_pos)::INT AS last_pos
    FROM placed WHERE flag & 1792 = 0 GROUP BY ALL
)
SELECT extents.*, count(*) AS covered_positions, count(*) FILTER (dp >= 10) AS positions_10x, max(dp) AS max_depth,
    contig_length, sum(dp) / max(contig_length) AS mean_depth
FROM extents JOIN depths USING (sample_name, contig) LEFT JOIN lengths USING (contig) GROUP BY ALL"""

CAPTURE_TARGET_COVERAGE = f"""
WITH {_DEPTH}, {INTERVALS}, targets AS (
    SELECT DISTINCT sample_name, contig, start_pos, end_pos FROM samples, intervals WHERE list_name = 'capture'
)
SELECT t.*, coalesce(sum(dp), 0) / max(end_pos - start_pos + 1) AS mean_depth,
    if(count(dp) = max(end_pos - start_pos + 1), min(dp), 0) AS min_depth, coalesce(max(dp), 0) AS max_depth,
    count(*) FILTER (dp >= 10) AS positions_10x
FROM targets t LEFT JOIN depths d
    ON d.sample_name = t.sample_name AND d.contig = t.contig AND pos BETWEEN start_pos AND end_pos
GROUP BY ALL"""

CALLABLE_REGIONS = f"""
WITH {_DEPTH}, {GENOME}, classes AS (
    SELECT *, CASE WHEN dp IS NULL THEN 'none' WHEN dp = 1 THEN 'low' WHEN dp <= 10000000 THEN 'callable'
            ELSE 'excessive' END AS depth_class,
        pos - row_number() OVER (PARTITION BY sample_name, contig, depth_class ORDER BY pos) AS stretch
    FROM (SELECT *, unnest(generate_series(1, contig_length))::INT AS pos FROM samples, lengths)
    LEFT JOIN depths USING (sample_name, contig, pos)
)
SELECT sample_name, contig, min(pos) AS start_pos, max(pos) AS end_pos, depth_class,
    coalesce(sum(dp), 0)::BIGINT AS sum_depth
FROM classes GROUP BY sample_name, contig, depth_class, stretch"""

STREAM_REGION_COVERAGE = f"""
WITH {ALIGNMENTS}
SELECT sample_name, contig, ((pos - 1) // 1000)::INT AS region_no, count(DISTINCT aln_id) AS n_reads,
    count(*) AS aligned_bases, count(*) / 1000 AS mean_depth
FROM bases WHERE flag & 1792 = 0 GROUP BY ALL"""

INSERT_SIZE_PROFILE = f"""
WITH {ALIGNMENTS}, {PAIRS}, sizes AS (
    SELECT library_name, (max(end_pos) - min(pos) + 1)::INT AS size FROM paired GROUP BY library_name, read_name
    HAVING min(contig) = max(contig) AND sum(flag & 16) = 16 AND min(mapq) >= 10
)
SELECT library_name, count(*) AS n_pairs, quantile_disc(size, 0.25) AS p25, quantile_disc(size, 0.5) AS p50,
    quantile_disc(size, 0.75) AS p75, count(*) FILTER (size > 1000) AS n_over_1000,
    avg(size) FILTER (size <= 1000) AS mean_size, stddev_pop(size) FILTER (size <= 1000) AS stddev_size
FROM sizes GROUP BY ALL"""
