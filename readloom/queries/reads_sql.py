"""DuckDB reference SQL for the sample sheet and raw read queries."""

from readloom.queries.terms_sql import RECORDS, WHITESPACE

VALIDATE_SAMPLE_SHEET = f"""
WITH entries AS (
    SELECT run_name, lane, forward_file, reverse_file, count(*) AS n_rows
    FROM (SELECT nullif(trim(COLUMNS(*), {WHITESPACE}), '') FROM sample_sheet) GROUP BY ALL
), counted AS (
    SELECT *, (SELECT count(*) FROM fastq_records WHERE file_name = forward_file) AS forward_records,
        (SELECT count(*) FROM fastq_records WHERE file_name = reverse_file) AS reverse_records
    FROM entries
)
SELECT *, CASE WHEN run_name || lane || forward_file || reverse_file IS NULL THEN 'incomplete'
    WHEN forward_file = reverse_file OR 1 < (
        SELECT count(*) FROM entries o WHERE o.lane = e.lane
            OR list_has_any([o.forward_file, o.reverse_file], [e.forward_file, e.reverse_file])) THEN 'conflict'
    WHEN forward_records * reverse_records = 0 THEN 'missing_file' ELSE 'ok' END AS status
FROM counted e"""

SPLIT_RUN_FASTQ = f"""
WITH {RECORDS}, chunks AS (
    SELECT run_name, printf('%s_%04d', e.lane, read_no // 10000) AS sample_chunk,
        count(*) FILTER (file_name = forward_file) AS r1_records,
        count(*) FILTER (file_name = reverse_file) AS r2_records, count(*) FILTER (NOT is_valid) AS invalid_records
    FROM ({VALIDATE_SAMPLE_SHEET}) e JOIN records ON file_name IN (forward_file, reverse_file)
    WHERE status = 'ok' GROUP BY ALL
)
SELECT run_name, sample_chunk, if(r1_records > 0, sample_chunk || '_R1.fastq', NULL) AS r1_file,
    if(r2_records > 0, sample_chunk || '_R2.fastq', NULL) AS r2_file, r1_records, r2_records, invalid_records
FROM chunks"""

SPLIT_LANE_FASTQ = """
SELECT file_name, read_no, printf('%s_R%d.fastq.%04d', lane, mate, n // 1000) AS chunk_file,
    (n % 1000)::INT AS place_no, replace(coalesce(COLUMNS('header_line|seq|plus_line|qual'), ''), chr(10), ' ')
FROM (SELECT *, row_number() OVER (PARTITION BY lane, mate ORDER BY file_name, read_no) - 1 AS n FROM fastq_records)"""

_MATES = f"""{RECORDS}, mates AS (
    SELECT lane, read_name, count(*) FILTER (mate = 1) AS n_r1, count(*) FILTER (mate = 2) AS n_r2,
        first(read_no ORDER BY file_name, read_no) FILTER (mate = 1) AS r1_read_no,
        first(read_no ORDER BY file_name, read_no) FILTER (mate = 2) AS r2_read_no,
        first(upper(seq) ORDER BY file_name, read_no) FILTER (mate = 1) AS r1_seq,
        first(upper(seq) ORDER BY file_name, read_no) FILTER (mate = 2) AS r2_seq,
        min(file_name) FILTER (mate = 1) AS r1_file
    FROM records WHERE is_valid AND mate IN (1, 2) GROUP BY ALL
)"""

PAIR_MATES = f"""
WITH {_MATES}
SELECT * EXCLUDE (r1_file), CASE WHEN n_r2 = 0 THEN 'only_r1' WHEN n_r1 = 0 THEN 'only_r2'
    WHEN r1_read_no = r2_read_no THEN 'paired' ELSE 'out_of_step' END AS status
FROM mates"""

STREAM_PAIR_MATES = f"WITH {_MATES} SELECT * EXCLUDE (n_r1, n_r2, r1_file) FROM mates WHERE n_r1 > 0 AND n_r2 > 0"

RECHUNK_COMPLETE_PAIRS = f"""
WITH {_MATES}
SELECT lane, read_name, row_number() OVER (PARTITION BY lane ORDER BY r1_file, r1_read_no) - 1 AS pair_no,
    printf('%s_%04d', lane, pair_no // 10000) AS sample_chunk, r1_read_no, r2_read_no
FROM mates WHERE n_r1 > 0 AND n_r2 > 0"""

FASTQ_CYCLE_QUALITY = f"""
WITH {RECORDS}, cycles AS (
    SELECT lane, mate, n::INT AS cycle_no, upper(seq[n]) AS base, ascii(qual[n]) - 33 AS quality
    FROM (SELECT *, unnest(generate_series(1, length(seq))) AS n FROM records WHERE is_valid)
)
SELECT lane, mate, cycle_no, count(*) AS n_bases, avg(quality) AS mean_quality,
    list(quality ORDER BY quality)[(count(*) + 1) // 2] AS median_quality, count(*) FILTER (quality >= 30) AS n_q30,
    count(*) FILTER (base IN ('G', 'C')) AS n_gc, count(*) FILTER (base = 'N') AS n_unknown
FROM cycles GROUP BY ALL"""
