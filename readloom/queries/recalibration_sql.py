"""DuckDB reference SQL for the recalibration queries."""

from readloom.queries.terms_sql import (
    ALIGNMENTS,
    EMPIRICAL_QUALITY_AGGREGATES,
    GENOME,
    KNOWN,
    CANONICAL_BASES,
)

_VALID_COUNTS = """usable AS (
    SELECT DISTINCT * FROM recal_counts WHERE COLUMNS(*) IS NOT NULL AND n_obs >= 1 AND n_mismatch BETWEEN 0 AND n_obs
)"""

_CONTEXT = """(if(flag & 16 = 0, place, length(seq) + 1 - place) * if(flag & 128 = 0, 1, -1))::INT AS cycle_no,
    coalesce(nullif(regexp_extract(if(flag & 16 = 0, upper(('N' || seq)[place:place + 1]),
        reverse(translate(upper(seq[place:place + 1]), 'ACGT', 'TGCA'))), '[ACGT]{2}'), ''), 'NN') AS dinuc"""

_LEVELS = f"""{_VALID_COUNTS}, levels AS (
    SELECT CASE grouping(quality, cycle_no, dinuc) WHEN 7 THEN 'rg' WHEN 3 THEN 'quality' WHEN 1 THEN 'cycle'
        ELSE 'dinuc' END AS level_name, rg, quality, cycle_no, dinuc, {EMPIRICAL_QUALITY_AGGREGATES}
    FROM usable GROUP BY GROUPING SETS ((rg), (rg, quality), (rg, quality, cycle_no), (rg, quality, dinuc))
)"""

_CORRECTED = """corrected AS (
    SELECT o.*, coalesce(q.q_empirical, r.q_empirical) AS basis, if(basis IS NULL OR o.quality < 5, o.quality,
        greatest(1, least(40, coalesce(c.q_empirical, basis) + coalesce(d.q_empirical, basis) - basis))) AS new_quality
    FROM observed o
    LEFT JOIN (FROM levels WHERE level_name = 'rg') r ON r.rg = o.rg
    LEFT JOIN (FROM levels WHERE level_name = 'quality') q ON q.rg = o.rg AND q.quality = o.quality
    LEFT JOIN levels c ON c.rg = o.rg AND c.quality = o.quality AND c.cycle_no = o.cycle_no
    LEFT JOIN levels d ON d.rg = o.rg AND d.quality = o.quality AND d.dinuc = o.dinuc
)"""

_OBSERVED_BASES = f"""{ALIGNMENTS}, {GENOME}, {KNOWN}, observed AS (
    SELECT rg, quality, {_CONTEXT}, 1 AS n_obs, (read_base <> ref_base)::INT AS n_mismatch
    FROM bases JOIN genome USING (contig, pos) ANTI JOIN known_sites USING (contig, pos)
    WHERE is_sound AND flag & 1280 = 0 AND mapq > 0 AND rg IS NOT NULL
        AND read_base IN {CANONICAL_BASES} AND ref_base IN {CANONICAL_BASES} AND quality > 0
)"""

COUNT_COVARIATES = f"WITH {_OBSERVED_BASES} SELECT rg, quality, cycle_no, dinuc, {EMPIRICAL_QUALITY_AGGREGATES} FROM observed GROUP BY ALL"

MERGE_RECAL_TABLES = f"""
WITH {_VALID_COUNTS}
SELECT *, row_number() OVER (PARTITION BY run_name ORDER BY quality, cycle_no, dinuc, rg) AS line_no
FROM (SELECT run_name, rg, quality, cycle_no, dinuc, {EMPIRICAL_QUALITY_AGGREGATES} FROM usable GROUP BY ALL)"""

STREAM_RECAL_MERGE = f"""
WITH {_VALID_COUNTS}
SELECT * EXCLUDE (q_empirical), q_empirical
FROM (SELECT rg, quality, cycle_no, dinuc, {EMPIRICAL_QUALITY_AGGREGATES}, count(*) AS n_rows FROM usable GROUP BY ALL)"""

RECAL_LEVELS = f"WITH {_LEVELS} FROM levels"

APPLY_RECALIBRATION = f"""
WITH {_LEVELS}, observed AS (
    SELECT aln_id, place, rg, unicode(qual[place]) - 33 AS quality, {_CONTEXT}
    FROM (SELECT *, unnest(generate_series(1, length(seq))) AS place FROM alignments WHERE length(seq) = length(qual))
), {_CORRECTED}
SELECT aln_id, coalesce(string_agg(chr(new_quality + 33), '' ORDER BY place), qual) AS new_qual,
    (count(*) FILTER (new_quality <> quality))::INT AS n_changed
FROM alignments LEFT JOIN corrected USING (aln_id) GROUP BY aln_id, qual"""

RECALIBRATION_REPORT = f"""
WITH {_LEVELS}, {_OBSERVED_BASES}, {_CORRECTED}, phases AS (
    SELECT rg, unnest(['before', 'after']) AS phase_name, unnest([quality, new_quality]) AS stated, n_mismatch
    FROM corrected
)
SELECT rg, phase_name, stated AS quality, count(*) AS n_obs, sum(n_mismatch)::BIGINT AS n_mismatch,
    10 * log10((count(*) + 1) / (sum(n_mismatch) + 1)) AS q_observed
FROM phases GROUP BY ALL"""
