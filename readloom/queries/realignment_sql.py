"""DuckDB reference SQL for the indel and realignment target queries."""

from readloom.queries.terms_sql import (
    ALIGNMENTS,
    GENOME,
    INTERVALS,
    KNOWN,
    CANONICAL_BASES,
    SITE,
)

_MERGED_INTERVALS = """openings AS (
    SELECT *, start_pos - 1 > max(end_pos) OVER (
        PARTITION BY owner, contig ORDER BY start_pos RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens
    FROM ranges
), stretches AS (
    SELECT *, max(if(opens, start_pos, NULL)) OVER (PARTITION BY owner, contig ORDER BY start_pos) AS stretch
    FROM openings
)"""

MERGE_INTERVALS = f"""
WITH {INTERVALS}, ranges AS (SELECT *, list_name AS owner FROM intervals), {_MERGED_INTERVALS}
SELECT list_name, contig, min(start_pos) AS start_pos, max(end_pos) AS end_pos, count(*) AS n_intervals
FROM stretches GROUP BY list_name, contig, stretch"""

_EVENTS = f"""{ALIGNMENTS}, {KNOWN}, events AS (
    SELECT run_name, contig, (ref_start - 1)::INT AS anchor_pos, if(op = 'I', n, -n) AS growth
    FROM placed JOIN steps USING (aln_id) WHERE op IN ('I', 'D') AND flag & 3840 = 0 AND mapq > 0
    UNION ALL
    SELECT NULL, contig, pos, length(alt_allele) - length(ref_allele) FROM indels
)"""

INDEL_EVIDENCE = f"""
WITH {_EVENTS}
SELECT contig, anchor_pos, if(growth > 0, 'insertion', 'deletion') AS kind, abs(growth)::INT AS indel_length,
    count(run_name) AS n_observed, count(DISTINCT run_name) AS n_runs, count(*) - count(run_name) AS n_known
FROM events GROUP BY ALL"""

REALIGN_TARGETS = f"""
WITH {_EVENTS}, ranges AS (
    SELECT *, anchor_pos AS start_pos, (anchor_pos - least(growth, 0))::INT AS end_pos
    FROM events JOIN (SELECT DISTINCT run_name AS owner FROM alignments) ON coalesce(run_name = owner, true)
), {_MERGED_INTERVALS}
SELECT owner AS run_name, contig, min(start_pos) AS start_pos, max(end_pos) AS end_pos,
    count(run_name) AS n_observed, count(*) - count(run_name) AS n_known
FROM stretches GROUP BY owner, contig, stretch"""

LEFT_ALIGN_KNOWN_INDELS = f"""
WITH RECURSIVE {GENOME}, {KNOWN}, shifts AS (
    SELECT *, pos AS new_pos, ref_allele AS new_ref, alt_allele AS new_alt FROM indels i
    WHERE ref_allele = (SELECT string_agg(ref_base, '' ORDER BY g.pos) FROM genome g
        WHERE g.contig = i.contig AND g.pos BETWEEN i.pos AND i.pos + length(ref_allele) - 1)
    UNION ALL
    SELECT s.contig, s.pos, ref_allele, alt_allele, new_pos - 1, (ref_base || new_ref)[:-2], (ref_base || new_alt)[:-2]
    FROM shifts s JOIN genome g ON g.contig = s.contig AND g.pos = new_pos - 1
    WHERE ref_base IN {CANONICAL_BASES} AND new_ref[-1] = new_alt[-1]
), leftmost AS (
    SELECT *, count(*) OVER (PARTITION BY contig, new_pos, new_ref, new_alt) AS n_spellings
    FROM (FROM shifts QUALIFY new_pos = min(new_pos) OVER (PARTITION BY {SITE}))
)
SELECT {SITE}, new_pos IS NOT NULL AS matches_reference, new_pos, new_ref, new_alt, n_spellings
FROM indels LEFT JOIN leftmost USING ({SITE})"""
