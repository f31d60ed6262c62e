"""DuckDB SQL equivalents of the duplicate marking and duplication metrics queries."""

from readloom.queries.terms_sql import ALIGNMENTS, PAIRS

_DUPLICATE_STATUS = f"""{ALIGNMENTS}, {PAIRS}, scores AS (
    SELECT aln_id,
        coalesce(list_sum([unicode(mark) - 33 FOR mark IN string_split(qual, '') IF unicode(mark) >= 48]), 0) AS score
    FROM alignments
), pairs AS (
    SELECT library_name, read_name, list(read_end ORDER BY read_end) AS ends, sum(score) AS total, list(aln_id) AS ids
    FROM paired JOIN scores USING (aln_id) GROUP BY ALL
), verdicts AS (
    SELECT unnest(ids) AS aln_id, true AS is_paired,
        row_number() OVER (PARTITION BY library_name, ends ORDER BY total DESC, read_name) > 1 AS is_copy
    FROM pairs
    UNION ALL
    SELECT aln_id, false,
        row_number() OVER (PARTITION BY library_name, read_end ORDER BY score DESC, read_name, aln_id) > 1
            OR EXISTS (FROM paired p WHERE p.library_name = c.library_name AND p.read_end = c.read_end)
    FROM candidates c JOIN scores USING (aln_id) WHERE aln_id NOT IN (SELECT aln_id FROM paired)
)"""

MARK_DUPLICATES = f"""
WITH {_DUPLICATE_STATUS}
SELECT aln_id, library_name, coalesce(is_copy, false) AS is_duplicate, (flag & ~1024) + if(is_copy, 1024, 0) AS flag
FROM tagged LEFT JOIN verdicts USING (aln_id)"""

DUPLICATE_METRICS = f"""
WITH {_DUPLICATE_STATUS}
SELECT library_name, count(*) FILTER (NOT is_paired) AS unpaired_examined,
    count(*) FILTER (is_paired) // 2 AS pairs_examined, count(*) FILTER (flag & 2308 = 4) AS unmapped,
    count(*) FILTER (is_copy AND NOT is_paired) AS unpaired_dups,
    count(*) FILTER (is_copy AND is_paired) // 2 AS pair_dups, avg(is_copy::INT) AS percent_duplication
FROM tagged LEFT JOIN verdicts USING (aln_id) GROUP BY ALL"""
