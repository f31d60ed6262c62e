"""DuckDB reference SQL for the import and export queries."""

from readloom.queries.terms_sql import (
    ALIGNMENTS,
    CALLS,
    GENOME,
    INTERVALS,
    KNOWN,
    RECORDS,
    SITE,
    WHITESPACE,
)

_LINES = r"""lines AS (
    SELECT file_name, line_no, regexp_replace(line_text, '\r$', '') AS text, string_split(text, chr(9)) AS f
    FROM inbox_lines
)"""

IMPORT_FASTQ_TEXT = f"""
WITH {_LINES}, fastq_records AS (
    SELECT file_name, line_no // 4 AS read_no, count(*) = 4 AS is_whole,
        max(text) FILTER (line_no % 4 = 0) AS header_line, max(text) FILTER (line_no % 4 = 1) AS seq,
        max(text) FILTER (line_no % 4 = 2) AS plus_line, max(text) FILTER (line_no % 4 = 3) AS qual
    FROM lines WHERE file_name LIKE '%.fastq' GROUP BY ALL
), {RECORDS}
SELECT file_name, read_no, if(is_valid, 'ok', if(is_whole, 'invalid', 'truncated')) AS status,
    if(is_valid, read_name, NULL) AS read_name, if(is_valid, header_line, NULL) AS header_line,
    if(is_valid, upper(seq), NULL) AS seq, if(is_valid, qual, NULL) AS qual
FROM records"""

IMPORT_FASTA_TILES = rf"""
WITH owned AS (
    SELECT *, max(if(text LIKE '>%', line_no, NULL)) OVER (PARTITION BY file_name ORDER BY line_no) AS header_no
    FROM (SELECT *, trim(line_text, {WHITESPACE}) AS text FROM inbox_lines WHERE file_name LIKE '%.fa')
), contigs AS (
    SELECT file_name, header_no, regexp_extract(first(text ORDER BY line_no), '^>([^ \t\r\n]*)', 1) AS contig,
        upper(regexp_replace(string_agg(text, '' ORDER BY line_no) FILTER (line_no > header_no AND text NOT LIKE ';%'),
            '[^ACGTacgt]', 'N', 'g')) AS bases
    FROM owned GROUP BY ALL
), firsts AS (
    FROM contigs WHERE contig <> '' QUALIFY row_number() OVER (PARTITION BY contig ORDER BY file_name, header_no) = 1
)
SELECT contig, tile_no, substr(bases, tile_no * 60 + 1, 60) AS seq
FROM (SELECT *, unnest(range((length(bases) + 59) // 60)) AS tile_no FROM firsts)"""

IMPORT_KNOWN_VCF = f"""
WITH {_LINES}, entries AS (
    SELECT *, unnest(string_split(f[5], ',')) AS entry, generate_subscripts(string_split(f[5], ','), 1) AS alt_no
    FROM lines WHERE file_name LIKE '%.vcf' AND text NOT LIKE '#%' AND len(f) >= 8 AND f[1] <> ''
)
SELECT file_name, line_no, alt_no::INT AS alt_no, f[1] AS contig, try_cast(f[2] AS INT) AS pos,
    nullif(f[3], '.') AS variant_name, upper(f[4]) AS ref_allele, upper(entry) AS alt_allele,
    CASE sign(length(entry) - length(f[4])) WHEN 1 THEN 'insertion' WHEN -1 THEN 'deletion'
        ELSE if(length(entry) = 1, 'snp', 'other') END AS kind
FROM entries
WHERE regexp_full_match(concat_ws(',', f[2], f[4], entry), '[0-9]{{1,9}},[ACGTNacgtn]+,[ACGTNacgtn]+') AND pos > 0"""

IMPORT_SAM_TEXT = f"""
WITH {_LINES}
SELECT file_name, line_no, f[1] AS read_name, f[2]::INT AS flag, nullif(f[3], '*') AS contig, f[4]::INT AS pos,
    f[5]::INT AS mapq, nullif(f[6], '*') AS cigar, nullif(if(f[7] = '=', f[3], f[7]), '*') AS mate_contig,
    f[8]::INT AS mate_pos, f[9]::INT AS tlen, nullif(f[10], '*') AS seq, nullif(f[11], '*') AS qual,
    [tag[6:] FOR tag IN f[12:] IF tag LIKE 'RG:Z:%'][1] AS rg
FROM lines
WHERE file_name LIKE '%.sam' AND text NOT LIKE '@%' AND len(f) >= 11
    AND regexp_full_match(concat_ws(',', f[2], f[4], f[5], f[8], f[9]), '([0-9]{{1,9}},){{4}}-?[0-9]{{1,9}}')"""

IMPORT_INTERVAL_LISTS = f"""
WITH {GENOME}, {INTERVALS}, judged AS (
    SELECT *, coalesce(start_pos <= contig_length, false) AS is_usable
    FROM (SELECT list_name, text, count(*) AS n_rows FROM interval_lines GROUP BY ALL)
    LEFT JOIN (SELECT DISTINCT * FROM intervals) USING (list_name, text) LEFT JOIN lengths USING (contig)
    WHERE text <> '' AND text NOT LIKE '#%'
)
SELECT list_name, text AS line_text, n_rows,
    CASE WHEN contig IS NULL THEN 'malformed' WHEN contig_length IS NULL THEN 'unknown_contig'
        WHEN NOT is_usable THEN 'outside' WHEN written_end > contig_length THEN 'clipped' ELSE 'ok' END AS status,
    if(is_usable, contig, NULL) AS contig, if(is_usable, start_pos, NULL) AS start_pos,
    if(is_usable, least(end_pos, contig_length), NULL)::INT AS end_pos
FROM judged"""

UPSERT_KNOWN_VARIANTS = f"""
WITH {KNOWN}, earlier AS (
    SELECT {SITE}, min(variant_name) AS old_name, count(*) AS n FROM listed WHERE catalog_name = 'sites' GROUP BY ALL
), delivered AS (
    SELECT {SITE}, list(variant_name ORDER BY file_name, line_no, alt_no)[-1] AS new_name
    FROM ({IMPORT_KNOWN_VCF}) GROUP BY ALL
)
SELECT {SITE}, coalesce(new_name, old_name) AS variant_name,
    CASE WHEN n IS NULL THEN 'inserted' WHEN variant_name IS DISTINCT FROM old_name THEN 'updated'
        ELSE 'unchanged' END AS change_kind
FROM earlier FULL JOIN delivered USING ({SITE})"""

EXPORT_SAM_TEXT = r"""
SELECT aln_id, run_name, array_to_string([coalesce(nullif(field, ''), '*') FOR field IN [
        read_name, flag::TEXT, contig, pos::TEXT, mapq::TEXT, cigar,
        if(nullif(mate_contig, '') = contig, '=', mate_contig), mate_pos::TEXT, tlen::TEXT, seq, qual]], chr(9))
    || coalesce(chr(9) || 'RG:Z:' || rg, '') AS sam_line
FROM alignments WHERE NOT regexp_matches(concat(read_name, contig, cigar, mate_contig, seq, qual, rg), '[\t\r\n]')"""

EXPORT_COHORT_VCF = f"""
WITH {CALLS}, fields AS (
    SELECT *, list_position(['0/0', '0/1', '1/1'], gt) - 1 AS copies
    FROM (SELECT DISTINCT {SITE} FROM current_calls WHERE gt IN ('0/1', '1/1'))
    JOIN (SELECT DISTINCT sample_name FROM raw_calls) ON true LEFT JOIN current_calls USING (sample_name, {SITE})
)
SELECT {SITE}, concat_ws(chr(9), contig, pos, '.', ref_allele, alt_allele, '.', '.',
    'AC=' || sum(copies) || ';AN=' || 2 * count(copies), 'GT:DP',
    string_agg(if(copies IS NULL, './.', gt) || ':' || coalesce(dp::TEXT, '.'), chr(9) ORDER BY sample_name)
) AS vcf_line
FROM fields GROUP BY {SITE}"""

ALIGNMENTS_TO_FASTQ = f"""
WITH {ALIGNMENTS}, firsts AS (
    FROM tagged WHERE flag & 2304 = 0 AND length(seq) = length(qual) AND seq <> ''
    QUALIFY aln_id = min(aln_id) OVER (PARTITION BY run_name, read_name, mate)
)
SELECT run_name, read_name, mate, '@' || read_name || ['', '/1', '/2'][mate + 1] AS header_line,
    if(flag & 16 = 0, upper(seq), reverse(translate(upper(seq), 'ACGT', 'TGCA'))) AS seq,
    if(flag & 16 = 0, qual, reverse(qual)) AS qual,
    mate > 0 AND sum(mate) OVER (PARTITION BY run_name, read_name) = 3 AS has_mate
FROM firsts"""
