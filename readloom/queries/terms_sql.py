"""Shared CTEs and expressions for the DuckDB reference SQL, which defines expected results independently of Spark."""

WHITESPACE = "' ' || chr(9) || chr(13) || chr(10)"
CANONICAL_BASES = "('A', 'C', 'G', 'T')"
SITE = "contig, pos, ref_allele, alt_allele"

BUCKET = """CASE WHEN regexp_full_match(contig, 'chr([1-9]|1[0-9]|2[0-2])') THEN contig
    WHEN contig IN ('chrX', 'chrY', 'chrM') THEN 'chr23' END"""

CONTIG_ORDER = """CASE WHEN regexp_full_match(contig, 'chr([1-9]|1[0-9]|2[0-2])') THEN try_cast(contig[4:] AS INT)
    ELSE 22 + coalesce(list_position(['chrX', 'chrY', 'chrM'], contig), 4) END, contig"""

EMPIRICAL_QUALITY_AGGREGATES = """sum(n_obs)::BIGINT AS n_obs, sum(n_mismatch)::BIGINT AS n_mismatch,
    least(40, round(-10 * log10((sum(n_mismatch) + 1) / (sum(n_obs) + 1))))::INT AS q_empirical"""

GENOME = """genome AS (
    SELECT contig, tile_no * 60 + place AS pos, seq[place] AS stored, upper(seq[place]) AS ref_base
    FROM (SELECT *, unnest(generate_series(1, least(60, length(seq)))) AS place FROM genome_tiles)
    WHERE pos BETWEEN 1 AND 999999999
), lengths AS (SELECT contig, max(pos) AS contig_length FROM genome GROUP BY ALL)"""

RECORDS = r"""records AS (
    SELECT *, regexp_replace(regexp_extract(header_line, '^@([^ \t\r\n]*)', 1), '/[12]$', '') AS read_name,
        coalesce(read_name <> '' AND plus_line LIKE '+%' AND regexp_full_match(seq, '[ACGTNacgtn]+')
            AND regexp_full_match(qual, '[!-~]+') AND length(seq) = length(qual), false) AS is_valid
    FROM fastq_records
)"""

ALIGNMENTS = f"""tagged AS (
    SELECT a.*, coalesce(sample_name, 'unknown') AS sample_name, coalesce(library_name, 'unknown') AS library_name,
        platform, {BUCKET} AS chr_bucket, CASE flag & 192 WHEN 64 THEN 1 WHEN 128 THEN 2 ELSE 0 END AS mate
    FROM alignments a LEFT JOIN read_groups USING (rg)
), bucketed AS (
    FROM tagged WHERE flag & 4 = 0 AND chr_bucket IS NOT NULL
), tokens AS (
    SELECT aln_id, pos, unnest(parts) AS token, generate_subscripts(parts, 1) AS step_no
    FROM (SELECT *, regexp_extract_all(cigar, '[0-9]+.') AS parts FROM alignments)
    WHERE flag & 4 = 0 AND contig IS NOT NULL AND pos BETWEEN 1 AND 999999999
        AND regexp_full_match(cigar, '([1-9][0-9]{{0,5}}[MIDNSHP=X])+') AND regexp_matches(cigar, '[M=XDN]')
), steps AS (
    SELECT aln_id, step_no, op, n,
        pos + coalesce(sum(if(contains('M=XDN', op), n, 0)) OVER earlier, 0)::BIGINT AS ref_start,
        1 + coalesce(sum(if(contains('M=XIS', op), n, 0)) OVER earlier, 0)::BIGINT AS read_start,
        bool_and(contains('SH', op)) OVER (PARTITION BY aln_id ORDER BY step_no) AS is_leading_clip,
        bool_and(contains('SH', op)) OVER (PARTITION BY aln_id ORDER BY step_no DESC) AS is_trailing_clip
    FROM (SELECT *, token[-1] AS op, try_cast(token[:-2] AS BIGINT) AS n FROM tokens)
    WINDOW earlier AS (PARTITION BY aln_id ORDER BY step_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), placed AS (
    SELECT *, length(seq) = n_read AND length(qual) = n_read AND regexp_full_match(qual, '[!-~]*') AS is_sound
    FROM tagged JOIN (
        SELECT aln_id, max(ref_start + n - 1) FILTER (contains('M=XDN', op)) AS end_pos,
            sum(if(contains('M=XIS', op), n, 0)) AS n_read, sum(if(contains('ID', op), n, 0)) AS n_gap,
            sum(if(is_leading_clip, n, 0)) AS n_leading, sum(if(is_trailing_clip, n, 0)) AS n_trailing
        FROM steps GROUP BY ALL
    ) USING (aln_id)
), blocks AS (
    FROM placed JOIN steps USING (aln_id) WHERE contains('M=X', op)
), bases AS (
    SELECT * EXCLUDE (pos), ref_start + k AS pos, read_start + k AS place,
        upper(seq[read_start + k]) AS read_base, unicode(qual[read_start + k]) - 33 AS quality
    FROM (SELECT *, unnest(range(n)) AS k FROM blocks)
)"""

PAIRS = """candidates AS (
    SELECT *, (contig, flag & 16, if(flag & 16 = 0, pos - n_leading, end_pos + n_trailing))::VARCHAR AS read_end
    FROM placed WHERE flag & 2304 = 0
), paired AS (
    FROM (FROM candidates WHERE mate > 0 QUALIFY aln_id = min(aln_id) OVER (PARTITION BY library_name, read_name, mate))
    QUALIFY count(*) OVER (PARTITION BY library_name, read_name) = 2
)"""

INTERVALS = f"""interval_lines AS (
    SELECT list_name, trim(line_text, {WHITESPACE}) AS text,
        regexp_extract(text, '^([A-Za-z0-9_.]+)(?::([0-9]{{1,9}})(?:(-)([0-9]{{1,9}})?)?)?$',
            ['name', 'low', 'dash', 'high']) AS part
    FROM interval_lists
), intervals AS (
    SELECT list_name, text, part.name AS contig, coalesce(try_cast(part.low AS INT), 1) AS start_pos,
        try_cast(if(part.dash = '-', part.high, part.low) AS INT) AS written_end,
        coalesce(written_end, 999999999) AS end_pos
    FROM interval_lines WHERE contig <> '' AND start_pos BETWEEN 1 AND end_pos
)"""

KNOWN = f"""listed AS (
    SELECT catalog_name, variant_name, contig, pos, upper(ref_allele) AS ref_allele, upper(entry) AS alt_allele
    FROM (SELECT *, unnest(string_split(alt_alleles, ',')) AS entry FROM known_variants)
    WHERE pos BETWEEN 1 AND 999999999 AND regexp_full_match(ref_allele || ',' || entry, '[ACGTNacgtn]+,[ACGTNacgtn]+')
), alleles AS (
    SELECT {SITE}, min(variant_name) AS variant_name, true AS is_known FROM listed GROUP BY {SITE}
), indels AS (
    SELECT DISTINCT {SITE} FROM listed
    WHERE catalog_name = 'indels' AND ref_allele[1] = alt_allele[1]
        AND (length(ref_allele) = 1) <> (length(alt_allele) = 1)
), known_sites AS (
    SELECT DISTINCT *, true AS is_known_site
    FROM (SELECT contig, pos + unnest(range(length(ref_allele))) AS pos
        FROM known_variants WHERE catalog_name = 'sites')
    WHERE pos BETWEEN 1 AND 999999999
)"""

CALLS = f"""calls AS (
    SELECT * REPLACE (upper(ref_allele) AS ref_allele, upper(alt_allele) AS alt_allele) FROM raw_calls
), final_calls AS (
    FROM calls
    QUALIFY row_number() OVER (PARTITION BY run_name, sample_name, {SITE} ORDER BY called_at DESC, call_id DESC) = 1
), current_calls AS (
    FROM calls QUALIFY row_number() OVER (PARTITION BY sample_name, {SITE} ORDER BY called_at DESC, call_id DESC) = 1
)"""
