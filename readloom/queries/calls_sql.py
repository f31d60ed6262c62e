"""DuckDB SQL equivalents of the queries on stored variant calls."""

from readloom.queries.terms_sql import (
    CALLS,
    CONTIG_ORDER,
    INTERVALS,
    KNOWN,
    CANONICAL_BASES,
    SITE,
)

_FILTERS = f"""{CALLS}, variants AS (
    SELECT *, length(ref_allele) <> length(alt_allele) AS is_gap,
        row_number() OVER (ORDER BY if(isnan(qual), NULL, qual) DESC NULLS LAST, call_id) AS standing
    FROM final_calls WHERE gt IN ('0/1', '1/1')
), tables AS (
    SELECT call_id, shift, -lgamma(ref_fwd + shift + 1) - lgamma(ref_rev - shift + 1) - lgamma(alt_fwd - shift + 1)
        - lgamma(alt_rev + shift + 1) AS weight
    FROM (SELECT *, unnest(generate_series(-least(ref_fwd, alt_rev), least(ref_rev, alt_fwd))) AS shift FROM variants
        WHERE ref_fwd >= 0 AND ref_rev >= 0 AND alt_fwd >= 0 AND alt_rev >= 0)
), tested AS (
    SELECT call_id, greatest(1e-300, sum(if(is_as_rare, share, 0)) / sum(share)) AS p_value
    FROM (SELECT call_id, exp(weight - max(weight) OVER own) AS share,
            weight <= max(if(shift = 0, weight, NULL)) OVER own + ln(1.0000001) AS is_as_rare
        FROM tables WINDOW own AS (PARTITION BY call_id))
    GROUP BY ALL
), neighbours AS (
    SELECT c.call_id,
        bool_or(NOT c.is_gap AND g.ref_allele <> '' AND c.pos - g.pos BETWEEN -3 AND length(g.ref_allele) + 2) AS near,
        bool_or(c.is_gap AND abs(c.pos - g.pos) <= 10 AND g.standing < c.standing) AS beaten
    FROM variants c JOIN variants g USING (run_name, sample_name, contig) WHERE g.is_gap GROUP BY ALL
), flagged AS (
    SELECT *, coalesce(nullif(concat_ws(';', if(rms_mapq >= 10, NULL, 'low_mapq'),
        if(dp BETWEEN 2 AND 10000000, NULL, 'bad_depth'), if(alt_fwd::BIGINT + alt_rev >= 2, NULL, 'few_alt_reads'),
        if(near, 'near_gap', NULL), if(beaten, 'gap_cluster', NULL), if(p_value < 0.0001, 'strand_bias', NULL)), ''),
        'PASS') AS filter_status
    FROM variants LEFT JOIN tested USING (call_id) LEFT JOIN neighbours USING (call_id)
)"""

STRAND_BIAS = f"WITH {_FILTERS} SELECT call_id, p_value FROM flagged"

FLAG_VARIANT_FILTERS = f"WITH {_FILTERS} SELECT call_id, filter_status FROM flagged"

CONCAT_FILTER_VARIANTS = f"""
WITH {_FILTERS}
SELECT call_id, run_name, sample_name, {SITE}, gt, qual, dp,
    dense_rank() OVER (PARTITION BY run_name ORDER BY {CONTIG_ORDER}, pos, ref_allele, alt_allele) AS line_no
FROM flagged WHERE filter_status = 'PASS'"""

CALLSET_SUMMARY = f"""
WITH {_FILTERS}, {KNOWN}, typed AS (
    SELECT *, ref_allele IN {CANONICAL_BASES} AND alt_allele IN {CANONICAL_BASES} AND ref_allele <> alt_allele AS is_snp,
        translate(ref_allele, 'AGCT', 'GATC') = alt_allele AS is_transition
    FROM flagged LEFT JOIN alleles USING ({SITE})
)
SELECT run_name, sample_name, filter_status = 'PASS' AS is_pass, count(*) AS n_calls,
    count(*) FILTER (is_snp) AS n_snps, count(*) FILTER (length(alt_allele) > length(ref_allele)) AS n_insertions,
    count(*) FILTER (length(alt_allele) < length(ref_allele)) AS n_deletions, count(*) FILTER (gt = '0/1') AS n_het,
    count(is_known) AS n_known,
    count(*) FILTER (is_snp AND is_transition) / nullif(count(*) FILTER (is_snp AND NOT is_transition), 0) AS ti_tv
FROM typed GROUP BY ALL"""

ANNOTATE_KNOWN_CALLS = f"""
WITH {CALLS}, {KNOWN}, {INTERVALS}
SELECT call_id, sample_name, c.contig, c.pos,
    if(is_known, 'known_allele', if(is_known_site, 'known_site', 'novel')) AS novelty, variant_name,
    EXISTS (FROM intervals t WHERE list_name = 'capture' AND t.contig = c.contig
        AND c.pos BETWEEN start_pos AND end_pos) AS is_on_target
FROM current_calls c LEFT JOIN alleles USING ({SITE}) LEFT JOIN known_sites USING (contig, pos)
WHERE gt IN ('0/1', '1/1')"""

RUN_CONCORDANCE = f"""
WITH {CALLS}, states AS (
    SELECT *, floor((pos - 1) / 1000) AS region, if(gt IN ('0/0', '0/1', '1/1'), gt, 'no_call') AS state
    FROM final_calls
), filled AS (
    SELECT run_name, sample_name, {SITE}, coalesce(state, 'absent') AS state
    FROM (SELECT DISTINCT run_name, sample_name, contig, region FROM states)
    JOIN (SELECT DISTINCT sample_name, {SITE}, region FROM states) USING (sample_name, contig, region)
    LEFT JOIN states USING (run_name, sample_name, {SITE})
)
SELECT sample_name, a.run_name AS run_a, b.run_name AS run_b, a.state AS state_a, b.state AS state_b,
    count(*) AS n_sites
FROM filled a JOIN filled b USING (sample_name, {SITE})
WHERE a.run_name < b.run_name AND (a.state <> 'absent' OR b.state <> 'absent') GROUP BY ALL"""

STREAM_CALL_UPSERT = f"""
WITH {CALLS} SELECT sample_name, {SITE}, call_id, run_name, gt, qual, dp, called_at FROM current_calls"""
