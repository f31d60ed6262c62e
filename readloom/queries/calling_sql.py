"""DuckDB SQL equivalents of the pileup and genotype queries."""

from readloom.queries.alignments_sql import FLAG_BAD_CIGARS
from readloom.queries.duplicates_sql import MARK_DUPLICATES
from readloom.queries.terms_sql import ALIGNMENTS, BUCKET, GENOME, CANONICAL_BASES

_PILEUP_BASES = f"""{GENOME}, pile AS (
    FROM taken JOIN genome USING (contig, pos)
    WHERE is_sound AND flag & 1792 = 0 AND mapq >= 1 AND quality >= 13 AND read_base IN {CANONICAL_BASES} AND ref_base IN {CANONICAL_BASES}
)"""

_SITE = "pool, sample_name, contig, pos"

_GENOTYPES = f"""{_PILEUP_BASES}, alternatives AS (
    SELECT {_SITE}, read_base AS alt_allele FROM pile WHERE read_base <> ref_base GROUP BY {_SITE}, read_base
    QUALIFY row_number() OVER (PARTITION BY {_SITE} ORDER BY count(*) DESC, read_base) = 1
), weighed AS (
    SELECT *, pow(10, -quality / 10) AS e, [round(1e6 * log10(p)) FOR p IN [e / 3, (1 - e) / 2 + e / 6, 1 - e]] AS logs,
        (read_base = ref_base)::INT AS is_ref, (read_base = alt_allele)::INT AS is_alt
    FROM pile JOIN alternatives USING ({_SITE})
), sums AS (
    SELECT {_SITE}, ref_base AS ref_allele, alt_allele, count(*) AS dp, sum(is_ref)::BIGINT AS ad_ref,
        sum(is_alt)::BIGINT AS ad_alt, sum(logs[1 + 2 * is_ref]) AS rr, sum(logs[1 + is_ref + is_alt]) AS ra,
        sum(logs[1 + 2 * is_alt]) AS aa
    FROM weighed GROUP BY ALL
), posteriors AS (
    SELECT *, greatest(rr, ra, aa) AS top,
        [rr / 1e6 + log10(0.9985), ra / 1e6 + log10(0.001), aa / 1e6 + log10(0.0005)] AS joint, list_max(joint) AS best
    FROM sums
), genotypes AS (
    SELECT pool, sample_name, contig, pos::INT AS pos, ref_allele, alt_allele, dp, ad_ref, ad_alt,
        round((top - rr) / 1e5)::BIGINT AS pl_rr, round((top - ra) / 1e5)::BIGINT AS pl_ra,
        round((top - aa) / 1e5)::BIGINT AS pl_aa, ['0/0', '0/1', '1/1'][list_position(joint, best)] AS gt,
        round(10 * (best - joint[1] + log10(list_sum([pow(10, value - best) FOR value IN joint]))), 2) AS qual
    FROM posteriors
), variants AS (
    SELECT * EXCLUDE (pl_rr, pl_ra, pl_aa), if(qual < 30, 'LowQual', 'PASS') AS filter_status
    FROM genotypes WHERE gt <> '0/0'
)"""

PILEUP = f"""
WITH {ALIGNMENTS}, taken AS (FROM bases), {_PILEUP_BASES}
SELECT sample_name, contig, pos::INT AS pos, read_base, ref_base, count(*) FILTER (flag & 16 = 0) AS n_forward,
    count(*) FILTER (flag & 16 > 0) AS n_reverse, sum(quality)::BIGINT AS sum_quality,
    sum(mapq * mapq)::BIGINT AS sum_mapq2
FROM pile GROUP BY ALL"""

CALL_GENOTYPES = f"""
WITH {ALIGNMENTS}, taken AS (SELECT *, 0 AS pool FROM bases), {_GENOTYPES} SELECT * EXCLUDE (pool) FROM genotypes"""

CALL_DEDUPLICATED_VARIANTS = f"""
WITH {ALIGNMENTS}, taken AS (
    SELECT bases.* EXCLUDE (flag), marked.flag, 0 AS pool FROM bases JOIN ({MARK_DUPLICATES}) marked USING (aln_id)
), {_GENOTYPES}
SELECT * EXCLUDE (pool) FROM variants"""

DETECT_VARIANTS_RUN = rf"""
WITH {ALIGNMENTS}, taken AS (
    SELECT *, run_name AS pool FROM bases
    WHERE aln_id IN (SELECT aln_id FROM ({FLAG_BAD_CIGARS}) WHERE reason IS NULL) AND chr_bucket || ';' || run_name IN (
        SELECT regexp_extract(line_text, '[^ \t\r\n]+') FROM stage_keys WHERE stage_name = 'recalibrate')
), {_GENOTYPES}
SELECT pool AS run_name, {BUCKET} AS chr_bucket, * EXCLUDE (pool) FROM variants"""
