"""Check every query with an exact expected result against its brute-force and SQL versions on edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from readloom import queries
from readloom.schemas import TABLES
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    load_tables,
    import_submodules,
    collect_tuples,
)

QUERIES = queries.all_queries()
EXPECTED = {
    name: value
    for module in import_submodules(brute_force)
    for name, value in vars(module).items()
}
SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in import_submodules(queries)
    for name in QUERIES
    if hasattr(module, name.upper())
}
PROPERTY_TESTED_QUERIES = {
    "align_reads_gapped",
    "align_run_gapped",
    "approx_depth_quantiles",
    "approx_distinct_kmers",
    "approx_duplication_rate",
    "approx_frequent_kmers",
    "base_alignment_quality",
    "call_well_aligned_variants",
    "cap_pileup_depth",
    "fastq_to_snp_indel_vcf",
    "genotype_indels",
    "learn_base_error_model",
    "learn_call_scores_from_known",
    "learn_variant_filter",
    "realign_read_consensus",
}


@pytest.fixture(scope="module")
def result_of(spark, awkward_dir, request):
    """Yield a result lookup by query name. Selected queries run concurrently because each leaves most cores idle."""
    names = sorted(
        {
            item.callspec.params["name"]
            for item in request.session.items
            if item.module is request.module
        }
    )
    pool = ThreadPoolExecutor(4)
    futures = {
        name: pool.submit(
            lambda query: query(spark, awkward_dir).toArrow(), QUERIES[name]
        )
        for name in names
    }
    yield lambda name: futures[name].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def database(awkward_dir):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{awkward_dir}/{table}.parquet'"
            )
        yield connection


@pytest.mark.parametrize("name", sorted(set(QUERIES) - PROPERTY_TESTED_QUERIES))
def test_query_matches_brute_force(result_of, awkward_dir, name):
    expected = list(EXPECTED[name](load_tables(awkward_dir)))
    assert expected
    assert_same_rows(collect_tuples(result_of(name)), expected)


@pytest.mark.parametrize("name", sorted(SQL_STATEMENTS))
def test_query_matches_reference_sql(result_of, database, name):
    expected = database.sql(SQL_STATEMENTS[name])
    assert result_of(name).column_names == expected.columns
    assert_same_rows(collect_tuples(result_of(name)), expected.fetchall())
