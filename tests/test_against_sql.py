"""Check that each query with a reference SQL statement matches its schema and rows."""

import pytest

from placeweave.plans import (
    cooccurrence,
    cooccurrence_sql,
    crawl,
    crawl_sql,
    maintenance,
    maintenance_sql,
    maps,
    maps_sql,
    network,
    network_sql,
    searches,
    searches_sql,
)
from tests.helpers import assert_rows, rows

TABLE_SETS = ("sf0.01", "awkward")
SQL_CASES = {
    name.lower(): (getattr(query_module, name.lower()), statement)
    for query_module, sql_module in [
        (crawl, crawl_sql),
        (cooccurrence, cooccurrence_sql),
        (maintenance, maintenance_sql),
        (maps, maps_sql),
        (searches, searches_sql),
        (network, network_sql),
    ]
    for name, statement in vars(sql_module).items()
    if name.isupper() and statement.startswith("\nWITH")
}


def assert_matches_sql(spark, tables, name):
    query, statement = SQL_CASES[name]
    result_df = query(spark, tables.path)
    expected = tables.sql(statement)
    assert (
        result_df.dtypes == spark.createDataFrame(expected.schema.empty_table()).dtypes
    )
    assert_rows(result_df, rows(expected))


@pytest.mark.parametrize("name", SQL_CASES)
def test_query_matches_sql(spark, tables, name):
    assert_matches_sql(spark, tables, name)


@pytest.mark.parametrize(
    "name",
    [
        "full_gazetteer_edges",
        "frequent_city_triples",
        "export_undirected_adjacency",
        "locate_unplaced_vertices",
        "triangle_clustering",
        "bfs_trace",
    ],
)
def test_query_matches_sql_without_broadcast_joins(spark, awkward, as_if_huge, name):
    assert_matches_sql(spark, awkward, name)


@pytest.mark.parametrize(
    "name",
    [
        "weekly_edge_exports",
        "strength_histogram",
        "export_changes",
        "crawl_to_map",
        "bfs_trace",
    ],
)
def test_query_matches_sql_on_empty_tables(spark, empty, name):
    assert_matches_sql(spark, empty, name)
