"""Check that each query expressible in SQL returns the same rows as its DuckDB SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from airledger.queries.index import QUERIES
from airledger.queries.sql import load_definition, load_definitions
from tests.comparison import assert_same_rows, connect_to_export

# The JSON formatting of `attrs` is unspecified, so these SQL definitions omit that column.
SQL_QUERIES_WITHOUT_ATTRS = {
    "ingest_packets": "packet_headers",
    "replace_sensors": "sensor_rows",
}

SQL_QUERY_NAMES = {*load_definitions(), *SQL_QUERIES_WITHOUT_ATTRS}


@pytest.fixture(scope="module")
def results(request, spark, export):
    """Yield a future per selected query. On data this small, concurrent runs add no extra time."""
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if getattr(item, "function", None) is test_query_matches_its_definition
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, export.folder).toArrow(), QUERIES[name]
            )
            for name in selected_names
        }


@pytest.mark.parametrize("name", [name for name in QUERIES if name in SQL_QUERY_NAMES])
def test_query_matches_its_definition(name, results, export):
    actual = results[name].result()
    if name in SQL_QUERIES_WITHOUT_ATTRS:
        actual = actual.drop_columns("attrs")
        name = SQL_QUERIES_WITHOUT_ATTRS[name]
    assert actual.num_rows > 0
    with connect_to_export(export.folder) as connection:
        assert_same_rows(actual, connection.sql(load_definition(name)).to_arrow_table())


def test_every_definition_has_a_query():
    assert SQL_QUERY_NAMES <= QUERIES.keys()
