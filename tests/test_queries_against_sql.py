"""Compare each query that has a SQL equivalent against its reference SQL, on tables with edge-case rows."""

import pytest

from snaphist.queries import (
    deliveries,
    deliveries_sql,
    history,
    history_sql,
    loads,
    loads_sql,
    operations,
    operations_sql,
    snapshots,
    snapshots_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows

SQL_MODULE_BY_QUERY_MODULE = {
    snapshots: snapshots_sql,
    history: history_sql,
    operations: operations_sql,
    deliveries: deliveries_sql,
    loads: loads_sql,
    streams: streams_sql,
}

CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for query_module, sql_module in SQL_MODULE_BY_QUERY_MODULE.items()
    for name, query in vars(query_module).items()
    if callable(query) and isinstance(getattr(sql_module, name.upper(), None), str)
]


@pytest.mark.parametrize(("query", "statement"), CASES)
def test_query_matches_reference_sql(result_of, duck, query, statement):
    actual = result_of(query)
    expected = duck.sql(statement).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual, expected)
