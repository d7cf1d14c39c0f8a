"""The JDBC reader's planning; reading needs a live database, which tests do not start."""

import pytest

from metaloom.sources.jdbc import _query, table_predicates


def test_predicates_deal_every_table_into_one_bucket():
    assert table_predicates(2) == ["MOD(CRC32(table_name), 2) = 0", "MOD(CRC32(table_name), 2) = 1"]
    assert len(table_predicates(64)) == 64
    with pytest.raises(ValueError):
        table_predicates(0)


def test_queries_project_and_can_drop_system_schemas():
    table, col, declared = _query("columns", exclude_system=True)
    assert col == "table_schema" and "information_schema.columns" in table
    assert "NOT IN ('information_schema', 'performance_schema', 'mysql', 'sys')" in table
    assert declared.fieldNames()[:4] == ["table_catalog", "table_schema", "table_name", "column_name"]
    with pytest.raises(ValueError):
        _query("users", False)
