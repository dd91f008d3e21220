"""The JDBC upsert statement for each supported database (no database is contacted)."""

from __future__ import annotations

import pytest

from barforge.sources.jdbc import upsert_statement

COLS = ["symbol", "ts", "close", "ma_13"]


def test_merge_statement():
    sql = upsert_statement("features", "features_staging", COLS)
    assert sql.startswith("MERGE INTO features t USING features_staging s ON (t.\"symbol\" = s.\"symbol\" AND t.\"ts\" = s.\"ts\")")
    assert 'UPDATE SET "close" = s."close", "ma_13" = s."ma_13"' in sql
    assert 'INSERT ("symbol", "ts", "close", "ma_13") VALUES (s."symbol", s."ts", s."close", s."ma_13")' in sql


def test_mysql_statement_replaces_whole_row():
    sql = upsert_statement("features", "stage", COLS, dialect="mysql")
    assert sql.endswith("ON DUPLICATE KEY UPDATE `close` = VALUES(`close`), `ma_13` = VALUES(`ma_13`)")


@pytest.mark.parametrize("dialect", ["sqlite", "postgresql"])
def test_on_conflict_statement(dialect):
    sql = upsert_statement("features", "stage", COLS, dialect=dialect)
    assert 'ON CONFLICT ("symbol", "ts") DO UPDATE SET "close" = excluded."close", "ma_13" = excluded."ma_13"' in sql


def test_unknown_dialect():
    with pytest.raises(ValueError):
        upsert_statement("a", "b", COLS, dialect="oracle")
