"""Column mapping onto a model, and bulk insert-if-absent."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from ledgerlens.operators.joins import insert_if_absent
from ledgerlens.operators.mapping import ColumnMappingError, map_columns

MODEL = T.StructType([
    T.StructField("txid", T.LongType()),
    T.StructField("effective_date", T.DateType()),
    T.StructField("company_code", T.StringType()),
])


def test_map_columns_by_loose_header_names(spark):
    df = spark.createDataFrame([("12", "2024-4-1", "00123", "x"), ("x1", "2024-02-30", "123", "y")],
                               "`TXID` string, `Effective Date` string, `company-code` string, extra string")
    rows = map_columns(df, MODEL).collect()
    assert [tuple(r) for r in rows] == [(12, dt.date(2024, 4, 1), "00123", "x"), (None, None, "123", "y")]
    assert map_columns(df, MODEL).columns == ["txid", "effective_date", "company_code", "extra"]


def test_map_columns_aliases_and_errors(spark):
    df = spark.createDataFrame([(1, "2024-01-01", "a", "b")], "journal long, d string, company_code string, CompanyCode string")
    with pytest.raises(ColumnMappingError) as err:
        map_columns(df, MODEL)
    assert "txid" in str(err.value) and "ambiguous" in str(err.value)
    with pytest.raises(ColumnMappingError):
        map_columns(df, MODEL, {"txid": "journal", "effective_date": "d", "company_code": "nope"})
    ok = map_columns(df.drop("CompanyCode"), MODEL, {"txid": "journal", "effective_date": "d"})
    assert tuple(ok.collect()[0]) == (1, dt.date(2024, 1, 1), "a")


def test_insert_if_absent_keeps_existing_rows_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "old"), (None, "null-key")], "k long, v string")
    rows = spark.createDataFrame([(1, "new"), (2, "b"), (2, "a"), (None, "other"), (3, None)], "k long, v string")
    add = insert_if_absent(target, rows, ["k"])
    assert sorted(map(tuple, add.collect()), key=repr) == sorted([(2, "a"), (3, None)], key=repr)
    merged = target.unionByName(add)
    assert insert_if_absent(merged, rows, ["k"]).count() == 0
