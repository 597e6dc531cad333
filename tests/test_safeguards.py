"""Cases in which a wrong result would pass unnoticed: bounds, odd rules, settings and broken lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.keys import content_hash
from ledgerlens.operators import graph, joins, ordered
from ledgerlens.operators.filters import filter_by_spec
from pyspark.sql import types as T


def test_components_of_a_long_chain(spark):
    chain = spark.range(119).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = graph.connected_components(spark.range(121).toDF("v"), chain)
    assert {r["label"]: r["count"] for r in found.groupBy("label").count().collect()} == {0: 120, 120: 1}


def test_every_unmapped_code_is_named(spark):
    lines = spark.range(60).select(F.format_string("c%03d", "id").alias("company_code"))
    none = spark.createDataFrame([], "company_code string, assigned_id string")
    with pytest.raises(joins.AssignmentError) as error:
        joins.route_rows(lines, "company_code", none)
    assert all(f"'c{i:03d}'" in str(error.value) for i in range(60))


def test_slices_follow_the_size(spark, monkeypatch):
    monkeypatch.setattr(ordered, "estimated_bytes", lambda df: 10_000 * ordered.SLICE_BYTES)
    assert ordered.slice_count(spark.range(1)) == 10_000


def test_slices_of_a_compressed_table_fit_in_a_task(spark, monkeypatch):
    # A ledger line takes about 20 bytes in Parquet and 250 in a sort.
    lines = 100_000_000
    monkeypatch.setattr(ordered, "estimated_bytes", lambda df: 20 * lines)
    assert 250 * lines / ordered.slice_count(spark.range(1)) < 300e6


def test_a_missing_value_is_not_the_text_none(spark):
    rows = spark.createDataFrame([("None",), (None,), ("x",)], "c string")
    assert [r["c"] for r in filter_by_spec(rows, {"c": None}).collect()] == [None]


def test_row_hashes_do_not_depend_on_settings(spark):
    row = spark.createDataFrame([(None, "x")], "a string, b string").select(content_hash("a", "b").alias("h"))
    before = row.first()["h"]
    spark.conf.set("spark.sql.jsonGenerator.ignoreNullFields", "false")
    try:
        assert row.select("*").first()["h"] == before
    finally:
        spark.conf.unset("spark.sql.jsonGenerator.ignoreNullFields")
