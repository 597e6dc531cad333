"""Column functions: dates, UTC parts of timestamps, risk, links and content ids."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.dates import coerce_date_columns, strict_ymd, utc_date, utc_hour
from ledgerlens.functions.keys import content_hash, task_id
from ledgerlens.functions.links import link_host, linked_result_id, result_link


def test_strict_ymd_accepts_padded_and_unpadded(spark):
    df = spark.createDataFrame([("2022-04-01",), ("2022-4-1",), ("2024-02-29",)], "d string")
    got = [r[0] for r in df.select(strict_ymd("d")).collect()]
    assert got == [dt.date(2022, 4, 1), dt.date(2022, 4, 1), dt.date(2024, 2, 29)]


@pytest.mark.parametrize("text", ["2022-02-30", "2022-04-01 10:00:00", "04/01/2022", "20220401", "", None,
                                  " 2022-04-01", "2022-04-01 ", "2022-04-01\n", "unknown", "22-04-01", "2022-004-01"])
def test_strict_ymd_rejects_everything_else(spark, text):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(strict_ymd("d")).collect()[0][0] is None


def test_coerce_date_columns_converts_only_underscore_date_names(spark):
    df = spark.createDataFrame([("2022-04-01", "2022-4-1", "2022-04-01", "note")],
                               "date string, due_date string, Ship_Date string, due_date_note string")
    row = coerce_date_columns(df).collect()[0]
    assert row["date"] == "2022-04-01"
    assert row["due_date"] == dt.date(2022, 4, 1)
    assert row["Ship_Date"] == "2022-04-01"
    assert row["due_date_note"] is None


def test_coerce_date_columns_fails_without_such_column(spark):
    with pytest.raises(KeyError):
        coerce_date_columns(spark.createDataFrame([("2022-04-01",)], "date string"))


def test_utc_parts_ignore_the_session_time_zone(spark):
    ts = dt.datetime(2024, 3, 2, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            row = df.select(utc_date("ts").alias("d"), utc_hour("ts").alias("h")).collect()[0]
            assert (row["d"], row["h"]) == (dt.date(2024, 3, 2), 23)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("url,host,rid", [
    ("https://review.example/app/analysis/r1/x?p=1#f", "review.example", "r1"),
    ("HTTPS://Review.Example/app/organization/o/analysis/r2/analyze", "review.example", "r2"),
    ("https://review.example/app/analysis-list", "review.example", None),
    ("https://review.example/app/analysis/", "review.example", None),
    ("https://review.example/analysis?x=analysis/r3", "review.example", None),
    ("ftp://review.example/analysis/r1", None, None),
    ("not a link", None, None),
    (None, None, None),
])
def test_result_links(spark, url, host, rid):
    df = spark.createDataFrame([(url,)], "u string")
    row = df.select(link_host("u").alias("h"), linked_result_id("u").alias("r")).collect()[0]
    assert (row["h"], row["r"]) == (host, rid)


def test_result_link_template(spark):
    df = spark.createDataFrame([("e1", "r1")], "e string, r string")
    link = df.select(result_link(F.lit("h.example"), F.lit("o1"), "e", "r")).collect()[0][0]
    assert link == "https://h.example/app/organization/o1/engagement/e1/analysis/r1/analyze/risk-overview"


def test_content_hash_tells_null_empty_and_separators_apart(spark):
    # Made-up values chosen to collide under naive concatenation.
    df = spark.createDataFrame([(None, "a"), ("", "a"), ("a,", ""), ("a", ",")], "x string, y string")
    ids = [r[0] for r in df.select(content_hash("x", "y")).collect()]
    assert len(set(ids)) == 4


def test_task_id_depends_only_on_the_key(spark):
    df = spark.createDataFrame([("a", "r", 1, 2), ("a", "r", 1, 2), ("a", "r", 1, 3), ("a", "r2", 1, 2)],
                               "analysis_id string, analysis_result_id string, transaction_id long, row_id long")
    ids = [r[0] for r in df.select(task_id()).collect()]
    assert ids[0] == ids[1] and len(set(ids)) == 3 and all(i.startswith("tsk-") for i in ids)
