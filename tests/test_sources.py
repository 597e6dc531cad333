"""CSV and table sinks and sources, and ingestion of delivered files."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import tempfile
from decimal import Decimal

import pytest
from ledgerlens.sources.ingest import ingest_mapped_sources, ingest_sources, loaded_sources
from ledgerlens.sources.tables import overwrite_path

# Made-up memo texts with the awkward cases a CSV round trip must survive.
AWKWARD = ['comma, inside', 'quote "inside"', 'new\nline', '  padded  ', 'NA', '', None, 'Zürich – 東京', '"', '\r\n']


def test_overwrite_drops_old_rows_and_columns(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    overwrite_path(spark.createDataFrame([(1, "a")], "x int, y string"), path)
    overwrite_path(spark.createDataFrame([(2,)], "x int"), path)
    back = spark.read.parquet(path)
    assert back.columns == ["x"] and [r[0] for r in back.collect()] == [2]


@pytest.mark.parametrize("codes", [("00123", "123")])
def test_codes_stay_distinct_keys(spark, codes):
    df = spark.createDataFrame([(c,) for c in codes], "company_code string")
    assert df.distinct().count() == 2


def test_catalog_table_overwrite_scan_and_sql(spark):
    from ledgerlens.sources.tables import overwrite_table, scan_table, sql_extract

    location = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tbl"
    name = "ledgerlens_test_published"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    overwrite_table(spark.createDataFrame([(1, "a"), (2, "b")], "x int, y string"), name, path=location)
    overwrite_table(spark.createDataFrame([(3,)], "x int"), name, path=location)
    back = scan_table(spark, name)
    assert back.columns == ["x"] and [r[0] for r in back.collect()] == [3]
    assert sql_extract(spark, f"SELECT * FROM `{name}` WHERE x < 5").count() == 1
    spark.sql(f"DROP TABLE IF EXISTS {name}")


LINE = {"rowid": "1", "txid": "7", "line_no": "1", "company_code": "00123", "account": "1400", "effective_date": "2024-01-31",
        "entry_ts": "2024-02-01 10:00:00.000000", "amount": "12.50", "currency": "USD", "entered_by": "u", "source_system": "manual",
        "memo": '"a, ""b"""'}


def _deliver(spark, root, files: dict[str, dict[str, str]]):
    """Each file with one line, as the values under their header names."""
    for name, line in files.items():
        with open(f"{root}/{name}.csv", "w") as fh:
            fh.write(",".join(line) + "\n" + ",".join(line.values()) + "\n")
    return spark.createDataFrame([(n, 1, f"{n}.csv", f"{root}/{n}.csv") for n in files],
                                 "source_id string, period_id bigint, file_name string, path string")


def test_files_load_by_header_name_and_faulty_ones_are_rejected(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = {
        "declared": LINE,
        "reversed": dict(reversed(LINE.items())),
        "spelled": {f'"{k.replace("_", " ").title()}"': v for k, v in LINE.items()} | {"extra": "x"},
        "lacking": {k: v for k, v in LINE.items() if k not in ("txid", "memo")},
        "double": LINE | {"Amount": "1.00"},
        "bad": LINE | {"amount": "much"},
    }
    manifest = _deliver(spark, root, files)
    loaded, rejected = ingest_mapped_sources(spark, manifest, f"{root}/ledger", f"{root}/quarantine")
    rows = {r["source_id"]: tuple(r[c] for c in LINE) for r in loaded.collect()}
    assert set(rows) == {"declared", "reversed", "spelled"} and len(set(rows.values())) == 1
    assert rows["declared"][3] == "00123" and rows["declared"][-1] == 'a, "b"'
    problems = {r["source_id"]: r["problem"] for r in rejected.collect()}
    assert problems == {"lacking": "missing: txid, memo", "double": "ambiguous: amount (amount, Amount)"}
    assert [r["reason"] for r in spark.read.parquet(f"{root}/quarantine").collect()] == ["bad_amount"]
    # Corrected files load under the same source id, the others are not loaded again.
    again, rejected = ingest_mapped_sources(spark, _deliver(spark, root, files | {"lacking": LINE}), f"{root}/ledger", f"{root}/quarantine")
    assert [r["source_id"] for r in again.collect()] == ["lacking"]
    assert [r["source_id"] for r in rejected.collect()] == ["double"]


def test_each_load_is_read_for_its_sources_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for source in ("s1", "s2"):
        ingest_sources(spark, _deliver(spark, root, {source: LINE}), f"{root}/ledger", f"{root}/quarantine")
        assert source in [r[0] for r in loaded_sources(spark, f"{root}/ledger").collect()]
    listed = spark.read.parquet(f"{root}/ledger/_sources")
    assert sorted(r["source_id"] for r in listed.collect()) == ["s1", "s2"]
