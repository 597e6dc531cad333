"""The journal-entry tests run together against each run alone, and the results against the ledger."""

from __future__ import annotations

import tempfile
from collections import defaultdict

from ledgerlens.plans import journal_tests
from tests.conftest import tables_dir


def test_each_transaction_fails_what_the_single_tests_list(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    expected = defaultdict(set)
    for name, job in journal_tests.TESTS.items():
        for row in job(spark, tables_dir("sf0.001")).collect():
            for txid in row["txids"] if "txids" in row else [row["txid"]]:
                expected[txid].add(name)
    found = journal_tests.run_journal_tests(spark, tables_dir("sf0.001"), root).collect()
    assert {r["txid"]: r["tests"] for r in found} == {txid: sorted(names) for txid, names in expected.items()}
    assert all(r["n_tests"] == len(r["tests"]) for r in found) and len(found) == len(expected)
    summary = {r["test"]: r["n_transactions"] for r in spark.read.parquet(f"{root}/summary").collect()}
    assert summary == {name: sum(name in names for names in expected.values()) for name in journal_tests.TESTS}
