"""Each job against the reference SQL that states what it returns (DuckDB, sf0.01)."""

from __future__ import annotations

import pytest

from ledgerlens.plans import controls, feed, journal_tests, ledger_reports as lr, publish, results, reviews, subledger, tasks
from tests.conftest import assert_same_rows, duck, tables_dir

CASES = [
    (lr.ledger_lines_below_txid, lr.LEDGER_LINES_BELOW_TXID_SQL),
    (lr.keyword_search_lines, lr.KEYWORD_SEARCH_LINES_SQL),
    (lr.weekend_entries, lr.WEEKEND_ENTRIES_SQL),
    (lr.off_hours_entries, lr.OFF_HOURS_ENTRIES_SQL),
    (lr.backdated_entries, lr.BACKDATED_ENTRIES_SQL),
    (lr.month_end_entries, lr.MONTH_END_ENTRIES_SQL),
    (lr.round_amount_entries, lr.ROUND_AMOUNT_ENTRIES_SQL),
    (lr.large_amount_vs_account_mean, lr.LARGE_AMOUNT_VS_ACCOUNT_MEAN_SQL),
    (lr.duplicate_line_candidates, lr.DUPLICATE_LINE_CANDIDATES_SQL),
    (lr.transaction_balance_check, lr.TRANSACTION_BALANCE_CHECK_SQL),
    (lr.currency_mix_by_company, lr.CURRENCY_MIX_BY_COMPANY_SQL),
    (lr.preparer_activity, lr.PREPARER_ACTIVITY_SQL),
    (lr.trial_balance, lr.TRIAL_BALANCE_SQL),
    (lr.benford_first_digit, lr.BENFORD_FIRST_DIGIT_SQL),
    (lr.txid_sequence_gaps, lr.TXID_SEQUENCE_GAPS_SQL),
    (lr.user_account_novelty, lr.USER_ACCOUNT_NOVELTY_SQL),
    (lr.account_pair_flows, lr.ACCOUNT_PAIR_FLOWS_SQL),
    (lr.rare_account_pairs, lr.RARE_ACCOUNT_PAIRS_SQL),
    (lr.transaction_account_components, lr.TRANSACTION_ACCOUNT_COMPONENTS_SQL),
    (lr.score_ledger_rules, lr.SCORE_LEDGER_RULES_SQL),
    (lr.map_accounts, lr.MAP_ACCOUNTS_SQL),
    (lr.unverified_accounts, lr.UNVERIFIED_ACCOUNTS_SQL),
    (lr.tag_fiscal_period, lr.TAG_FISCAL_PERIOD_SQL),
    (lr.entries_outside_periods, lr.ENTRIES_OUTSIDE_PERIODS_SQL),
    (lr.period_cutoff_entries, lr.PERIOD_CUTOFF_ENTRIES_SQL),
    (lr.source_inventory, lr.SOURCE_INVENTORY_SQL),
    (lr.validate_ledger_source, lr.VALIDATE_LEDGER_SOURCE_SQL),
    (lr.monetary_unit_sample, lr.MONETARY_UNIT_SAMPLE_SQL),
    (lr.dormant_account_postings, lr.DORMANT_ACCOUNT_POSTINGS_SQL),
    (lr.redelivered_files, lr.REDELIVERED_FILES_SQL),
    (results.lines_at_or_above_risk, results.LINES_AT_OR_ABOVE_RISK_SQL),
    (results.lines_in_date_window, results.LINES_IN_DATE_WINDOW_SQL),
    (results.filter_results_by_spec, results.FILTER_RESULTS_BY_SPEC_SQL),
    (results.risk_percent, results.RISK_PERCENT_SQL),
    (results.latest_result_lines, results.LATEST_RESULT_LINES_SQL),
    (results.rollup_transactions, results.ROLLUP_TRANSACTIONS_SQL),
    (results.risk_overview, results.RISK_OVERVIEW_SQL),
    (results.risk_by_month, results.RISK_BY_MONTH_SQL),
    (results.top_risk_transactions, results.TOP_RISK_TRANSACTIONS_SQL),
    (results.result_run_comparison, results.RESULT_RUN_COMPARISON_SQL),
    (results.parse_result_links, results.PARSE_RESULT_LINKS_SQL),
    (results.build_result_links, results.BUILD_RESULT_LINKS_SQL),
    (results.unmapped_routing_values, results.UNMAPPED_ROUTING_VALUES_SQL),
    (tasks.resolve_assignees, tasks.RESOLVE_ASSIGNEES_SQL),
    (tasks.email_match_check, tasks.EMAIL_MATCH_CHECK_SQL),
    (tasks.route_lines_to_reviewers, tasks.ROUTE_LINES_TO_REVIEWERS_SQL),
    (tasks.lines_without_tasks, tasks.LINES_WITHOUT_TASKS_SQL),
    (tasks.duplicate_tasks, tasks.DUPLICATE_TASKS_SQL),
    (tasks.reviewer_workload, tasks.REVIEWER_WORKLOAD_SQL),
    (tasks.task_backlog_aging, tasks.TASK_BACKLOG_AGING_SQL),
    (subledger.subledger_aging, subledger.SUBLEDGER_AGING_SQL),
    (subledger.subledger_party_summary, subledger.SUBLEDGER_PARTY_SUMMARY_SQL),
    (subledger.subledger_duplicate_invoices, subledger.SUBLEDGER_DUPLICATE_INVOICES_SQL),
    (subledger.subledger_ledger_reconciliation, subledger.SUBLEDGER_LEDGER_RECONCILIATION_SQL),
    (subledger.analyze_subledger, subledger.ANALYZE_SUBLEDGER_SQL),
    (publish.extract_ledger_gzip_csv, publish.EXTRACT_LEDGER_GZIP_CSV_SQL),
    (publish.write_results_csv, publish.WRITE_RESULTS_CSV_SQL),
    (publish.export_result_lines, publish.EXPORT_RESULT_LINES_SQL),
    (publish.publish_results_table, publish.PUBLISH_RESULTS_TABLE_SQL),
    (publish.publish_high_risk_transactions, publish.PUBLISH_HIGH_RISK_TRANSACTIONS_SQL),
    (publish.coerce_subledger_dates, publish.COERCE_SUBLEDGER_DATES_SQL),
    (publish.coerce_date_columns, publish.COERCE_DATE_COLUMNS_SQL),
    (feed.feed_quarantine, feed.FEED_QUARANTINE_SQL),
    (feed.upsert_ledger_lines, feed.UPSERT_LEDGER_LINES_SQL),
    (controls.account_month_outliers, controls.ACCOUNT_MONTH_OUTLIERS_SQL),
    (reviews.carry_forward_reviews, reviews.CARRY_FORWARD_REVIEWS_SQL),
    (reviews.rule_effectiveness, reviews.RULE_EFFECTIVENESS_SQL),
    (journal_tests.reconcile_results_with_ledger, journal_tests.RECONCILE_RESULTS_WITH_LEDGER_SQL),
]


CONNECTIONS = {}


def _con(scale):
    if scale not in CONNECTIONS:
        CONNECTIONS[scale] = duck(scale)
    return CONNECTIONS[scale]


# sf0.01 is a regular folder; "odd" has nulls, repeated rows and repeated keys.
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, scale, job, sql):
    assert_same_rows(job(spark, tables_dir(scale)), _con(scale), sql)
