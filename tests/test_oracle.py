"""Each report against its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
import pytest

from cardbank.plans import (account_books, accounts, bills, cards, credit, customers, fees, histories, integrity,
                            listings, loans, movements, payments, receivables, transfers)
from cardbank.sources.tables import SCHEMAS

CASES = [
    (account_books.account_book_changes, account_books.ACCOUNT_BOOK_CHANGES_SQL),
    (account_books.account_statement_entries, account_books.ACCOUNT_STATEMENT_ENTRIES_SQL),
    (account_books.monthly_account_statements, account_books.MONTHLY_ACCOUNT_STATEMENTS_SQL),
    (account_books.daily_account_totals, account_books.DAILY_ACCOUNT_TOTALS_SQL),
    (receivables.receivables_ageing, receivables.RECEIVABLES_AGEING_SQL),
    (receivables.fee_reconciliation, receivables.FEE_RECONCILIATION_SQL),
    (cards.cards_issued, cards.CARDS_ISSUED_SQL),
    (histories.account_history, histories.ACCOUNT_HISTORY_SQL),
    (histories.card_balance_history, histories.CARD_BALANCE_HISTORY_SQL),
    (histories.monthly_card_statements, histories.MONTHLY_CARD_STATEMENTS_SQL),
    (customers.customer_payment_ranking, customers.CUSTOMER_PAYMENT_RANKING_SQL),
    (payments.payments_by_status, payments.PAYMENTS_BY_STATUS_SQL),
    (payments.payments_by_method_status, payments.PAYMENTS_BY_METHOD_STATUS_SQL),
    (payments.payments_by_currency, payments.PAYMENTS_BY_CURRENCY_SQL),
    (payments.payments_by_branch, payments.PAYMENTS_BY_BRANCH_SQL),
    (payments.payments_by_customer_method, payments.PAYMENTS_BY_CUSTOMER_METHOD_SQL),
    (payments.completed_payments_by_month, payments.COMPLETED_PAYMENTS_BY_MONTH_SQL),
    (payments.payment_history_rows, payments.PAYMENT_HISTORY_ROWS_SQL),
    (payments.quarterly_payments, payments.QUARTERLY_PAYMENTS_SQL),
    (payments.weekend_payments, payments.WEEKEND_PAYMENTS_SQL),
    (payments.card_payments_in_range, payments.CARD_PAYMENTS_IN_RANGE_SQL),
    (payments.payment_detail_report, payments.PAYMENT_DETAIL_REPORT_SQL),
    (payments.avg_payment_by_card_type, payments.AVG_PAYMENT_BY_CARD_TYPE_SQL),
    (payments.delinquency_by_card_type, payments.DELINQUENCY_BY_CARD_TYPE_SQL),
    (payments.payment_summary_by_card_type, payments.PAYMENT_SUMMARY_BY_CARD_TYPE_SQL),
    (fees.fees_by_month, fees.FEES_BY_MONTH_SQL),
    (fees.fee_counts_by_month_number, fees.FEE_COUNTS_BY_MONTH_NUMBER_SQL),
    (fees.projected_vs_realised, fees.PROJECTED_VS_REALISED_SQL),
    (fees.cards_by_fee_count, fees.CARDS_BY_FEE_COUNT_SQL),
    (fees.overdue_fees_by_branch, fees.OVERDUE_FEES_BY_BRANCH_SQL),
    (fees.discount_by_card_type, fees.DISCOUNT_BY_CARD_TYPE_SQL),
    (fees.discount_cost, fees.DISCOUNT_COST_SQL),
    (fees.discounts_by_card_category, fees.DISCOUNTS_BY_CARD_CATEGORY_SQL),
    (fees.yearly_discount_report, fees.YEARLY_DISCOUNT_REPORT_SQL),
    (fees.fee_discount_detail, fees.FEE_DISCOUNT_DETAIL_SQL),
    (fees.fee_revenue_by_card_type, fees.FEE_REVENUE_BY_CARD_TYPE_SQL),
    (fees.product_profitability, fees.PRODUCT_PROFITABILITY_SQL),
    (fees.past_due_fees, fees.PAST_DUE_FEES_SQL),
    (fees.card_fee_summary, fees.CARD_FEE_SUMMARY_SQL),
    (fees.fee_interest, fees.FEE_INTEREST_SQL),
    (fees.quote_fee, fees.QUOTE_FEE_SQL),
    (fees.rate_checks, fees.RATE_CHECKS_SQL),
    (fees.settle_fees, fees.SETTLE_FEES_SQL),
    (fees.generate_bills, fees.GENERATE_BILLS_SQL),
    (fees.fee_total_snapshot, fees.FEE_TOTAL_SNAPSHOT_SQL),
    (fees.latest_fees_with_discounts, fees.LATEST_FEES_WITH_DISCOUNTS_SQL),
    (fees.overdue_and_paid_report, fees.OVERDUE_AND_PAID_REPORT_SQL),
    (cards.expire_cards, cards.EXPIRE_CARDS_SQL),
    (cards.expiry_notices, cards.EXPIRY_NOTICES_SQL),
    (cards.deactivate_dormant_cards, cards.DEACTIVATE_DORMANT_CARDS_SQL),
    (cards.reactivate_cards, cards.REACTIVATE_CARDS_SQL),
    (cards.block_delinquent_cards, cards.BLOCK_DELINQUENT_CARDS_SQL),
    (cards.block_negative_cards, cards.BLOCK_NEGATIVE_CARDS_SQL),
    (cards.cards_expiring, cards.CARDS_EXPIRING_SQL),
    (cards.expired_active_cards, cards.EXPIRED_ACTIVE_CARDS_SQL),
    (cards.top_cards_by_opening_amount, cards.TOP_CARDS_BY_OPENING_AMOUNT_SQL),
    (accounts.account_balances_by_customer, accounts.ACCOUNT_BALANCES_BY_CUSTOMER_SQL),
    (accounts.accounts_without_cards, accounts.ACCOUNTS_WITHOUT_CARDS_SQL),
    (accounts.block_negative_accounts, accounts.BLOCK_NEGATIVE_ACCOUNTS_SQL),
    (accounts.reset_negative_accounts, accounts.RESET_NEGATIVE_ACCOUNTS_SQL),
    (accounts.apply_investment_interest, accounts.APPLY_INVESTMENT_INTEREST_SQL),
    (accounts.account_snapshot_upsert, accounts.ACCOUNT_SNAPSHOT_UPSERT_SQL),
    (movements.ingest_card_movements, movements.INGEST_CARD_MOVEMENTS_SQL),
    (movements.apply_card_movements, movements.APPLY_CARD_MOVEMENTS_SQL),
    (movements.rapid_withdrawal_blocks, movements.RAPID_WITHDRAWAL_BLOCKS_SQL),
    (movements.movement_hourly_totals, movements.MOVEMENT_HOURLY_TOTALS_SQL),
    (transfers.ingest_transfers, transfers.INGEST_TRANSFERS_SQL),
    (transfers.statement_lines, transfers.STATEMENT_LINES_SQL),
    (transfers.recent_transfer_count, transfers.RECENT_TRANSFER_COUNT_SQL),
    (integrity.orphan_references, integrity.ORPHAN_REFERENCES_SQL),
    (integrity.row_rule_violations, integrity.ROW_RULE_VIOLATIONS_SQL),
    (bills.monthly_bills, bills.MONTHLY_BILLS_SQL),
    (bills.credited_bills, bills.CREDITED_BILLS_SQL),
    (bills.credited_per_fee, bills.CREDITED_PER_FEE_SQL),
    (bills.billed_in_month, bills.BILLED_IN_MONTH_SQL),
    (bills.cards_billed_this_month, bills.CARDS_BILLED_THIS_MONTH_SQL),
    (bills.rebill_on_repricing, bills.REBILL_ON_REPRICING_SQL),
    (bills.audit_fee_status, bills.AUDIT_FEE_STATUS_SQL),
    (payments.approx_distinct_payers_by_card_type, payments.APPROX_DISTINCT_PAYERS_BY_CARD_TYPE_SQL),
    (listings.avg_fee_by_customer, listings.AVG_FEE_BY_CUSTOMER_SQL),
    (listings.recent_pending_payments, listings.RECENT_PENDING_PAYMENTS_SQL),
    (listings.card_profile, listings.CARD_PROFILE_SQL),
    (listings.latest_fees, listings.LATEST_FEES_SQL),
    (listings.paid_per_fee, listings.PAID_PER_FEE_SQL),
    (listings.payment_share, listings.PAYMENT_SHARE_SQL),
    (listings.cards_with_fees, listings.CARDS_WITH_FEES_SQL),
    (listings.fees_with_applied_discounts, listings.FEES_WITH_APPLIED_DISCOUNTS_SQL),
    (listings.fee_count_by_card_category, listings.FEE_COUNT_BY_CARD_CATEGORY_SQL),
    (listings.recently_overdue_customers, listings.RECENTLY_OVERDUE_CUSTOMERS_SQL),
    (listings.fees_by_card_due_date, listings.FEES_BY_CARD_DUE_DATE_SQL),
    (listings.active_card_balances, listings.ACTIVE_CARD_BALANCES_SQL),
    (listings.fees_of_pending_payers, listings.FEES_OF_PENDING_PAYERS_SQL),
    (customers.financial_summary, customers.FINANCIAL_SUMMARY_SQL),
    (customers.active_customer_report, customers.ACTIVE_CUSTOMER_REPORT_SQL),
    (customers.customers_without_payments, customers.CUSTOMERS_WITHOUT_PAYMENTS_SQL),
    (customers.customers_without_cards, customers.CUSTOMERS_WITHOUT_CARDS_SQL),
    (customers.multi_card_customers, customers.MULTI_CARD_CUSTOMERS_SQL),
    (customers.top_customers, customers.TOP_CUSTOMERS_SQL),
    (customers.customers_with_recent_debt, customers.CUSTOMERS_WITH_RECENT_DEBT_SQL),
    (customers.inactive_customer_count, customers.INACTIVE_CUSTOMER_COUNT_SQL),
    (customers.customer_snapshots, customers.CUSTOMER_SNAPSHOTS_SQL),
    (customers.commonest_customer_type, customers.COMMONEST_CUSTOMER_TYPE_SQL),
    (customers.customer_roi, customers.CUSTOMER_ROI_SQL),
    (customers.newest_customers, customers.NEWEST_CUSTOMERS_SQL),
    (customers.payment_alerts_by_customer, customers.PAYMENT_ALERTS_BY_CUSTOMER_SQL),
    (customers.card_count_by_customer, customers.CARD_COUNT_BY_CUSTOMER_SQL),
    (customers.outstanding_fees, customers.OUTSTANDING_FEES_SQL),
    (loans.credit_risk, loans.CREDIT_RISK_SQL),
    (loans.loan_portfolio_by_customer, loans.LOAN_PORTFOLIO_BY_CUSTOMER_SQL),
    (loans.accrued_loan_interest, loans.ACCRUED_LOAN_INTEREST_SQL),
    (loans.close_paid_loans, loans.CLOSE_PAID_LOANS_SQL),
    (payments.payment_history_by_quarter, payments.PAYMENT_HISTORY_BY_QUARTER_SQL),
    (payments.recent_payments_by_fee_status, payments.RECENT_PAYMENTS_BY_FEE_STATUS_SQL),
    (payments.customer_payment_history, payments.CUSTOMER_PAYMENT_HISTORY_SQL),
    (payments.log_paid_payments, payments.LOG_PAID_PAYMENTS_SQL),
    (payments.purge_initial_history, payments.PURGE_INITIAL_HISTORY_SQL),
    (payments.age_pending_payments, payments.AGE_PENDING_PAYMENTS_SQL),
    (cards.renew_cards, cards.RENEW_CARDS_SQL),
    (cards.list_active_cards, cards.LIST_ACTIVE_CARDS_SQL),
    (accounts.account_change_set, accounts.ACCOUNT_CHANGE_SET_SQL),
    (accounts.audit_account_status, accounts.AUDIT_ACCOUNT_STATUS_SQL),
    (accounts.cascade_account_status, accounts.CASCADE_ACCOUNT_STATUS_SQL),
    (accounts.reprice_fees_on_balance, accounts.REPRICE_FEES_ON_BALANCE_SQL),
    (movements.card_balance_snapshot, movements.CARD_BALANCE_SNAPSHOT_SQL),
    (integrity.key_violations, integrity.KEY_VIOLATIONS_SQL),
    (credit.interest_by_customer, credit.INTEREST_BY_CUSTOMER_SQL),
    (credit.interest_by_card_type, credit.INTEREST_BY_CARD_TYPE_SQL),
    (credit.outstanding_credit, credit.OUTSTANDING_CREDIT_SQL),
    (credit.instalment_payments_by_card_type, credit.INSTALMENT_PAYMENTS_BY_CARD_TYPE_SQL),
    (fees.max_fee_by_card_type, fees.MAX_FEE_BY_CARD_TYPE_SQL),
    (fees.mark_unpaid_fees, fees.MARK_UNPAID_FEES_SQL),
]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != v.to_integral() else format(v.normalize(), "f")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows) -> list[str]:
    return sorted(str(tuple(_norm(x) for x in r)) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = data_root / request.param
    if not path.exists():
        pytest.skip(f"{path} missing")
    return str(path)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for n in SCHEMAS:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{folder}/{n}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, duck, job, sql):
    got = job(spark, folder).collect()
    want = duck.execute(sql).fetchall()
    assert _rows(got) == _rows(want)
