"""Every report with a SQL statement returns the same rows as DuckDB running it."""

import datetime as dt

import pytest

from ekonomi.plans import bonds, bonds_sql, economy, economy_sql, funds, funds_sql, labour, labour_sql, prices, prices_sql
from ekonomi.plans.quarantine import quarantine_bond_quotes
from ekonomi.plans.store import bootstrap_store

from .conftest import data_dir
from .frames import assert_same, duck

TODAY = dt.date(2027, 1, 10)

CASES = {
    "parse_bond_responses": (bonds.parse_bond_responses, {}, bonds_sql.PARSE_BOND_RESPONSES),
    "feed_status_counts": (bonds.feed_status_counts, {}, bonds_sql.FEED_STATUS_COUNTS),
    "drop_empty_mgs_days": (bonds.drop_empty_mgs_days, {}, bonds_sql.DROP_EMPTY_MGS_DAYS),
    "flatten_bond_records": (bonds.flatten_bond_records, {}, bonds_sql.FLATTEN_BOND_RECORDS),
    "order_responses": (bonds.order_responses, {}, bonds_sql.ORDER_RESPONSES),
    "append_distinct_bonds": (bonds.append_distinct_bonds, {}, bonds_sql.APPEND_DISTINCT_BONDS),
    "refresh_bonds": (bonds.refresh_bonds, {"today": TODAY}, bonds_sql.REFRESH_BONDS),
    "write_bond_envelopes": (bonds.write_bond_envelopes, {"today": TODAY}, bonds_sql.WRITE_BOND_ENVELOPES),
    "bond_high_water_mark": (bonds.bond_high_water_mark, {}, bonds_sql.BOND_HIGH_WATER_MARK),
    "pending_bond_days": (bonds.pending_bond_days, {"today": TODAY}, bonds_sql.PENDING_BOND_DAYS),
    "cast_bond_quotes": (bonds.cast_bond_quotes, {}, bonds_sql.CAST_BOND_QUOTES),
    "drop_zero_close": (bonds.drop_zero_close, {}, bonds_sql.DROP_ZERO_CLOSE),
    "prepare_bond_quotes": (bonds.prepare_bond_quotes, {}, bonds_sql.PREPARE_BOND_QUOTES),
    "bulk_load_bonds": (bonds.bulk_load_bonds, {}, bonds_sql.BULK_LOAD_BONDS),
    "maturity_features": (bonds.maturity_features, {}, bonds_sql.MATURITY_FEATURES),
    "sort_quotes": (bonds.sort_quotes, {}, bonds_sql.SORT_QUOTES),
    "tenure_event_window": (bonds.tenure_event_window, {}, bonds_sql.TENURE_EVENT_WINDOW),
    "two_payments_left": (bonds.two_payments_left, {}, bonds_sql.TWO_PAYMENTS_LEFT),
    "distinct_tenures": (bonds.distinct_tenures, {}, bonds_sql.DISTINCT_TENURES),
    "quarterly_tenure_volume": (bonds.quarterly_tenure_volume, {}, bonds_sql.QUARTERLY_TENURE_VOLUME),
    "bond_correlations": (bonds.bond_correlations, {}, bonds_sql.BOND_CORRELATIONS),
    "bond_correlations_by_tenure": (bonds.bond_correlations_by_tenure, {}, bonds_sql.BOND_CORRELATIONS_BY_TENURE),
    "bond_describe": (bonds.bond_describe, {}, bonds_sql.BOND_DESCRIBE),
    "maturity_yield_histogram": (bonds.maturity_yield_histogram, {}, bonds_sql.MATURITY_YIELD_HISTOGRAM),
    "closing_yield_by_tenure": (bonds.closing_yield_by_tenure, {}, bonds_sql.CLOSING_YIELD_BY_TENURE),
    "coupon_by_tenure": (bonds.coupon_by_tenure, {}, bonds_sql.COUPON_BY_TENURE),
    "yield_curve": (bonds.yield_curve, {}, bonds_sql.YIELD_CURVE),
    "rolling_labour_means": (labour.rolling_labour_means, {}, labour_sql.ROLLING_LABOUR_MEANS),
    "sahm_indicator": (labour.sahm_indicator, {}, labour_sql.SAHM_INDICATOR),
    "first_crossing": (labour.first_crossing, {}, labour_sql.FIRST_CROSSING),
    "sahm_rule": (labour.sahm_rule, {}, labour_sql.SAHM_RULE),
    "sahm_rule_by_area": (labour.sahm_rule_by_area, {}, labour_sql.SAHM_RULE_BY_AREA),
    "recession_indicator": (labour.recession_indicator, {}, labour_sql.RECESSION_INDICATOR),
    "read_fund_envelopes": (funds.read_fund_envelopes, {}, funds_sql.READ_FUND_ENVELOPES),
    "bulk_load_funds": (funds.bulk_load_funds, {}, funds_sql.BULK_LOAD_FUNDS),
    "stamp_provenance": (funds.stamp_provenance, {"today": TODAY}, funds_sql.STAMP_PROVENANCE),
    "dedup_first_prices": (prices.dedup_first_prices, {}, prices_sql.DEDUP_FIRST_PRICES),
    "enrich_prices": (prices.enrich_prices, {}, prices_sql.ENRICH_PRICES),
    "item_price_by_state_month": (prices.item_price_by_state_month, {}, prices_sql.ITEM_PRICE_BY_STATE_MONTH),
    "price_describe_by_group": (prices.price_describe_by_group, {}, prices_sql.PRICE_DESCRIBE_BY_GROUP),
    "price_histogram": (prices.price_histogram, {}, prices_sql.PRICE_HISTOGRAM),
    "watermark_status": (prices.watermark_status, {"today": TODAY}, prices_sql.WATERMARK_STATUS),
    "pending_months": (prices.pending_months, {"today": TODAY}, prices_sql.PENDING_MONTHS),
    "read_available_months": (prices.read_available_months, {"today": TODAY}, prices_sql.READ_AVAILABLE_MONTHS),
    "prices_after_mark": (prices.prices_after_mark, {"today": TODAY}, prices_sql.PRICES_AFTER_MARK),
    "ingest_prices": (prices.ingest_prices, {"today": TODAY}, prices_sql.INGEST_PRICES),
    "load_audit": (prices.load_audit, {"today": TODAY}, prices_sql.LOAD_AUDIT),
    "advance_watermark": (prices.advance_watermark, {"today": TODAY}, prices_sql.ADVANCE_WATERMARK),
    "read_annual_price_files": (prices.read_annual_price_files, {}, prices_sql.READ_ANNUAL_PRICE_FILES),
    "bulk_load_prices": (prices.bulk_load_prices, {}, prices_sql.BULK_LOAD_PRICES),
    "write_month_partitioned": (prices.write_month_partitioned, {}, prices_sql.WRITE_MONTH_PARTITIONED),
    "write_range_partitioned": (prices.write_range_partitioned, {}, prices_sql.WRITE_RANGE_PARTITIONED),
    "bulk_load_items": (prices.bulk_load_items, {}, prices_sql.BULK_LOAD_ITEMS),
    "bulk_load_premises": (prices.bulk_load_premises, {}, prices_sql.BULK_LOAD_PREMISES),
    "write_declared_table": (prices.write_declared_table, {}, prices_sql.WRITE_DECLARED_TABLE),
    "bond_quote_revisions": (bonds.bond_quote_revisions, {}, bonds_sql.BOND_QUOTE_REVISIONS),
    "price_quality_report": (prices.price_quality_report, {}, prices_sql.PRICE_QUALITY_REPORT),
    "bulk_load_report": (prices.bulk_load_report, {}, prices_sql.BULK_LOAD_REPORT),
    "yield_spread_daily": (bonds.yield_spread_daily, {}, bonds_sql.YIELD_SPREAD_DAILY),
    "quarantine_bond_quotes": (quarantine_bond_quotes, {}, bonds_sql.QUARANTINE_BOND_QUOTES),
    "bond_refetch_days": (bonds.bond_refetch_days, {"today": TODAY}, bonds_sql.BOND_REFETCH_DAYS),
    "price_index_by_state": (prices.price_index_by_state, {}, prices_sql.PRICE_INDEX_BY_STATE),
    "cheapest_premises": (lambda *a: prices.cheapest_premises(*a).drop("premise"), {}, prices_sql.CHEAPEST_PREMISES),
    "reconcile_price_files": (prices.reconcile_price_files, {"today": TODAY}, prices_sql.RECONCILE_PRICE_FILES),
    "bootstrap_store": (bootstrap_store, {"today": TODAY}, prices_sql.BOOTSTRAP_STORE),
    "economy_by_month": (economy.economy_by_month, {}, economy_sql.ECONOMY_BY_MONTH),
    "investment_scorecard": (economy.investment_scorecard, {}, economy_sql.INVESTMENT_SCORECARD),
    "fund_return_summary": (funds.fund_return_summary, {}, funds_sql.FUND_RETURN_SUMMARY),
}

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, scale, name):
    fn, kwargs, sql = CASES[name]
    folder = data_dir(scale)
    assert_same(fn(spark, folder, **kwargs), duck(folder), sql, f"{name}@{scale}")
