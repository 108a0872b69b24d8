"""Field readers and reports against their DuckDB reference statements."""

import pytest
from oracle import assert_same

from ordersmith.plans import cleaning, feeds, fields, reports

CASES = [
    (fields.normalized_emails, fields.NORMALIZED_EMAILS_SQL, False),
    (fields.email_matches, fields.EMAIL_MATCHES_SQL, False),
    (fields.signup_dates, fields.SIGNUP_DATES_SQL, False),
    (fields.order_timestamps, fields.ORDER_TIMESTAMPS_SQL, False),
    (fields.country_codes, fields.COUNTRY_CODES_SQL, False),
    (fields.active_flags, fields.ACTIVE_FLAGS_SQL, False),
    (fields.order_amounts, fields.ORDER_AMOUNTS_SQL, False),
    (reports.daily_metrics_report, reports.DAILY_METRICS_SQL, True),
    (reports.top_customers_report, reports.TOP_CUSTOMERS_SQL, True),
    (reports.top_skus_report, reports.TOP_SKUS_SQL, True),
    (reports.customer_spend_ranking_report, reports.CUSTOMER_SPEND_RANKING_SQL, False),
    (reports.sku_revenue_ranking_report, reports.SKU_REVENUE_RANKING_SQL, False),
    (reports.average_order_value_report, reports.AVERAGE_ORDER_VALUE_SQL, False),
    (reports.customer_orders_report, reports.CUSTOMER_ORDERS_SQL, False),
    (reports.order_days_report, reports.ORDER_DAYS_SQL, False),
    (reports.line_revenue_report, reports.LINE_REVENUE_SQL, False),
    (reports.order_total_mismatch_report, reports.ORDER_TOTAL_MISMATCH_SQL, False),
    (reports.orders_without_items_report, reports.ORDERS_WITHOUT_ITEMS_SQL, False),
    (reports.duplicate_emails_report, reports.DUPLICATE_EMAILS_SQL, False),
    (reports.orphan_orders_report, reports.ORPHAN_ORDERS_SQL, False),
    (reports.duplicate_emails_raw_report, reports.DUPLICATE_EMAILS_RAW_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference(spark, data_dir, job, sql, ordered, scale):
    folder = f"{data_dir}/{scale}"
    assert_same(job(spark, folder), folder, sql, ordered=ordered)


FEED_CASES = [
    (feeds.customers_in_target_shape, feeds.CUSTOMERS_IN_TARGET_SHAPE_SQL),
    (feeds.customers_with_valid_email, feeds.CUSTOMERS_WITH_VALID_EMAIL_SQL),
    (feeds.orders_with_allowed_status, feeds.ORDERS_WITH_ALLOWED_STATUS_SQL),
    (feeds.lines_with_positive_values, feeds.LINES_WITH_POSITIVE_VALUES_SQL),
    (feeds.orders_with_feed_customer, feeds.ORDERS_WITH_FEED_CUSTOMER_SQL),
    (feeds.lines_with_feed_order, feeds.LINES_WITH_FEED_ORDER_SQL),
    (feeds.latest_signup_report, feeds.LATEST_SIGNUP_SQL),
    (cleaning.clean_customers_job, cleaning.CLEAN_CUSTOMERS_SQL),
    (cleaning.clean_orders_job, cleaning.CLEAN_ORDERS_SQL),
    (cleaning.clean_order_items_job, cleaning.CLEAN_ORDER_ITEMS_SQL),
    (cleaning.row_count_audit_job, cleaning.ROW_COUNT_AUDIT_SQL),
    (cleaning.reject_counts_by_day_job, cleaning.REJECT_COUNTS_BY_DAY_SQL),
    (cleaning.quarantine_rejects_job, cleaning.QUARANTINE_REJECTS_SQL),
]


@pytest.mark.parametrize("job,sql", FEED_CASES, ids=[c[0].__name__ for c in FEED_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_jobs_match_reference(spark, data_dir, job, sql, scale):
    folder = f"{data_dir}/{scale}"
    assert_same(job(spark, folder), folder, sql)
