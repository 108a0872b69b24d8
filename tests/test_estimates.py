"""Bounded-memory top-k estimates against the exact rankings, within the stated error."""

import pytest

from ordersmith.plans import estimates, reports
from ordersmith.sources.tables import read_table


def _check(estimate, exact, key, est, value):
    exact_by_key = {tuple(r[k] for k in key): float(r[value]) for r in exact}
    ranked = sorted(exact_by_key.values(), reverse=True)
    tenth = ranked[min(9, len(ranked) - 1)]
    got = {tuple(r[k] for k in key): r[est] for r in estimate}
    assert len(got) == min(10, len(exact_by_key))
    for k, v in got.items():
        assert abs(v - exact_by_key[k]) <= 0.01 * abs(exact_by_key[k])
        assert exact_by_key[k] >= 0.98 * tenth
    for k, v in exact_by_key.items():
        if v >= 1.02 * tenth:
            assert k in got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("capacity", [3, 256])
def test_top_customers_estimate(spark, data_dir, scale, capacity):
    folder = f"{data_dir}/{scale}"
    estimate = estimates.approx_top_customers(read_table(spark, folder, "order_store"), capacity=capacity).collect()
    exact = reports.customer_spend_ranking_report(spark, folder).collect()
    _check(estimate, exact, ["customer_id"], "est_spend", "lifetime_spend")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("capacity", [3, 256])
def test_top_skus_estimate(spark, data_dir, scale, capacity):
    folder = f"{data_dir}/{scale}"
    estimate = estimates.approx_top_skus(read_table(spark, folder, "order_item_store"), capacity=capacity).collect()
    exact = reports.sku_revenue_ranking_report(spark, folder).collect()
    _check(estimate, exact, ["sku", "category"], "est_revenue", "total_revenue")
