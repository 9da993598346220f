"""Approximate answers stay within their stated bounds of the exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from dabba import jobs
from dabba.plans.delivery import pickup_lag
from dabba.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def data_dir(request, sf0001, odd):
    return {"sf0001": sf0001, "odd": odd}[request.param]


def test_unique_customers_within_two_percent(spark, data_dir):
    est = jobs.approx_unique_customers(spark, data_dir).first()["n_customers_est"]
    exact = jobs.unique_customers(spark, data_dir).first()["n_customers"]
    assert abs(est - exact) <= 0.02 * exact


def test_visit_days_within_five_percent(spark, data_dir):
    est = {r["user_id"]: r["n_days_est"] for r in jobs.approx_visit_days(spark, data_dir).collect()}
    exact = {r["user_id"]: r["n_days"] for r in jobs.visit_days(spark, data_dir).collect()}
    assert set(est) == set(exact)
    for user, n in exact.items():
        if n == 0:
            assert est[user] == 0
        else:
            assert abs(est[user] - n) <= 0.05 * n


def test_pickup_quantiles_within_one_percent_of_rank(spark, data_dir):
    t = Tables(spark, data_dir)
    joined = pickup_lag(t.order_lines, t.deliveries).where(F.col("lag").isNotNull())
    rows = joined.select("order_id", "driver_id", "lag").collect()
    best = {}
    for r in rows:
        key = (r["lag"], r["driver_id"] is not None, r["driver_id"] if r["driver_id"] is not None else 0)
        if r["order_id"] not in best or key < best[r["order_id"]][0]:
            best[r["order_id"]] = (key, r["driver_id"], r["lag"])
    per_driver = {}
    for _, driver, lag in best.values():
        per_driver.setdefault(driver, []).append(lag)
    result = {r["driver_id"]: r for r in jobs.approx_pickup_minutes_quantiles(spark, data_dir).collect()}
    assert set(result) == set(per_driver)
    for driver, lags in per_driver.items():
        lags.sort()
        n = len(lags)
        r = result[driver]
        assert r["n_orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = q * n
            ranks = [i + 1 for i, v in enumerate(lags) if v == r[col]]
            assert ranks, f"{col} is not one of the driver's lags"
            assert min(abs(rank - target) for rank in ranks) <= max(0.01 * n, 1)


def test_top_products_bounds(spark, data_dir):
    purchases = Tables(spark, data_dir).purchases.where(F.col("product_id").isNotNull())
    exact = {r["product_id"]: r["n"] for r in purchases.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_total = sum(exact.values())
    reported = {r["product_id"]: r["n_purchases_est"] for r in jobs.approx_top_products(spark, data_dir).collect()}
    for product, count in exact.items():
        if count >= 0.01 * n_total:
            assert product in reported
    for product, est in reported.items():
        assert exact[product] >= 0.005 * n_total
        assert abs(est - exact[product]) <= 0.005 * n_total
