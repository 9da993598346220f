"""Queries over very long tables must spread their rows, and shuffle no column they do not need."""

import datetime

import pytest

from dabba.operators import dealing
from dabba.plans import delivery, profiles, trends
from dabba.sources.schemas import DELIVERIES, ORDER_LINES, PURCHASES

DAY = datetime.date(2024, 1, 1)


@pytest.fixture
def lines(spark):
    noon = datetime.datetime(2024, 1, 1, 12)
    return spark.createDataFrame([(i // 2, i % 7, i % 5, "4" if i % 3 else None, None, noon) for i in range(500)], ORDER_LINES)


@pytest.fixture
def deliveries(spark):
    return spark.createDataFrame([(i, 1, None, None, None, "Cancellation" if i % 5 == 0 else None) for i in range(250)], DELIVERIES)


@pytest.fixture
def purchases(spark):
    return spark.createDataFrame([(i % 20, DAY + datetime.timedelta(i % 9), i % 3) for i in range(500)], PURCHASES)


@pytest.fixture(autouse=True)
def short_tasks(monkeypatch):
    monkeypatch.setattr(dealing, "TASK_ROWS", 10)


def dealt(df, parts: int) -> bool:
    return f"{parts}), REPARTITION_BY_NUM" in df._jdf.queryExecution().executedPlan().toString()


def test_monthly_volume_spreads_orders_by_their_number(lines, deliveries):
    volume = profiles.monthly_order_volume(lines, deliveries)
    assert dealt(volume, 50)
    assert [tuple(r) for r in volume.collect()] == [(2024, 1, 250, 500, 200, 50)]


def test_repeat_rate_spreads_purchases_by_their_number(purchases):
    rate = trends.repeat_purchase_rate(purchases)
    assert dealt(rate, 50)
    assert {r["n_buyers"] for r in rate.collect()} == {20}


@pytest.mark.parametrize("query", [delivery.changes_per_customer, delivery.exclusions_and_extras])
def test_texts_of_lines_stay_out_of_the_join(lines, deliveries, query):
    node = query(lines, deliveries)._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Join":
        node = node.children().apply(0)
    columns = node.children().apply(0).output().mkString(" ")
    assert "order_id" in columns and "exclusions#" not in columns and "extras#" not in columns
