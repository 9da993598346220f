"""Points statements, backlog, spend forecasts and delivery promises on small invented rows."""

import datetime as dt
import random

import pytest

from dabba.plans import delivery, loyalty, promises, spending
from dabba.sources import schemas

D, T = dt.date, dt.datetime


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_statements_carry_spend_on(spark):
    # One point per 5: 7 spent in January earns 1 point, 8 more in February fill 2 others.
    sales = [(1, D(2020, 1, 3), 1), (1, D(2020, 2, 3), 2), (1, D(2020, 3, 9), 3), (2, D(2020, 3, 9), None), (None, D(2020, 1, 1), 1)]
    products = spark.createDataFrame([(1, "tea", 7), (2, "dal", 8), (3, "free", None)], schemas.PRODUCTS)
    same = spark.createDataFrame([(1, D(2020, 1, 3), 1), (1, D(2020, 2, 3), 1), (1, D(2020, 2, 4), 1)], schemas.PURCHASES)
    rules = spark.createDataFrame([(1, 5), (2, 0), (3, 1)], schemas.POINT_RULES)
    got = rows(loyalty.points_statements(spark.createDataFrame(sales, schemas.PURCHASES), products, rules))
    assert got == [(1, D(2020, 1, 1), 0, 1, 1, 2.5), (1, D(2020, 2, 1), 1, 0, 1, 2.5), (1, D(2020, 3, 1), 1, 0, 1, 2.5), (2, D(2020, 3, 1), 0, 0, 0, 0.0)]
    assert rows(loyalty.points_statements(same, products, rules)) == [(1, D(2020, 1, 1), 0, 1, 1, 2.5), (1, D(2020, 2, 1), 1, 3, 4, 10.0)]


def test_orders_of_one_moment_do_not_wait_for_each_other(spark):
    at = lambda minute: T(2021, 1, 1, 23, 30) + dt.timedelta(minutes=minute)
    placed = [(1, at(0)), (2, at(0)), (3, at(10)), (4, at(45)), (5, at(50))]
    picked = [(1, at(10)), (2, at(60)), (3, at(50)), (4, at(46)), (5, None), (5, at(70)), (5, at(90))]
    lines = spark.createDataFrame([(o, 1, 1, None, None, t) for o, t in placed * 2], schemas.ORDER_LINES)
    deliveries = spark.createDataFrame([(o, 1, t, None, None, None) for o, t in picked], schemas.DELIVERIES)
    # Order 3 finds only 2 waiting, as 1 is picked up just then; 4 finds 2 and 3; 5 finds only 2.
    assert rows(delivery.pickup_minutes_by_backlog(lines, deliveries)) == [(0, 2, 35.0), (1, 2, 30.0), (2, 1, 1.0)]


def test_spend_forecast_beats_plain_guesses(spark, tmp_path):
    rng = random.Random(13)
    first = D(2021, 1, 1)
    # Every user keeps a pace of their own; two buy far more than the others.
    pace = {u: rng.choice([0.005, 0.02, 0.05]) for u in range(400)} | {400: 0.9, 401: 0.6}
    sales = [(u, first + dt.timedelta(d), 1 + rng.randrange(2)) for u, p in pace.items() for d in range(600) if rng.random() < p]
    sales.append((1, first + dt.timedelta(599), 99))
    products = spark.createDataFrame([(1, "tea", 10), (2, "dal", 30)], schemas.PRODUCTS)
    cut = first + dt.timedelta(510)
    totals = {u: [0, 0] for u, day, _ in sales if day < cut}
    for u, day, product in sales:
        window = (day - cut).days // 90
        if u in totals and window in (-1, 0):
            totals[u][window + 1] += {1: 10, 2: 30, 99: 0}[product]

    frame = spark.createDataFrame(sales, schemas.PURCHASES)
    got = {r["user_id"]: r for r in spending.user_spend_forecast(spark, frame, products, str(tmp_path / "a")).collect()}
    assert got.keys() == totals.keys()
    assert all(r["spend"] == totals[u][1] and r["forecast"] >= 0 for u, r in got.items())
    mean = sum(before for before, _ in totals.values()) / len(totals)
    error = lambda guess: sum((guess(u) - spent) ** 2 for u, (_, spent) in totals.items())
    assert error(lambda u: got[u]["forecast"]) < min(error(lambda u: totals[u][0]), error(lambda u: mean))

    # Other purchases on the held-out days leave the forecasts as they are.
    changed = spark.createDataFrame([s for s in sales if s[1] < cut] + [(1, first + dt.timedelta(599), 2)] * 50, schemas.PURCHASES)
    again = {r["user_id"]: r["forecast"] for r in spending.user_spend_forecast(spark, changed, products, str(tmp_path / "b")).collect()}
    assert again == pytest.approx({u: r["forecast"] for u, r in got.items()})
    assert spark.read.parquet(str(tmp_path / "a" / "next_days")).count() == len({s[0] for s in sales})
    assert spending.user_spend_forecast(spark, frame.limit(0), products, str(tmp_path / "c")).count() == 0


def test_promises_are_kept_by_nine_in_ten_at_every_hour(spark, tmp_path):
    rng = random.Random(17)
    lines, deliveries = [], []
    for order in range(12_000):
        hour = rng.choice([12, 19])
        at = T(2021, 1, 1, hour, rng.randrange(60)) + dt.timedelta(order // 200)
        slow = rng.randrange(30, 90) if hour == 19 else rng.randrange(10, 40)
        lines.append((order, 1, 1, None, None, at))
        deliveries.append((order, 1, at + dt.timedelta(minutes=5), None, f"{slow} mins", None))
    deliveries += [deliveries[0], (11_999, 1, None, None, "1 hour", None), (11_998, 1, None, None, None, "Cancelled")]
    got = promises.delivery_promise(
        spark, spark.createDataFrame(lines, schemas.ORDER_LINES), spark.createDataFrame(deliveries, schemas.DELIVERIES), str(tmp_path)
    ).collect()
    assert len(got) == 28 * 200 - 2
    for hour in (12, 19):
        own = [r["total_minutes"] <= r["promised_minutes"] for r in got if r["order_ts"].hour == hour]
        assert 0.87 <= sum(own) / len(own) <= 0.93
    saved = {r["hour"]: r["promised_minutes"] for r in spark.read.parquet(f"{tmp_path}/promises").collect()}
    assert saved.keys() == {12, 19, promises.ANY_HOUR} and saved[12] < saved[promises.ANY_HOUR] < saved[19]
