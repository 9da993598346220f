"""Ingredient use, kitchen tickets, order facts, text import and demand forecast on small invented rows."""

import datetime as dt
import random

import pytest

from dabba.plans import baskets, forecast, kitchen, loading, loyalty, orders
from dabba.operators.intervals import peak_overlap
from dabba.operators.ranking import rows_below
from dabba.sources import schemas

T = dt.datetime


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("slot_minutes", [5, 60, 100_000])
def test_peak_overlap_equals_brute_force(spark, slot_minutes):
    rng = random.Random(3)
    origin = T(2021, 1, 1)
    trips = []
    for _ in range(300):
        start = origin + dt.timedelta(minutes=rng.randrange(600))
        # Driver 1 has most trips; whole minutes make many of them touch.
        trips.append((rng.choice([1, 1, 1, 2]), start, start + dt.timedelta(minutes=rng.randrange(1, 90))))
    expected = []
    for driver in (1, 2):
        own = [t for t in trips if t[0] == driver]
        open_at = {s: sum(b <= s < e for _, b, e in own) for _, s, _ in own}
        peak = max(open_at.values())
        expected.append((driver, len(own), peak, min(s for s, n in open_at.items() if n == peak)))
    df = spark.createDataFrame(trips, "driver_id bigint, started timestamp_ntz, ended timestamp_ntz")
    assert rows(peak_overlap(df, "driver_id", slot_minutes=slot_minutes)) == expected


def test_touching_intervals_do_not_overlap(spark):
    trips = [(1, T(2021, 1, 1, 10), T(2021, 1, 1, 10, 30)), (1, T(2021, 1, 1, 10, 30), T(2021, 1, 1, 11))]
    df = spark.createDataFrame(trips, "driver_id bigint, started timestamp_ntz, ended timestamp_ntz")
    assert rows(peak_overlap(df, "driver_id")) == [(1, 2, 1, T(2021, 1, 1, 10))]


@pytest.mark.parametrize("wide", [2, 256])
def test_pairs_equal_brute_force_also_for_wide_baskets(spark, wide):
    rng = random.Random(5)
    bought = [(o, rng.randrange(12)) for o in range(40) for _ in range(rng.randrange(6))] + [(99, i) for i in range(12)] * 2
    lines = spark.createDataFrame([(o, 1, i, None, None, None) for o, i in bought] + [(1, 1, None, None, None, None)], schemas.ORDER_LINES)
    holds = {}
    for o, i in bought:
        holds.setdefault(i, set()).add(o)
    n = len({o for o, _ in bought})
    expected = {}
    for a in holds:
        for b in holds:
            both = len(holds[a] & holds[b])
            if a < b and both:
                expected[a, b] = (both, both / len(holds[a]), both / len(holds[b]), both * n / len(holds[a]) / len(holds[b]))
    got = {(r[0], r[1]): tuple(r[2:]) for r in baskets.items_ordered_together(lines, wide).collect()}
    assert got.keys() == expected.keys()
    for pair, values in expected.items():
        assert got[pair] == pytest.approx(values)


def test_rows_below_counts_across_ranges(spark):
    rng = random.Random(7)
    values = [("a", rng.randrange(400)) for _ in range(1000)] + [("b", None), ("b", 4), ("b", 4)]
    got = {(r["k"], r["v"]): (r["n"], r["below"]) for r in rows_below(spark.createDataFrame(values, "k string, v bigint"), ["k"], "v").collect()}
    own = [v for k, v in values if k == "a"]
    assert {v: got["a", v] for v in set(own)} == {v: (own.count(v), sum(o < v for o in own)) for v in set(own)}
    assert got["b", None] == (1, 0) and got["b", 4] == (2, 1)


def test_equal_buyers_score_one(spark):
    sales = spark.createDataFrame([(u, dt.date(2020, 1, 1), 10) for u in range(7)], schemas.PURCHASES)
    products = spark.createDataFrame([(10, "ten", None)], schemas.PRODUCTS)
    assert rows(loyalty.user_rfm_scores(sales, products)) == [(u, 0, 1, 0, 1, 1, 1) for u in range(7)]
    assert loyalty.user_rfm_scores(sales.limit(0), products).count() == 0


def kitchen_day(spark):
    """An invented day: recipe 1 uses ingredients 1, 2 and 3; ingredient 9 does not exist."""
    day = T(2021, 5, 1, 12)
    lines = [
        (1, 1, 1, "2", "3,3, 1", day),
        (1, 1, 1, "2", "3,3, 1", day),
        (1, 1, 1, "0", "9", day),
        (1, 1, 7, " ", "2,", None),
        (2, 1, 1, None, None, day),
        (1, 1, 1, " No sauce, 2 ", "NaN", day),
    ]
    deliveries = [(1, 5, None, None, None, "Cancellation "), (1, 5, None, None, None, None), (1, 5, None, None, None, None), (2, 5, None, None, None, "cancellation")]
    return (
        spark.createDataFrame(lines, schemas.ORDER_LINES),
        spark.createDataFrame(deliveries, schemas.DELIVERIES),
        spark.createDataFrame([(1, "1, 2,3,")], schemas.RECIPES),
        spark.createDataFrame([(1, "Salt"), (2, " rice "), (3, None)], schemas.INGREDIENTS),
        spark.createDataFrame([(1, " Dal ")], schemas.MENU),
    )


def test_ingredient_use_of_a_hand_worked_day(spark):
    lines, deliveries, recipes, ingredients, _ = kitchen_day(spark)
    used = rows(kitchen.daily_ingredient_use(lines, deliveries, recipes, ingredients))
    day = dt.date(2021, 5, 1)
    # Two changed units use 1 and 3 twice each; one plain unit and one whose note names 2 among its pieces follow.
    assert used == sorted([(day, 1, "Salt", 6), (day, 2, " rice ", 1), (day, 3, None, 6), (None, 2, " rice ", 1)], key=repr)


@pytest.mark.parametrize("names_in_plan", [1000, 0])
def test_kitchen_tickets(spark, names_in_plan):
    lines, _, _, ingredients, menu = kitchen_day(spark)
    assert rows(kitchen.kitchen_tickets(lines, menu, ingredients, names_in_plan)) == sorted(
        [
            (1, 1, "Dal", "rice", "Salt, 3"),
            (1, 1, "Dal", "rice", "Salt, 3"),
            (1, 1, "Dal", None, "9"),
            (1, 7, None, None, "rice"),
            (2, 1, "Dal", None, None),
            (1, 1, "Dal", "No sauce, 2", None),
        ],
        key=repr,
    )


def test_order_facts_ignore_repeats_and_set_conflicts_aside(spark, tmp_path):
    at = T(2021, 5, 1, 12)
    lines = spark.createDataFrame(
        [(1, None, 1, None, None, at), (1, 8, None, None, None, None), (2, 8, 1, None, None, at), (2, 9, 1, None, None, at), (3, 8, 1, None, None, at)],
        schemas.ORDER_LINES,
    )
    one, other = (1, 5, at, "12.345 km", "20 mins", None), (2, 5, at, "3", "1 hour", "Shop cancelled")
    sent = [one, one, other, other, (2, None, None, None, None, None)]
    facts = orders.order_facts(spark, lines, spark.createDataFrame(sent, schemas.DELIVERIES), str(tmp_path))
    assert rows(facts) == [
        (1, 8, at, 1, "delivered", 5, at, 12.345, 20),
        (2, None, at, 2, "conflict", None, None, None, None),
        (3, 8, at, 1, "none", None, None, None, None),
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/conflicting_deliveries")) == sorted(sent[2:], key=repr)


def test_text_import_keeps_values_and_sets_unreadable_records_aside(spark, tmp_path):
    # Records invented for this test, three of them deliberately broken.
    records = [
        '1,,3,"a, ""b""\nc","",03-14-2021  02:30:00',
        '2,5,,"NULL",,',
        '2,5,," \\",,03-14-2021 02:30:00',
        'x,5,6,,,03-14-2021  02:30:00',
        '4,5,6,"two\nlines",,02-30-2021  10:00:00',
        "5,6",
    ]
    (tmp_path / "received").write_text("\n".join(records) + "\n")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = rows(loading.import_order_text(spark, str(tmp_path / "received"), str(tmp_path / "out")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    skipped = T(2021, 3, 14, 2, 30)
    assert got == sorted([(1, None, 3, 'a, "b"\nc', "", skipped), (2, 5, None, "NULL", None, None), (2, 5, None, " \\", None, skipped)], key=repr)
    aside = spark.read.parquet(str(tmp_path / "out" / "order_lines_quarantine"))
    assert {r["record"] for r in aside.collect()} == set(records[3:])


def test_forecast_beats_last_week_and_ignores_held_out_quantities(spark, tmp_path):
    rng = random.Random(11)
    origin, days = dt.date(2021, 1, 1), 200
    # Item 1 sells mostly on two weekdays, item 2 evenly, item 3 only since the last week before the held-out days.
    sold = {}
    for d in range(days):
        busy = d % 7 in (1, 2)
        sold[1, d] = sum(rng.random() < (0.8 if busy else 0.1) for _ in range(20))
        sold[2, d] = sum(rng.random() < 0.3 for _ in range(20))
        sold[3, d] = rng.randrange(4) if d >= days - 33 else 0
    start = days - forecast.HORIZON

    def lines(quantity):
        made = [(1, 1, i, None, None, dt.datetime.combine(origin + dt.timedelta(d), dt.time(9))) for (i, d), n in sold.items() for _ in range(quantity(n, d))]
        return spark.createDataFrame([*made, (1, 1, None, None, None, T(2022, 1, 1)), (1, 1, 1, None, None, None)], schemas.ORDER_LINES)

    got = forecast.item_demand_forecast(spark, lines(lambda n, d: n), str(tmp_path / "a")).collect()
    assert len(got) == 3 * forecast.HORIZON
    error = repeat = 0
    for r in got:
        d = (r["day"] - origin).days
        assert r["n_items"] == sold[r["item_id"], d] and r["forecast"] >= 0
        error += (r["forecast"] - r["n_items"]) ** 2
        repeat += (sold[r["item_id"], start - 7 + (d - start) % 7] - r["n_items"]) ** 2
    assert error < 0.7 * repeat
    coming = spark.read.parquet(str(tmp_path / "a" / "coming_weeks"))
    assert coming.count() == 3 * forecast.HORIZON
    assert coming.agg({"day": "min"}).first()[0] == origin + dt.timedelta(days)

    other = forecast.item_demand_forecast(spark, lines(lambda n, d: n if d < start else 1), str(tmp_path / "b"))
    key = lambda r: (r["item_id"], r["day"])
    assert [r["forecast"] for r in sorted(other.collect(), key=key)] == pytest.approx([r["forecast"] for r in sorted(got, key=key)])
    assert forecast.item_demand_forecast(spark, lines(lambda n, d: 0).where("item_id IS NULL"), str(tmp_path / "c")).count() == 0
