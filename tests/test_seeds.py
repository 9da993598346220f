"""Golden answers on small hand-built delivery and loyalty tables.

The rows are made up for these tests; the expected answers were worked out
by hand from each analysis' definition.
"""

import datetime as dt

import pytest

from dabba.plans import delivery, loyalty
from dabba.sources import schemas

T = dt.datetime
D = dt.date


@pytest.fixture(scope="module")
def seeds(spark):
    monday, tuesday, wednesday, saturday = ((2022, 3, d) for d in (7, 8, 9, 12))
    lines = [
        (11, 501, 7, "", "", T(*monday, 9, 12, 40)),
        (11, 501, 8, "3", "", T(*monday, 9, 12, 40)),
        (12, 502, 7, None, "2", T(*tuesday, 12, 30, 5)),
        (12, 502, 7, None, "2", T(*tuesday, 12, 30, 5)),
        (12, 502, 8, "1", "2", T(*tuesday, 12, 30, 5)),
        (13, 503, 8, "", "NaN", T(*tuesday, 12, 59, 59)),
        (14, 501, 8, None, None, T(*wednesday, 20, 1, 10)),
        (15, 504, 7, "0", "0", T(*saturday, 9, 45, 0)),
    ]
    deliveries = [
        (11, 21, T(*monday, 9, 30, 10), "8 km", "24 minutes", ""),
        (12, 22, T(*tuesday, 12, 44, 50), "6.5km", "13 mins", None),
        (13, 21, T(*tuesday, 13, 10, 0), "12", "30", "NaN"),
        (14, 22, None, None, None, "Cancellation"),
        (15, 22, T(*saturday, 10, 1, 20), "9km", "18minute", None),
    ]
    menu = [(7, "Lentil soup"), (8, "Flat bread")]
    sales = [
        (61, D(2019, 2, 1), 31), (61, D(2019, 2, 1), 31), (61, D(2019, 6, 10), 32), (61, D(2020, 1, 5), 33),
        (61, D(2020, 3, 1), 31),
        (62, D(2018, 12, 24), 33), (62, D(2019, 8, 8), 33), (62, D(2021, 5, 5), 32),
        (63, D(2020, 7, 7), 32), (63, D(2020, 7, 9), 31),
    ]
    products = [(31, "tea", 12), (32, "cake", 30), (33, "jam", 50)]
    memberships = [(61, D(2019, 7, 1)), (62, D(2019, 1, 15))]
    rules = [(31, 4), (32, 5), (33, 10)]
    mk = spark.createDataFrame
    return {
        "lines": mk(lines, schemas.ORDER_LINES),
        "deliveries": mk(deliveries, schemas.DELIVERIES),
        "menu": mk(menu, schemas.MENU),
        "sales": mk(sales, schemas.PURCHASES),
        "products": mk(products, schemas.PRODUCTS),
        "memberships": mk(memberships, schemas.MEMBERSHIPS),
        "rules": mk(rules, schemas.POINT_RULES),
    }


def rows(df, *cols):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_delivery_counts(seeds):
    ln, dl = seeds["lines"], seeds["deliveries"]
    assert rows(delivery.items_per_order(ln)) == [(11, 2), (12, 3), (13, 1), (14, 1), (15, 1)]
    assert rows(delivery.total_items(ln)) == [(8,)]
    assert rows(delivery.unique_customers(ln)) == [(4,)]
    assert rows(delivery.successful_orders_per_driver(dl)) == [(21, 2), (22, 2)]
    # A NULL cancellation fails NOT IN, so driver 22 has no row here.
    assert rows(delivery.successful_orders_per_driver_as_written(dl)) == [(21, 1)]
    assert rows(delivery.delivered_items_by_type(ln, dl)) == [(7, 4), (8, 3)]
    assert rows(delivery.customer_item_mix(ln, seeds["menu"]), "customer_id", "item_id", "n_items") == [
        (501, 7, 1), (501, 8, 2), (502, 7, 2), (502, 8, 1), (503, 8, 1), (504, 7, 1)
    ]
    assert rows(delivery.largest_delivered_orders(ln, dl)) == [(12, 3, 1)]


def test_delivery_customisations(seeds):
    ln, dl = seeds["lines"], seeds["deliveries"]
    assert rows(delivery.changes_per_customer(ln, dl)) == [
        (501, "change", 1), (501, "no change", 1), (502, "change", 3), (503, "no change", 1), (504, "no change", 1)
    ]
    assert rows(delivery.exclusions_and_extras(ln, dl)) == [(False, 6), (True, 1)]


def test_delivery_calendar(seeds):
    ln = seeds["lines"]
    assert rows(delivery.items_by_hour(ln)) == [("12-13", 4), ("20-21", 1), ("9-10", 3)]
    assert rows(delivery.orders_by_weekday(ln)) == [
        ("Monday", 1, 2), ("Saturday", 1, 1), ("Tuesday", 2, 4), ("Wednesday", 1, 1)
    ]


def test_delivery_timing_and_distance(seeds):
    ln, dl = seeds["lines"], seeds["deliveries"]
    # Driver 21 waits 18 and 11 minutes; the mean, 14.5, is truncated.
    assert rows(delivery.avg_pickup_minutes(ln, dl)) == [(21, 14), (22, 15)]
    assert rows(delivery.prep_time_by_order(ln, dl)) == [(11, 2, 18), (12, 3, 14), (13, 1, 11), (15, 1, 16)]
    got = {c: round(v, 6) for c, v in rows(delivery.avg_distance_per_customer(ln, dl))}
    assert got == {501: 8.0, 502: 6.5, 503: 12.0, 504: 9.0}
    assert rows(delivery.delivery_time_spread(dl)) == [(17,)]
    assert sorted((tuple(r) for r in delivery.duration_unit_position(dl).collect()), key=str) == sorted(
        [("24 minutes", 4), ("13 mins", 4), ("30", 0), (None, None), ("18minute", 3)], key=str
    )
    speeds = [(o, d, round(s, 6), n) for o, d, s, n in rows(delivery.delivery_speed(dl, ln))]
    assert speeds == [(11, 21, 0.333333, 2), (12, 22, 0.5, 3), (13, 21, 0.4, 1), (15, 22, 0.5, 1)]
    assert [(d, round(r, 6)) for d, r in rows(delivery.driver_success_rate(dl))] == [(21, 1.0), (22, 0.666667)]


@pytest.mark.parametrize("zone", ["Europe/Berlin", "America/New_York"])
def test_minutes_do_not_depend_on_the_session_zone(spark, zone):
    # Clocks skip 2:00 to 3:00 on these days; the stored times know nothing of it.
    day = D(2021, 3, 28) if zone == "Europe/Berlin" else D(2021, 3, 14)
    at = lambda h, m: T(day.year, day.month, day.day, h, m)
    ln = spark.createDataFrame([(1, 5, 1, None, None, at(1, 58))], schemas.ORDER_LINES)
    dl = spark.createDataFrame([(1, 9, at(3, 1), "1", "1", None)], schemas.DELIVERIES)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert rows(delivery.prep_time_by_order(ln, dl)) == [(1, 1, 63)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_loyalty(seeds):
    s, p, m, r = seeds["sales"], seeds["products"], seeds["memberships"], seeds["rules"]
    assert rows(loyalty.spend_per_user(s, p)) == [(61, 116), (62, 130), (63, 42)]
    assert rows(loyalty.visit_days(s)) == [(61, 4), (62, 3), (63, 2)]
    assert rows(loyalty.first_purchases(s)) == [
        (61, D(2019, 2, 1), 31, 1), (61, D(2019, 2, 1), 31, 1), (62, D(2018, 12, 24), 33, 1), (63, D(2020, 7, 7), 32, 1)
    ]
    assert rows(loyalty.best_seller_by_user(s)) == [(61, 3), (63, 1)]
    assert rows(loyalty.favourite_products(s)) == [(61, 31, 3, 1), (62, 33, 2, 1), (63, 31, 1, 1), (63, 32, 1, 1)]
    assert rows(loyalty.first_purchase_as_member(s, m)) == [
        (61, D(2020, 1, 5), 33, D(2019, 7, 1), 1), (62, D(2019, 8, 8), 33, D(2019, 1, 15), 1)
    ]
    assert rows(loyalty.last_purchase_before_membership(s, m)) == [
        (61, D(2019, 6, 10), 32, D(2019, 7, 1), 1), (62, D(2018, 12, 24), 33, D(2019, 1, 15), 1)
    ]
    assert rows(loyalty.spend_before_membership(s, m, p)) == [(61, 3, 54), (62, 1, 50)]
    # User 61 earns 36 / 4 + 30 / 5 + 50 / 10 points, worth 2.5 each.
    assert rows(loyalty.cashback_per_user(s, p, r)) == [(61, 20, 50.0), (62, 16, 40.0), (63, 9, 22.5)]
    assert rows(loyalty.top_points_products(s, p, r)) == [(32, 18, 1)]
    assert rows(loyalty.first_year_points(s, m, p)) == [
        (61, D(2020, 1, 5), 33, D(2019, 7, 1), 25.0), (61, D(2020, 3, 1), 31, D(2019, 7, 1), 6.0),
        (62, D(2019, 8, 8), 33, D(2019, 1, 15), 25.0),
    ]


def test_loyalty_ranks(seeds):
    s, m = seeds["sales"], seeds["memberships"]
    ranked = rows(loyalty.rank_transactions(s), "user_id", "sale_date", "rnk")
    assert [r for u, _, r in ranked if u == 61] == [1, 1, 2, 3, 4]
    labelled = rows(loyalty.rank_member_transactions(s, m), "user_id", "sale_date", "rank_label")
    assert [x for x in labelled if x[2] != "NA"] == [
        (61, D(2020, 1, 5), "2"), (61, D(2020, 3, 1), "1"), (62, D(2019, 8, 8), "2"), (62, D(2021, 5, 5), "1")
    ]
    assert len(labelled) == 10


def test_edge_cases(spark):
    mk = spark.createDataFrame
    dl = mk(
        [
            (1, 1, T(2021, 1, 1, 10, 1, 1), "120 KM", "0", "CANCELLATION "),
            (2, 1, T(2021, 1, 1, 10, 1, 1), "NaN", "soon", "Cancelled by shop"),
            (3, 2, T(2021, 1, 1, 9, 56, 30), "", "1 hour", None),
            (4, 2, T(2021, 1, 1, 9, 57, 10), "7kms", "5 min approx", " Customer Cancellation"),
        ],
        schemas.DELIVERIES,
    )
    ln = mk(
        [
            (1, 7, 1, "NaN", "NaN", T(2021, 1, 1, 10, 0, 59)),
            (2, 7, 1, " ", "NULL", T(2021, 1, 1, 10, 0, 59)),
            (3, 8, 2, "0", "0", T(2021, 1, 1, 10, 0, 0)),
            (4, 8, 2, None, None, T(2021, 1, 1, 10, 0, 0)),
            (5, 9, 2, None, None, None),
        ],
        schemas.ORDER_LINES,
    )
    # "CANCELLATION " is cancelled; "Cancelled by shop" is not, but mentions cancelling;
    # a leading space keeps " Customer Cancellation" from being a cancellation.
    assert rows(delivery.successful_orders_per_driver(dl)) == [(1, 1), (2, 2)]
    assert rows(delivery.driver_success_rate(dl)) == [(1, 0.0), (2, 0.5)]
    speeds = {o: (s, n) for o, _, s, n in rows(delivery.delivery_speed(dl, ln))}
    assert speeds[1] == (None, 1)
    assert speeds[2][0] is None and speeds[4][0] is None and speeds[3][0] is None
    # Minute boundaries: 10:00:59 to 10:01:01 is 1 minute; earlier pickups are negative.
    assert rows(delivery.prep_time_by_order(ln, dl)) == [(1, 1, 1), (2, 1, 1), (3, 1, -4), (4, 1, -3)]
    # -4 and -3 lag minutes for one driver: the mean, -3.5, truncates toward zero.
    assert rows(delivery.avg_pickup_minutes(ln, dl)) == [(1, 1), (2, -3)]
    flags = rows(delivery.customisation_flags(ln), "order_id", "change_status")
    # "NaN" is a real exclusion; a blank exclusion and "NULL" as an extra mean nothing.
    assert flags == [(1, "change"), (2, "no change"), (3, "no change"), (4, "no change"), (5, "no change")]
    # A missing order time has the bracket '-'.
    assert rows(delivery.items_by_hour(ln)) == [("-", 1), ("10-11", 4)]


def test_loyalty_edge_cases(spark):
    mk = spark.createDataFrame
    sales = mk(
        [
            (1, D(2020, 2, 29), 10), (1, D(2021, 2, 28), 10), (1, D(2021, 3, 1), 10),
            (2, D(2020, 1, 1), 11), (2, D(2020, 1, 1), 11), (2, D(2020, 1, 5), 12),
            (3, D(2020, 1, 1), 10), (3, D(2020, 1, 1), 10), (3, D(2020, 1, 1), 10),
            (4, D(2020, 1, 1), 10), (4, D(2020, 1, 1), 11), (4, None, 10),
        ],
        schemas.PURCHASES,
    )
    products = mk([(10, "ten", 7), (11, "eleven", None), (12, "twelve", 4)], schemas.PRODUCTS)
    members = mk([(1, D(2020, 2, 29)), (2, D(2020, 1, 1))], schemas.MEMBERSHIPS)
    rules = mk([(10, 5), (12, 0)], schemas.POINT_RULES)
    # Joined on 29 February: the first year ends on 28 February.
    fy = rows(loyalty.first_year_points(sales, members, products), "user_id", "sale_date")
    assert (1, D(2021, 2, 28)) in fy and (1, D(2021, 3, 1)) not in fy
    # Points come from summed spend: three purchases at 7 with 5 per point give 4.
    ledger = {(u, p): (sp, pts) for u, p, sp, _, pts in rows(loyalty.points_ledger(sales, products, rules))}
    assert ledger[(3, 10)] == (21, 4)
    assert ledger[(2, 11)] == (None, None)
    assert ledger[(2, 12)] == (4, None)
    # A NULL sale date sorts first: user 4's first "day" is its undated purchase.
    assert rows(loyalty.first_purchases(sales).where("user_id = 4")) == [(4, None, 10, 1)]
    # A sale on the joining date is both on-or-after and on-or-before joining.
    assert rows(loyalty.first_purchase_as_member(sales, members).where("user_id = 2"), "sale_date") == [
        (D(2020, 1, 1),), (D(2020, 1, 1),)
    ]
    assert rows(loyalty.last_purchase_before_membership_strict(sales, members)) == []
    # Ties within a date share a rank; member labels skip after ties.
    assert rows(loyalty.rank_transactions(sales).where("user_id = 2"), "sale_date", "rnk") == [
        (D(2020, 1, 1), 1), (D(2020, 1, 1), 1), (D(2020, 1, 5), 2)
    ]
    assert rows(loyalty.rank_member_transactions(sales, members).where("user_id = 2"), "sale_date", "rank_label") == [
        (D(2020, 1, 1), "2"), (D(2020, 1, 1), "2"), (D(2020, 1, 5), "1")
    ]
