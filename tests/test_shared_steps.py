"""All answers of one run: steps they have in common are computed once, results stay those of each answer alone."""

import datetime as dt

import pytest

from dabba import jobs
from dabba.operators.temporal import nearest_events
from dabba.plans import loading
from dabba.sources import schemas


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up tables with NULL keys, dates and texts, unknown and repeated ids, and repeated rows."""
    day = lambda n: None if n is None else dt.date(2021, 1, 1) + dt.timedelta(days=n)
    moment = lambda n: None if n is None else dt.datetime(2021, 1, 1, 18, 15, 34) + dt.timedelta(minutes=n)
    rows = {
        "order_lines": [
            (o, c, i, exc, ext, moment(m))
            for o, c, i, exc, ext, m in [
                (1, 1, 1, "", "2, 6", 0), (1, 1, 1, "", "2, 6", 0), (1, 1, 2, "4", "nan", 1), (2, 1, None, "0", None, 50),
                (3, 2, 9, "4", "1", 70), (3, None, 1, None, "NULL", None), (4, 3, 2, None, None, 90), (None, 3, 1, "4", "1", 95),
            ]
        ],
        "deliveries": [
            (o, d, moment(m), distance, duration, text)
            for o, d, m, distance, duration, text in [
                (1, 1, 12, "20km", "32 minutes", None), (1, 1, 12, "20km", "32 minutes", None), (1, 2, 9, "13.4", "20 mins", ""),
                (2, None, 60, None, "soon", "NaN"), (3, 2, 99, "far", "0", None), (4, 3, None, None, None, "Customer Cancellation"),
                (None, 1, 5, "5 km", "15", None), (8, 1, 5, "5 km", "15", "Cancellation "),
            ]
        ],
        "menu": [(1, "dal"), (2, " Rice"), (2, "rice"), (None, "none")],
        "purchases": [
            (u, day(n), p)
            for u, n, p in [
                (1, 0, 1), (1, 0, 1), (1, 5, 2), (1, None, 1), (1, 9, None), (1, 400, 3), (2, 3, 2), (2, 3, 9), (2, 10, 4),
                (2, 10, 4), (3, None, None), (None, 2, 1), (None, None, 3), (4, 7, 3), (5, 8, 4), (5, 8, 1), (5, 6, 1),
            ]
        ],
        "memberships": [(1, day(5)), (2, day(3)), (3, day(1)), (4, None), (None, day(0)), (5, day(7))],
        "products": [(1, "a", 10), (2, "b", 25), (2, "b", 30), (3, "c", None), (4, "d", 7), (None, "e", 5)],
        "point_rules": [(1, 5), (2, 2), (2, 10), (4, 0), (None, 1)],
    }
    path = tmp_path_factory.mktemp("shared")
    for name, schema in schemas.ALL_TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_repeated_anchor_repeats_its_events(spark):
    events = spark.createDataFrame([(1, 3, "a"), (1, 5, "b"), (1, 5, "b"), (1, 9, "c"), (None, 5, "d")], "k long, t long, v string")
    anchors = spark.createDataFrame([(1, 4), (1, 4), (1, 7), (None, 1)], "k long, a long")
    found = nearest_events(events, anchors, "k", "t", "a", direction="forward")
    assert sorted(map(tuple, found.collect())) == [(1, 5, "b", 4)] * 4


@pytest.mark.parametrize(
    "job,sharing",
    [
        (
            "loyalty_answers",
            {
                "visit_days", "favourite_products", "first_purchase_as_member", "last_purchase_before_membership",
                "spend_before_membership", "cashback_per_user", "top_points_products", "first_year_points",
                "rank_transactions", "rank_member_transactions",
            },
        ),
        (
            "delivery_answers",
            {
                "items_per_order", "delivered_items_by_type", "largest_delivered_orders", "changes_per_customer",
                "exclusions_and_extras", "avg_pickup_minutes", "prep_time_by_order", "avg_distance_per_customer", "delivery_speed",
            },
        ),
    ],
)
def test_common_steps_are_computed_once(spark, folder, tmp_path, monkeypatch, job, sharing):
    plans = {}

    def publish(spark, answers, out_dir):
        plans.update({name: build()._jdf.queryExecution().optimizedPlan().toString() for name, build in answers.items()})

    monkeypatch.setattr(loading, "publish_answers", publish)
    getattr(jobs, job)(spark, folder, str(tmp_path))
    assert {name for name, plan in plans.items() if "InMemoryRelation" in plan} == sharing
    # Nothing is kept after the run.
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
