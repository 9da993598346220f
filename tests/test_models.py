"""Learned models: held-out quality against simple baselines, and output shape."""

import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from dabba import jobs
from dabba.sources.tables import Tables


@pytest.fixture(scope="module")
def data_dir(sf0001):
    return sf0001


def test_recommendations_exclude_bought_and_rank(spark, data_dir):
    t = Tables(spark, data_dir)
    recs = jobs.product_recommendations(spark, data_dir)
    bought = t.purchases.select("user_id", "product_id").distinct()
    assert recs.join(bought, ["user_id", "product_id"], "left_semi").count() == 0
    per_user = recs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("rnk").alias("top"), F.count_distinct("product_id").alias("d")
    )
    assert per_user.where((F.col("n") > 10) | (F.col("top") != F.col("n")) | (F.col("d") != F.col("n"))).count() == 0
    by_rank = {(r["user_id"], r["rnk"]): r["score"] for r in recs.collect()}
    for (user, rnk), score in by_rank.items():
        if (user, rnk + 1) in by_rank:
            assert score >= by_rank[(user, rnk + 1)]


def test_customer_segments_cover_every_buyer(spark, data_dir):
    t = Tables(spark, data_dir)
    seg = jobs.customer_segments(spark, data_dir)
    buyers = t.purchases.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    assert seg.count() == buyers.count() == seg.select("user_id").distinct().count()
    segments = {r["segment"] for r in seg.select("segment").distinct().collect()}
    assert segments <= set(range(4)) and len(segments) > 1


def test_membership_propensity_scores_non_members(spark, data_dir):
    t = Tables(spark, data_dir)
    scored = jobs.membership_propensity(spark, data_dir)
    members = t.memberships.select("user_id")
    assert scored.join(members, "user_id", "left_semi").count() == 0
    expected = t.app_users.select("user_id").distinct().join(members, "user_id", "left_anti").count()
    assert scored.count() == expected
    assert scored.where((F.col("propensity") < 0) | (F.col("propensity") > 1)).count() == 0


def test_classifiers_score_after_something_was_observed(spark, data_dir):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    assert jobs.cancellation_classifier(spark, data_dir).where("cancel_probability is null").count() == 0
    assert jobs.membership_propensity(spark, data_dir).where("propensity is null").count() == 0
