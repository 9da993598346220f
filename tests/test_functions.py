"""Column functions and operators on small, odd inputs built here.

All rows and texts in this module are made up for the tests.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dabba.functions import cleaning, dates
from dabba.operators import ranking, temporal
from dabba.plans import delivery, loading, loyalty
from dabba.sources import schemas
from dabba.sources.partials import compact_partials, latest_snapshot, pending_batches, read_partials
from dabba.sources.tables import conform, read_table
from dabba.sources.writers import (
    append_batch,
    compact_earliest,
    merge_earliest,
    publish_version,
    read_batches,
    read_earliest,
    read_version,
)

T = dt.datetime
D = dt.date


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def evaluate(spark, expr, values, dtype="string"):
    return [r[0] for r in one_column(spark, values, dtype).select(expr(F.col("v"))).collect()]


def test_distance_parsing(spark):
    values = ["20km", "13.4 km", "23.4", "10 KM", "7kms", "NaN", "", "unknown", "7 s", None, "120 KM", " 5.5km ", "1e2", ".5"]
    got = evaluate(spark, cleaning.parse_distance_km, values)
    as_float = [None if g is None else float(g) for g in got]
    assert as_float == [20.0, 13.4, 23.4, 10.0, None, None, None, None, None, None, 120.0, 5.5, None, 0.5]


def test_duration_parsing(spark):
    values = ["32 minutes", "20 mins", "40", "15 minute", "0", "soon", "1 hour", "NaN", "", None, " 25", "5MIN",
              "5 min approx", "-"]
    got = evaluate(spark, cleaning.parse_duration_minutes, values)
    assert got == [32, 20, 40, 15, 0, None, None, None, None, None, 25, 5, 5, None]


def test_cancellation_tests(spark):
    values = ["Cancellation", "CANCELLATION ", "customer cancellation", " Customer Cancellation", "Cancelled by shop",
              "", "NaN", None, "Cancellation  "]
    assert evaluate(spark, cleaning.is_cancelled, values) == [True, True, True, False, False, False, False, False, True]
    assert evaluate(spark, cleaning.mentions_cancellation, values) == [True, True, True, True, True, False, False, False, True]


def test_missing_spellings(spark):
    values = [None, "", " ", "0", "NaN", "NULL", "nan ", "null", "4", "2, 6"]
    assert evaluate(spark, cleaning.clean_exclusions, values) == [None, None, None, None, "NaN", "NULL", "nan ", "null", "4", "2, 6"]
    assert evaluate(spark, cleaning.clean_extras, values) == [None, None, None, None, None, None, None, None, "4", "2, 6"]


def test_id_lists(spark):
    values = ["2, 6", " 4,26,32 ,", "NaN", "0", "1,1,2", "lunch 2 please", None, "", "007,7"]
    got = evaluate(spark, lambda c: F.array_sort(cleaning.id_list(c)), values)
    assert got == [[2, 6], [4, 26, 32], [], [], [1, 2], [], None, [], [7]]
    digits = evaluate(spark, lambda c: F.array_sort(cleaning.id_list(c, positive_only=False)), ["0,3", "00"])
    assert digits == [[0, 3], [0]]


def test_unit_position(spark):
    assert evaluate(spark, cleaning.unit_position, ["32 minutes", "40", "", None, "25Mins"]) == [4, 0, 0, None, 3]


def test_minutes_and_brackets(spark):
    df = spark.createDataFrame(
        [(T(2021, 1, 1, 10, 0, 59), T(2021, 1, 1, 10, 1, 1)), (T(2021, 1, 1, 10, 0, 0), T(2021, 1, 1, 9, 56, 30)),
         (T(2021, 3, 28, 1, 59, 0), T(2021, 3, 28, 3, 1, 0)), (None, T(2021, 1, 1))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    got = [r[0] for r in df.select(dates.minutes_crossed("a", "b")).collect()]
    assert got == [1, -4, 62, None]
    brackets = [r[0] for r in df.select(dates.hour_bracket("a")).collect()]
    assert brackets == ["10-11", "10-11", "1-2", "-"]
    names = [r[0] for r in df.select(dates.weekday_name("b")).collect()]
    assert names == ["Friday", "Friday", "Sunday", "Friday"]


def test_month_first_dates(spark):
    values = ["05-02-2014", " 11-23-2015 ", "05 -  02-2014", "02-29-2020", "02-29-2021", "00-00-0000", "13-01-2020",
              "2020-01-13", "unknown", "", None, "5-2-2014"]
    got = evaluate(spark, dates.parse_mdy, values)
    assert got == [D(2014, 5, 2), D(2015, 11, 23), D(2014, 5, 2), D(2020, 2, 29), None, None, None, None, None, None,
                   None, None]
    stamps = evaluate(spark, dates.parse_mdy_timestamp, ["01-01-2021  18:05:02", "02-30-2021 10:00:00", None])
    assert stamps == [T(2021, 1, 1, 18, 5, 2), None, None]


def test_ranks_match_brute_force_with_a_hot_key(spark):
    # Made-up purchases: user 1 holds about a third of all rows.
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        user = 1 if i % 3 == 0 else rng.randint(2, 60)
        day = None if rng.random() < 0.02 else D(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 40))
        rows.append((user, day, rng.randint(1, 5)))
    df = spark.createDataFrame(rows, schemas.PURCHASES).repartition(6)
    got_dense = sorted(map(tuple, ranking.rank_within(df, ["user_id"], "sale_date", method="dense").collect()), key=str)
    got_rank = sorted(
        map(tuple, ranking.rank_within(df, ["user_id"], "sale_date", method="rank", ascending=False).collect()), key=str
    )

    def key_asc(d):
        return (0, D.min) if d is None else (1, d)

    expected_dense, expected_rank = [], []
    for user in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == user]
        distinct = sorted({r[1] for r in mine}, key=key_asc)
        for r in mine:
            expected_dense.append((*r, distinct.index(r[1]) + 1))
            # Descending, NULL dates last.
            later = sum(1 for o in mine if o[1] is not None and (r[1] is None or o[1] > r[1]))
            expected_rank.append((*r, later + 1))
    assert got_dense == sorted(expected_dense, key=str)
    assert got_rank == sorted(expected_rank, key=str)

    firsts = sorted(map(tuple, ranking.first_per_group(df, ["user_id"], "sale_date").collect()), key=str)
    expected_first = [r for r in rows if r[2] is not None and
                      key_asc(r[1]) == min(key_asc(o[1]) for o in rows if o[0] == r[0])]
    assert firsts == sorted(expected_first, key=str)
    top2 = ranking.top_per_group(df.where("sale_date IS NOT NULL"), ["user_id"], "sale_date", 2, method="dense")
    assert top2.agg(F.max("rnk")).first()[0] == 2


def test_top_with_ties_and_most_frequent(spark):
    df = spark.createDataFrame([(1, 5), (2, 7), (3, 7), (4, None), (5, 6)], "id bigint, v bigint")
    assert sorted(r["id"] for r in ranking.top_with_ties(df, "v", 1).collect()) == [2, 3]
    ranked = ranking.rank_among(ranking.top_with_ties(df, "v", 3), "v")
    assert sorted((r["id"], r["rnk"]) for r in ranked.collect()) == [(2, 1), (3, 1), (5, 3)]
    nulls = spark.createDataFrame([(1, None), (2, None)], "id bigint, v bigint")
    assert ranking.top_with_ties(nulls, "v", 1).count() == 2
    ties = spark.createDataFrame([(9,), (4,), (9,), (4,), (None,), (None,), (None,)], "p bigint")
    assert ties.where(F.col("p") == ranking.most_frequent(ties, "p")).first()["p"] == 4


def test_time_relative_joins(spark):
    events = spark.createDataFrame(
        [(1, D(2020, 1, 1)), (1, D(2020, 1, 5)), (1, D(2020, 1, 5)), (1, D(2019, 12, 1)), (2, D(2020, 1, 1)), (None, D(2020, 1, 1))],
        "k bigint, t date",
    )
    anchors = spark.createDataFrame([(1, D(2020, 1, 2)), (2, None)], "k bigint, a date")
    fwd = temporal.nearest_events(events, anchors, "k", "t", "a", direction="forward")
    assert sorted(map(tuple, fwd.collect())) == [(1, D(2020, 1, 5), D(2020, 1, 2))] * 2
    back = temporal.nearest_events(events, anchors, "k", "t", "a", direction="backward")
    assert sorted(map(tuple, back.collect())) == [(1, D(2020, 1, 1), D(2020, 1, 2))]
    left = temporal.join_relative(events, anchors, "k", "t", "a", side="after", how="left")
    assert left.count() == events.count()


def test_load_round_trip(spark, odd, tmp_path):
    out = str(tmp_path / "loaded")
    summary = {r["table_name"]: r["n_rows"] for r in loading.load_delivery_tables(spark, odd, out).collect()}
    for name, schema in schemas.DELIVERY_TABLES.items():
        source = read_table(spark, odd, name)
        written = spark.read.parquet(f"{out}/{name}")
        assert written.schema == schema
        assert summary[name] == source.count()
        assert written.exceptAll(source).count() == 0 and source.exceptAll(written).count() == 0
    # A second run replaces the tables with the same rows.
    again = {r["table_name"]: r["n_rows"] for r in loading.load_delivery_tables(spark, odd, out).collect()}
    assert again == summary


def test_batch_append_and_merge(spark, tmp_path):
    rows = [(1, 10, 100, "", "", T(2021, 1, 1)), (1, 10, 100, "", "", T(2021, 1, 1)), (2, 11, None, None, "x", None)]
    batch = spark.createDataFrame(rows, schemas.ORDER_LINES)
    target = str(tmp_path / "lines")
    append_batch(batch, target, "a")
    append_batch(batch, target, "b")
    append_batch(batch, target, "a")
    assert read_batches(spark, target, schemas.ORDER_LINES).count() == 6
    members = str(tmp_path / "members")
    b1 = spark.createDataFrame([(1, D(2020, 5, 1)), (2, None)], schemas.MEMBERSHIPS)
    b2 = spark.createDataFrame([(1, D(2020, 1, 1)), (2, D(2021, 1, 1)), (3, None), (1, None)], schemas.MEMBERSHIPS)
    merge_earliest(spark, members, b1, "user_id", "member_since")
    merge_earliest(spark, members, b2, "user_id", "member_since")
    expected = [(1, D(2020, 1, 1)), (2, D(2021, 1, 1)), (3, None)]
    assert sorted(map(tuple, read_earliest(spark, members, schemas.MEMBERSHIPS, "user_id", "member_since").collect())) == expected
    compact_earliest(spark, members, schemas.MEMBERSHIPS, "user_id", "member_since", min_batches=1)
    # Resubmitting a batch, after compaction, changes nothing.
    merge_earliest(spark, members, b1, "user_id", "member_since")
    merge_earliest(spark, members, b2, "user_id", "member_since", batch_id=1)
    assert sorted(map(tuple, read_earliest(spark, members, schemas.MEMBERSHIPS, "user_id", "member_since").collect())) == expected


def test_points_need_summed_spend(spark):
    sales = spark.createDataFrame([(1, D(2020, 1, 1), 10)] * 3, schemas.PURCHASES)
    products = spark.createDataFrame([(10, "ten", 7)], schemas.PRODUCTS)
    rules = spark.createDataFrame([(10, 5)], schemas.POINT_RULES)
    assert loyalty.cashback_per_user(sales, products, rules).first()["points"] == 4


@pytest.mark.parametrize("value", ["12", "12.5", ".5", "12."])
def test_plain_decimal_pattern(spark, value):
    assert evaluate(spark, cleaning.parse_distance_km, [value])[0] is not None


def test_conform_casts_and_refuses_bad_values(spark):
    raw = spark.createDataFrame([("7", "2021-01-01")], "driver_id string, registered_on string")
    typed = conform(raw, schemas.DRIVERS)
    assert typed.schema == schemas.DRIVERS
    assert typed.first()["driver_id"] == 7
    bad = spark.createDataFrame([("seven", "2021-01-01")], "driver_id string, registered_on string")
    with pytest.raises(Exception):
        conform(bad, schemas.DRIVERS).collect()


def test_command_line_runner(spark, sf0001, tmp_path, capsys):
    from dabba.__main__ import main

    out = str(tmp_path / "top")
    assert main(["top_selling_products", sf0001, "--out", out]) == 0
    assert "rows written" in capsys.readouterr().out
    assert spark.read.parquet(out).count() >= 10
    assert main(["total_items", sf0001, "--show", "1"]) == 0
    assert "n_items" in capsys.readouterr().out


def test_partial_tables_fold_snapshots_and_newer_batches(spark, tmp_path):
    schema = StructType([StructField("k", LongType()), StructField("n", LongType())])
    table = str(tmp_path / "counts")

    def write(batch_id, rows):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{table}/partials/batch_id={batch_id}")

    def fold(parts):
        return parts.groupBy("k").agg(F.sum("n").alias("n"))

    def current():
        return sorted(map(tuple, fold(read_partials(spark, table, schema)).collect()))

    assert read_partials(spark, table, schema).count() == 0
    write(0, [(1, 2), (2, 1)])
    write(1, [(1, 3)])
    write(1, [(1, 3)])  # a replayed batch overwrites itself
    assert current() == [(1, 5), (2, 1)]
    assert pending_batches(spark, table, schema) == 2
    assert compact_partials(spark, table, schema, fold) == 1
    assert latest_snapshot(spark, table) == 1 and pending_batches(spark, table, schema) == 0
    write(2, [(2, 4), (3, 1)])
    assert current() == [(1, 5), (2, 5), (3, 1)]
    assert compact_partials(spark, table, schema, fold) == 2
    assert compact_partials(spark, table, schema, fold) is None
    assert current() == [(1, 5), (2, 5), (3, 1)]


def test_resubmitted_batch_is_left_alone(spark, tmp_path):
    """A committed batch is not rewritten; one that a stop left unfinished is."""
    target = tmp_path / "lines"
    one = spark.createDataFrame([(1, 10, 100, "", "", None)], schemas.ORDER_LINES)
    append_batch(one, str(target), "a")
    files = {f.name: f.stat().st_mtime_ns for f in (target / "batch_id=a").iterdir()}
    append_batch(one, str(target), "a")
    assert {f.name: f.stat().st_mtime_ns for f in (target / "batch_id=a").iterdir()} == files
    (target / "batch_id=a" / "_SUCCESS").unlink()
    append_batch(one, str(target), "a")
    assert read_batches(spark, str(target), schemas.ORDER_LINES).count() == 1


def test_published_versions(spark, tmp_path):
    path = str(tmp_path / "result")
    with pytest.raises(ValueError, match="no version"):
        read_version(spark, path)
    first = publish_version(spark.range(3), path)
    publish_version(spark.range(5), path)
    assert first.count() == 3 and read_version(spark, path).count() == 5


@pytest.mark.parametrize("change", ["missing", "renamed", "retyped", "added"])
def test_loads_refuse_tables_without_their_declared_schema(spark, odd, tmp_path, change):
    for load, tables, name, column in (
        (loading.load_delivery_tables, schemas.DELIVERY_TABLES, "deliveries", "pickup_ts"),
        (loading.load_loyalty_tables, schemas.LOYALTY_TABLES, "products", "price"),
    ):
        source = tmp_path / name
        for table in tables:
            df = spark.read.parquet(f"{odd}/{table}.parquet").limit(5)
            if table == name:
                df = {
                    "missing": lambda: df.drop(column),
                    "renamed": lambda: df.withColumnRenamed(column, "other"),
                    "retyped": lambda: df.withColumn(column, F.col(column).cast("string")),
                    "added": lambda: df.withColumn("other", F.lit(1)),
                }[change]()
            df.write.parquet(f"{source}/{table}.parquet")
        with pytest.raises(ValueError, match=f"{name} does not have its declared schema"):
            load(spark, str(source), str(tmp_path / "out"))


def test_distances_keep_all_their_digits(spark):
    at = T(2021, 1, 1, 10)
    lines = spark.createDataFrame([(1, 7, 1, None, None, at)], schemas.ORDER_LINES)
    deliveries = spark.createDataFrame([(1, 5, at, "12.345 km", "10", None)], schemas.DELIVERIES)
    assert delivery.avg_distance_per_customer(lines, deliveries).first()["avg_km"] == 12.345
    assert delivery.delivery_speed(deliveries, lines).first()["km_per_minute"] == 12.345 / 10


def test_quarantine_tables_hold_what_does_not_parse(spark, tmp_path):
    at = T(2021, 1, 1, 10)
    good, bad = (1, 5, at, "3 km", "10 mins", None), (2, 5, at, "far", "1 hour", None)
    none = (3, 5, None, None, None, "Cancellation")
    cleaned = loading.clean_deliveries(spark, spark.createDataFrame([good, bad, none], schemas.DELIVERIES), str(tmp_path))
    assert cleaned.count() == 3
    assert list(map(tuple, spark.read.parquet(f"{tmp_path}/deliveries_quarantine").collect())) == [bad]
    users = spark.createDataFrame([(1, "02-29-2020"), (2, "02-29-2021"), (3, None)], schemas.APP_USERS)
    loading.parse_user_signups(spark, users, str(tmp_path))
    aside = spark.read.parquet(f"{tmp_path}/app_users_quarantine").select("user_id", "signed_up_on")
    assert sorted(map(tuple, aside.collect())) == [(2, "02-29-2021"), (3, None)]
