"""Sales trends against answers worked out by hand on a few invented purchases."""

import datetime as dt

import pytest

from dabba.plans import trends
from dabba.sources import schemas

D = dt.date


@pytest.fixture(scope="module")
def sales(spark):
    rows = [
        (1, D(2020, 1, 5), 10),
        (1, D(2020, 1, 5), 10),
        (1, D(2020, 2, 4), 20),
        (1, D(2020, 3, 5), 99),
        (2, D(2021, 1, 1), 30),
        (2, None, 20),
        (None, D(2020, 1, 31), 10),
    ]
    return spark.createDataFrame(rows, schemas.PURCHASES)


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame([(10, "tea", 5), (20, "rice", 8), (30, "dal", None), (40, "unsold", 1)], schemas.PRODUCTS)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_mean_price_leaves_out_unknown_and_unpriced_products(sales, products):
    assert rows(trends.avg_purchase_value(sales, products)) == sorted([(1, 6.0), (2, 8.0), (None, 5.0)], key=repr)


def test_labels_keep_inner_spaces_and_accents(spark):
    menu = spark.createDataFrame([(1, "  Rôll  straße "), (2, None), (3, "")], schemas.MENU)
    assert rows(trends.format_item_names(menu)) == [(1, "RÔLL  STRASSE"), (2, None), (3, "")]


def test_revenue_per_month_of_sale(sales, products):
    expected = [(2020, 1, 3, 15), (2020, 2, 1, 8), (2021, 1, 1, None), (None, None, 1, 8)]
    assert rows(trends.revenue_trend(sales, products)) == sorted(expected, key=repr)


def test_best_sellers_keep_ties(sales, products):
    best = [(10, "tea", 3, 15, 1), (20, "rice", 2, 16, 2)]
    assert rows(trends.top_selling_products(sales, products, k=2)) == best
    tied = sales.where("product_id <> 10 OR user_id IS NULL")
    assert rows(trends.top_selling_products(tied, products, k=2)) == [(10, "tea", 1, 5, 2), (20, "rice", 2, 16, 1), (30, "dal", 1, None, 2)]


def test_days_between_purchase_days(sales):
    assert rows(trends.order_frequency(sales)) == sorted([(1, 4, 3, 30.0), (2, 2, 1, None), (None, 1, 1, None)], key=repr)
