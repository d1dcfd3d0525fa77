"""Tests for the shuffle volume and exactness of product co-occurrence counts."""

import random

import pytest

from tests import awkward
from tests.support import assert_matches_sql, measure_shuffle_bytes, write_input
from tillroll.plans.behaviour import cross_sell_job
from tillroll.plans.behaviour_sql import CROSS_SELL_SUGGESTIONS
from tillroll.retail import baskets
from tillroll.sources.tables import read_lines


def write_orders(data_dir, orders):
    """Write a valid line for each stock code of each invoice and return the data directory."""
    items = [(invoice, code) for invoice, codes in orders.items() for code in codes]
    rows = [
        awkward.line(n, invoice=invoice_id, stock_code=sku)
        for n, (invoice_id, sku) in enumerate(items)
    ]
    return write_input(data_dir, "invoice_lines", rows)


@pytest.fixture
def shuffled_per_line(spark, tmp_path):
    """Provide a function that verifies the cross-sell output and returns shuffle bytes per line."""

    def measure(orders):
        data_dir = write_orders(tmp_path, orders)
        output_dir = str(tmp_path / "out")
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: cross_sell_job(spark, data_dir, output_dir)
        )
        assert_matches_sql(
            spark.read.parquet(f"{output_dir}/cross_sell"),
            data_dir,
            CROSS_SELL_SUGGESTIONS,
        )
        return shuffle_bytes / sum(map(len, orders.values()))

    return measure


def test_baskets_are_not_shuffled_per_frequent_product(shuffled_per_line):
    rng = random.Random(0)
    codes = [str(n) for n in range(60)]
    orders = {str(invoice): rng.sample(codes, 30) for invoice in range(3000)}
    assert 0 < shuffled_per_line(orders) < 35


def test_invoice_lines_are_shuffled_only_once(shuffled_per_line):
    rng = random.Random(0)
    codes = [str(n) for n in range(20)]
    orders = {str(invoice): rng.sample(codes, 10) for invoice in range(9000)}
    assert 0 < shuffled_per_line(orders) < 15


@pytest.mark.usefixtures("as_if_large")
def test_duplicate_lines_do_not_make_a_basket_oversized(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(baskets, "HUGE_BASKET_PRODUCTS", 4)
    orders = {
        "long": ["a", "b", None] * 50,
        "huge": list("abcdee"),
        "short": list("aac"),
    }
    data_dir = write_orders(tmp_path, orders)
    lines_df, sizes_df = baskets._get_lines_and_basket_sizes(
        read_lines(spark, data_dir)
    )
    assert dict(sizes_df.collect()) == {"long": 2, "huge": 5, "short": 3}
    assert lines_df.count() == 10
    assert_matches_sql(
        cross_sell_job(spark, data_dir), data_dir, CROSS_SELL_SUGGESTIONS
    )


@pytest.mark.parametrize(
    ("every", "huge_from"), [(1, 12), (2, 12), (3, 1000), (None, 12)]
)
def test_suggestions_are_independent_of_frequent_product_selection(
    spark, tmp_path, monkeypatch, every, huge_from
):
    frequent_products = list(range(1, 60, every)) if every else []
    monkeypatch.setattr(baskets, "_staples", lambda *_: frequent_products)
    monkeypatch.setattr(baskets, "HUGE_BASKET_PRODUCTS", huge_from)
    rng = random.Random(0)
    codes = [None, "", *map(str, range(40))]
    orders = {str(invoice): rng.choices(codes[:30], k=6) for invoice in range(25)}
    orders |= {
        "huge": codes[:25] * 2,
        "vast": codes[15:],
        "alone": ["x", "x"],
        "blank": [None],
    }
    data_dir = write_orders(tmp_path, {**orders, None: codes, "": codes[:4]})
    assert_matches_sql(
        cross_sell_job(spark, data_dir), data_dir, CROSS_SELL_SUGGESTIONS
    )
