"""The stored history of orders: changes only, restarts, repeated and late deliveries. All orders are made up."""

import datetime as dt

import pytest

from basketlens.streaming.history import OrderHistory

JAN, FEB, MAR = dt.date(2025, 1, 31), dt.date(2025, 2, 28), dt.date(2025, 3, 31)


def orders(spark, *rows):
    return spark.createDataFrame(rows, "order_id bigint, order_status string")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_versions_begin_and_end_where_a_status_changes(spark, tmp_path):
    history = OrderHistory(spark, str(tmp_path / "history"))
    assert history.versions().count() == 0
    assert history.take_in(JAN, orders(spark, (1, "Processing"), (1, "Processing"), (2, None), (3, "Shipped"), (None, "Shipped")))
    assert history.take_in(FEB, orders(spark, (1, "Shipped"), (2, None), (4, "Processing")))
    assert history.take_in(MAR, orders(spark, (1, "Processing"), (2, "shipped"), (3, "Shipped"), (4, None)))
    expected = rows_of(spark.createDataFrame([
        (1, "Processing", JAN, FEB), (1, "Shipped", FEB, MAR), (1, "Processing", MAR, None), (2, None, JAN, MAR), (2, "shipped", MAR, None),
        (3, "Shipped", JAN, None), (4, "Processing", FEB, MAR), (4, None, MAR, None)], "a long, b string, c date, d date"))
    assert rows_of(history.versions()) == expected
    assert rows_of(history.as_of(dt.date(2025, 3, 1))) == [(1, "Shipped"), (2, None), (3, "Shipped"), (4, "Processing")]
    # A second time, and in another process, nothing changes.
    again = OrderHistory(spark, str(tmp_path / "history"))
    assert not again.take_in(FEB, orders(spark, (1, "Returned"), (9, "Processing")))
    assert rows_of(again.versions()) == expected


def test_a_stopped_delivery_is_taken_in_anew(spark, tmp_path, monkeypatch):
    history = OrderHistory(spark, str(tmp_path / "history"))
    history.take_in(JAN, orders(spark, (1, "Processing")))
    with monkeypatch.context() as patched:
        # The mark can't be written: the schema of its row is broken.
        patched.setattr("basketlens.streaming.history.MARK", "delivered date")
        with pytest.raises(Exception):
            history.take_in(FEB, orders(spark, (1, "Shipped")))
    assert rows_of(history.versions()) == [(1, "Processing", JAN, None)]
    assert history.take_in(FEB, orders(spark, (1, "Returned")))
    assert rows_of(history.versions()) == [(1, "Processing", JAN, FEB), (1, "Returned", FEB, None)]


def test_a_late_delivery_is_refused_and_an_empty_one_changes_nothing(spark, tmp_path):
    history = OrderHistory(spark, str(tmp_path / "history"))
    history.take_in(JAN, orders(spark, (1, "Processing")))
    history.take_in(MAR, orders(spark))
    assert rows_of(history.versions()) == [(1, "Processing", JAN, None)]
    with pytest.raises(ValueError):
        history.take_in(FEB, orders(spark, (1, "Shipped")))
