"""Small made-up histories with results worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from funnelscope.operators import customer_paths as paths

TIMES = ("product_view_at", "add_to_cart_at", "checkout_at", "purchase_at", "signup_date")
COLUMNS = ("event_seq", "customer_id", *TIMES, "sales_rep", "acquisition", "country", "final_price")
SCHEMA = "event_seq long, customer_id long, " + ", ".join(f"{c} string" for c in COLUMNS[2:10]) + ", final_price double"


@pytest.fixture(scope="module")
def history(spark):
    def build(*events):
        rows = [tuple({"event_seq": i, **e}.get(c) for c in COLUMNS) for i, e in enumerate(events)]
        return spark.createDataFrame(rows, SCHEMA).withColumns({c: F.col(c).cast("timestamp_ntz") for c in TIMES}).repartition(3)

    return build


def event(customer, **values):
    return {"customer_id": customer, **values}


def test_visits(history):
    events = history(
        event(1, product_view_at="2024-01-01 10:00:00"),
        event(1, purchase_at="2024-01-02 10:00:00", final_price=5.5),  # 24 hours later: the same visit
        event(1, add_to_cart_at="2024-01-03 10:00:01"),  # a second more: a new one
        event(1, signup_date="2024-01-03 10:00:00"),
        event(None, product_view_at="2024-01-01 10:00:00"),
    )
    found = paths.customer_sessions(events).select("customer_id", F.col("session_start").cast("string"), "events", "furthest_stage", "revenue")
    assert sorted(map(tuple, found.collect())) == [(1, "2024-01-01 10:00:00", 2, "purchase", 5.5), (1, "2024-01-03 10:00:01", 1, "cart", 0.0)]


def test_stages_in_order(history):
    events = history(
        # The first view is too early for a day; the second one is followed by all stages within it.
        event(1, product_view_at="2024-01-01 00:00:00"), event(1, product_view_at="2024-02-01 00:00:00"), event(1, add_to_cart_at="2024-02-01 00:00:00"),
        event(1, checkout_at="2024-02-01 12:00:00"), event(1, purchase_at="2024-02-02 00:00:00"),
        # The cart comes before the view, and the next one after eight days.
        event(2, add_to_cart_at="2024-01-01 00:00:00"), event(2, product_view_at="2024-01-02 00:00:00"), event(2, add_to_cart_at="2024-01-10 00:00:00"),
        event(3, add_to_cart_at="2024-01-01 00:00:00"),
    )
    found = {(r.window_days, r.stage): (r.customers, r.conversion_pct) for r in paths.time_ordered_funnel(events).collect()}
    assert found[1, "Product_View"] == (2, 100.0) and found[1, "Add_to_Cart"] == found[7, "Purchase"] == (1, 50.0)
    assert found[30, "Add_to_Cart"] == (2, 100.0) and found[30, "Purchase"] == (1, 50.0) and len(found) == 12
    assert {tuple(r)[2:] for r in paths.time_ordered_funnel(history()).collect()} == {(0, None)}


def test_open_customers_count_while_they_are_watched(history):
    view = lambda customer, day: event(customer, product_view_at=f"2024-01-{day:02} 00:00:00", acquisition="Paid")
    events = history(
        view(1, 1), event(1, purchase_at="2024-01-02 12:00:00"),  # after 1 day
        view(2, 1), event(2, purchase_at="2024-01-04 00:00:00"),  # after 3 days
        view(3, 9), event(3, purchase_at="2024-01-08 00:00:00"),  # bought before: open for 2 days
        view(4, 1), event(4, purchase_at="2024-01-12 00:00:00"),  # not yet bought: open for 10 days
    )
    found = [tuple(r) for r in paths.time_to_purchase_curve(events, "2024-01-11 00:00:00").orderBy("day").collect()]
    assert [r[:4] for r in found] == [("Paid", 1, 4, 1), ("Paid", 3, 2, 1)]
    assert [r[4] for r in found] == pytest.approx([25.0, 62.5])  # 1 - 3/4, then 1 - 3/4 * 1/2


def test_attributes_in_force(history):
    events = history(
        event(1, signup_date="2023-12-01 00:00:00", country="KE", sales_rep="Ann"),
        event(1, product_view_at="2024-01-05 09:00:00", sales_rep="Bob"),
        event(1, purchase_at="2024-01-05 10:00:00", final_price=1.0, acquisition="Paid"),
        event(1, product_view_at="2024-01-05 10:00:00", sales_rep="Cem"),  # the same moment, a higher number
        event(1, product_view_at="2024-01-05 11:00:00", sales_rep="Dee", country="US"),
        event(1, purchase_at="2024-03-01 00:00:00", final_price=2.0),
        event(2, purchase_at="2024-03-01 00:00:00"),
    )
    found = paths.purchase_attributes_as_of(events).select("event_seq", "final_price", "sales_rep", "acquisition", "country").orderBy("event_seq")
    assert list(map(tuple, found.collect())) == [(2, 1.0, "Cem", "Paid", "KE"), (5, 2.0, "Dee", "Paid", "US"), (6, None, None, None, None)]


def test_attributes_in_force_of_odd_events(history):
    events = history(
        event(1, purchase_at="2024-01-05 10:00:00", product_view_at="2024-01-05 11:00:00", sales_rep="Ann"),  # its own time is later
        event(1, event_seq=7, purchase_at="2024-01-06 10:00:00", sales_rep="Bob"), event(1, event_seq=7, purchase_at="2024-01-06 10:00:00", sales_rep="Bob"),
        event(1, sales_rep="Cem", country="KE"),  # no time: supplies nothing
        event(None, purchase_at="2024-01-07 10:00:00", sales_rep="Dee"),
        event(2, signup_date="2024-01-07 10:00:00", country=""), event(2, purchase_at="2024-01-07 10:00:00"),
    )
    found = paths.purchase_attributes_as_of(events).select("event_seq", "sales_rep", "country").orderBy("event_seq")
    assert list(map(tuple, found.collect())) == [(0, None, None), (6, None, ""), (7, "Bob", None), (7, "Bob", None)]
    assert paths.purchase_attributes_as_of(history()).collect() == []


def test_attributes_in_force_read_events_once(spark, history, tmp_path, capsys):
    history(event(1, purchase_at="2024-01-05 10:00:00", sales_rep="Ann")).write.parquet(f"{tmp_path}/events")
    found = paths.purchase_attributes_as_of(spark.read.parquet(f"{tmp_path}/events"))
    found.explain()
    assert capsys.readouterr().out.count("FileScan") <= 1
    assert [r["sales_rep"] for r in found.collect()] == ["Ann"]
