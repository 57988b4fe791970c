"""Saved requests whose bounds fall exactly on order times."""

from __future__ import annotations

import datetime as dt

from funnelscope.plans import requests

JOURNEYS = "order_date timestamp_ntz, deal_status string, country string, sales_rep string, acquisition string, product_view_at timestamp_ntz, add_to_cart_at timestamp_ntz, checkout_at timestamp_ntz, purchase_at timestamp_ntz, final_price double, discount double"
REQUESTS = "request_id long, date_preset string, custom_start date, custom_end date, deal_status string, country string, sales_rep string, acquisition string"


def _journey(time: str, price: float, country: str | None = "US"):
    at = dt.datetime.fromisoformat(time)
    return (at, "Won", country, "Ann", "Paid", at, at, at, at, price, 0.0)


def test_bounds_are_inclusive_to_the_second(spark):
    journeys = spark.createDataFrame(
        [
            _journey("2024-03-31 10:00:00", 1.0),  # the latest: its time of day begins the preset windows
            _journey("2024-03-01 10:00:00", 2.0),  # 30 days before, to the second
            _journey("2024-03-01 09:59:59", 4.0),
            _journey("2024-03-02 00:00:00", 8.0, None),
            _journey("2024-03-02 00:00:01", 16.0),
            _journey("2023-12-31 23:59:59", 32.0),
            _journey("2024-01-01 00:00:00", 64.0, "DE"),
        ],
        JOURNEYS,
    )
    first, second = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    asked = spark.createDataFrame(
        [
            (1, "Last 30 Days", None, None, "All", "All", "All", "All"),
            (2, "Custom", first, second, None, None, None, None),
            (3, "Year to Date", None, None, "All", "All", "All", "All"),
            (4, "All Time", None, None, "Won", "US", "Ann", "Paid"),
            (5, "Custom", second, first, "All", "All", "All", "All"),
            (6, "Custom", first, None, "All", "DE", "All", "All"),
            (7, "no such preset", None, None, "All", "All", "All", "All"),
        ],
        REQUESTS,
    )
    found = requests.dashboard_request_reports(asked, journeys)
    assert {r["request_id"]: (r["journeys"], r["revenue"]) for r in found.collect()} == {
        1: (4, 27.0), 2: (3, 14.0), 3: (6, 95.0), 4: (5, 55.0), 5: (0, 0.0), 6: (1, 64.0), 7: (0, 0.0)
    }
