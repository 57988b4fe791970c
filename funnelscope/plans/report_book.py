"""The whole dashboard for every saved request, and for one set of journeys.

Saved requests choose overlapping sets of journeys. Journeys are first added up by
day and segment; every request takes such totals whole or not at all, and most
reports follow from them. Only the reports on hours and discount rates look at
single purchasers. Requests with equal filters are computed once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.expressions import pct
from funnelscope.functions.quantiles import exact_quantiles
from funnelscope.operators import revenue, velocity
from funnelscope.operators.filters import ALL, SEGMENT_COLUMNS, purchasers
from funnelscope.operators.funnel import FUNNEL_STAGES
from funnelscope.operators.totals import TOTALS, added_up, average_deal, discount_share, ratio, steps, totals_by
from funnelscope.plans.requests import day_part_columns, request_windows, selects
from funnelscope.session import materialize

#: Columns whose values have rows of their own in some report.
DETAILS = ["sales_rep", "country", "acquisition", "order_month"]
BOOK_COLUMNS = ("report", "item", "measure", "value")


def _figures(report: str, item: str | Column, **measures: Column | str) -> list[Column]:
    """The rows of one report item."""
    item = F.lit(item) if isinstance(item, str) else item
    number = lambda x: (F.col(x) if isinstance(x, str) else x).cast("double")
    return [F.struct(F.lit(report).alias("report"), item.alias("item"), F.lit(m).alias("measure"), number(v).alias("value")) for m, v in measures.items()]


def _from_totals() -> Column:
    """The report rows that follow from a row of totals, by the column that it stands for."""
    percent = lambda part, whole: ratio(part, whole) * 100.0
    overall = [
        *(x for stage, c in FUNNEL_STAGES for x in _figures("funnel_breakdown", stage, journeys=c, pct_of_views=percent(c, "views"))),
        *(x for i in range(3) for x in _figures("stage_conversion", steps()[i]["step"], conversion_pct=steps()[i]["rate"])),
        *_figures("checkout_abandonment", ALL.lower(), started="started", abandoned="abandoned", completed="purchases", abandonment_pct=pct("abandoned", "started")),
        *_figures("revenue_overview", ALL.lower(), revenue="revenue", total_discount="discount", purchases="purchases", avg_deal=average_deal(), discount_rate_pct=discount_share()),
    ]
    rest = lambda c, high: F.col(c) - F.col(high)
    normal = F.try_divide(rest("discount", "high_discount").cast("double"), rest("discounted", "high_discounted").cast("double"))
    impact = [
        *_figures("discount_impact", revenue.NORMAL_DISCOUNTS, purchases=rest("buyers", "high_buyers"), revenue=rest("revenue", "high_revenue"), avg_discount=normal),
        *_figures("discount_impact", revenue.HIGH_DISCOUNTS, purchases="high_buyers", revenue="high_revenue", avg_discount=ratio("high_discount", "high_discounted")),
    ]
    reps = _figures("rep_performance", F.col("sales_rep"), revenue="revenue", avg_deal=ratio("revenue", "priced"), deals="priced", avg_discount=ratio("discount", "discounted"))
    countries = _figures("country_performance", F.col("country"), revenue="revenue", deals="priced", unique_customers="buyers")
    channels = _figures("channel_performance", F.col("acquisition"), views="views", purchases="buyers", revenue="revenue", conversion_pct=percent("buyers", "views"), avg_deal=F.coalesce(ratio("revenue", "buyers"), F.lit(0.0)))
    months = _figures("monthly_revenue", F.col("order_month"), revenue="revenue")
    detail, bought = F.col("detail"), F.col("buyers") > 0
    return (
        F.when((detail == "all") & bought, F.array(*overall, *impact))
        .when(detail == "all", F.array(*overall))
        .when((detail == "sales_rep") & bought, F.array(*reps))
        .when((detail == "country") & bought, F.array(*countries))
        .when((detail == "acquisition") & (bought | (F.col("views") > 0)), F.array(*channels))
        .when((detail == "order_month") & bought, F.array(*months))
    )


def _as_rows(report: DataFrame, name: str, item: str | None, measures: list[str]) -> DataFrame:
    """A report with one column for each measure as rows of the book."""
    rows = F.array(*_figures(name, F.col(item).cast("string") if item else ALL.lower(), **{m: m for m in measures}))
    return report.select("choice", F.explode(rows).alias("r")).select("choice", "r.*")


def book(choices: DataFrame, totals: DataFrame, buyers: DataFrame) -> DataFrame:
    """(choice, report, item, measure, value): all reports for every row of ``choices``.

    ``totals`` are those of ``operators.totals`` with the columns of ``DETAILS``, and
    ``buyers`` purchasers, both with the ``choice`` that they belong to. A choice
    without journeys has the rows of reports on no journeys.
    """
    found = added_up(totals, ["choice"], DETAILS)
    none = choices.join(totals, "choice", "left_anti").select("choice", F.lit("all").alias("detail"), *(F.lit(0).alias(c) for c in TOTALS))
    rows = found.unionByName(none, allowMissingColumns=True).select("choice", F.explode(_from_totals()).alias("r")).select("choice", "r.*")

    buyers = materialize(buyers)
    durations = F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).alias("hours")) for c in velocity.DURATION_COLUMNS))
    medians = exact_quantiles(buyers.select("choice", F.explode(durations).alias("d")).select("choice", "d.*"), "hours", [0.5], ["choice", "measure"])
    every = choices.select("choice", F.explode(F.array(*map(F.lit, velocity.DURATION_COLUMNS))).alias("measure"))
    medians = every.join(medians, ["choice", "measure"], "left").select("choice", F.lit("velocity_medians").alias("report"), F.lit(ALL.lower()).alias("item"), "measure", F.col("q0").alias("value"))
    box = ["n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"]
    speed = ["avg_deal_value", "revenue", "purchases", "median_hours", "avg_discount_pct"]
    others = [
        medians,
        _as_rows(velocity.velocity_box_stats(buyers, by="choice"), "velocity_box_stats", "stage", box),
        _as_rows(velocity.speed_summary(buyers, by="choice", rounded=False), "speed_summary", "speed_segment", speed),
        _as_rows(revenue.discount_histogram(buyers, by="choice"), "discount_histogram", "bin", ["lower", "upper", "purchasers"]),
    ]
    return reduce(DataFrame.unionByName, others, rows)


BUYER_COLUMNS = ("customer_id", "final_price", "discount_rate", *velocity.DURATION_COLUMNS)


def report_book(journeys: DataFrame) -> DataFrame:
    """(report, item, measure, value): every dashboard report on these journeys, figures unrounded."""
    journeys = materialize(journeys)
    one = F.lit(1).alias("choice")
    choices = journeys.sparkSession.range(1, 2).select(F.col("id").cast("int").alias("choice"))
    return book(choices, totals_by(journeys, one, *DETAILS), purchasers(journeys).select(one, *BUYER_COLUMNS)).select(*BOOK_COLUMNS)


def request_report_book(requests: DataFrame, journeys: DataFrame) -> DataFrame:
    """(request_id, report, item, measure, value): every dashboard report for every saved request.

    A request's journeys are those of ``dashboard_request_reports``. A purchaser is
    read once for each distinct request that selects them, so this grows with the
    journeys and with the number of saved requests.
    """
    journeys = materialize(journeys)
    filters = [f"req_{c}" for c in (*SEGMENT_COLUMNS, "start", "end")]
    windows = request_windows(requests, journeys).withColumns({f"req_{c}": F.coalesce(f"req_{c}", F.lit(ALL)) for c in SEGMENT_COLUMNS})
    asked = materialize(windows.groupBy(*filters).agg(F.min("request_id").alias("choice"), F.collect_list("request_id").alias("requests")))

    dated = journeys.where("order_date IS NOT NULL")
    days = totals_by(dated, *SEGMENT_COLUMNS, "order_month", *day_part_columns(journeys), order_date=F.min("order_date"))
    totals = materialize(days).join(asked, selects()).select("choice", *DETAILS, *TOTALS)
    buyers = purchasers(dated).join(asked, selects()).select("choice", *BUYER_COLUMNS)
    found = book(asked.select("choice"), totals, buyers)
    return found.join(asked.select("choice", F.explode("requests").alias("request_id")), "choice").select("request_id", *BOOK_COLUMNS)
