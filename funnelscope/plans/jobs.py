"""Report jobs: each reads the raw tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
table per name (``funnel_events.parquet``, ``scenarios.parquet``, ...). The
jobs recompute prepared journeys from raw events; a team running many reports
would write the prepared table once (``plans.prepare.write_prepared_journeys``)
and point the operators at it instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.expressions import money_sum
from funnelscope.operators import abandonment, approx, attribution, customer_paths, deals, filters, formatting, funnel, journey, performance, revenue, scenario, scenario_ranges, segment_summaries, summary, velocity
from funnelscope.plans import export, incremental, intent_model, prepare, report_book
from funnelscope.plans import requests as saved_requests
from funnelscope.session import new_work_folder
from funnelscope.sources import csv_lines, quality
from funnelscope.streaming import cart_alerts, funnel_streams
from funnelscope.sources.events import distinct_events, read_funnel_events, read_table, typed_events

# Reporting time: deal status is judged as of this moment, so that reruns
# over the same data give the same answer.
REPORT_AS_OF = "2024-07-01 00:00:00"


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events of the folder (times parsed, copies kept)."""
    return typed_events(read_funnel_events(spark, data_dir))


def journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """One journey per customer, before the derived columns."""
    return journey.customer_journey(events(spark, data_dir))


def prepared(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Prepared journeys as of ``as_of``, computed in place (not stored)."""
    return journey.prepare_journeys(events(spark, data_dir), as_of)


def all_time(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Prepared journeys with an order date: the base of most reports."""
    return filters.all_time(prepared(spark, data_dir, as_of))


def buyers(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """All-time journeys with a purchase time."""
    return filters.purchasers(all_time(spark, data_dir, as_of))


# Journey building ---------------------------------------------------------


def typed_funnel_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events with parsed times, one row per event number."""
    return distinct_events(read_funnel_events(spark, data_dir, with_ingest_time=True))


def customer_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer: latest times and prices, first known attributes."""
    return journeys(spark, data_dir)


def prepare_journeys(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The main job: write the prepared journey table (partitioned by month) and return it as stored."""
    target = path or new_work_folder(spark, "prepared-journeys")
    return prepare.build_prepared_journeys(spark, data_dir, REPORT_AS_OF, target)


def order_date_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each journey's order date, filled from its purchase or latest earlier stage."""
    return journey.order_date_backfill(journeys(spark, data_dir)).select("customer_id", "order_date")


def deal_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won, Lost, In Progress or New per journey as of the reporting time."""
    return journey.deal_status(journeys(spark, data_dir), REPORT_AS_OF).select("customer_id", "deal_status")


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed hours between funnel stages per journey."""
    return journey.stage_durations(journeys(spark, data_dir)).select(
        "customer_id", "view_to_cart_hours", "cart_to_checkout_hours", "checkout_to_purchase_hours", "total_funnel_hours"
    )


def journey_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked prices, revenue loss, discount rate, optimized price and recoverable revenue per journey."""
    return journey.journey_pricing(journeys(spark, data_dir)).select(
        "customer_id",
        "list_price",
        "discount",
        "final_price",
        "expected_price",
        "revenue_loss",
        "discount_rate",
        "optimized_price",
        "recovered_revenue",
    )


def high_discount_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each journey's discount lies above the 90th percentile of positive discounts."""
    masked = journey.mask_prices(journeys(spark, data_dir))
    return journey.high_discount_flag(masked).select("customer_id", "high_discount_flag", "discount_threshold")


def day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days from order to delivery and from signup to order per journey."""
    j = journey.order_date_backfill(journeys(spark, data_dir))
    return journey.day_gaps(j).select("customer_id", "days_to_delivery", "customer_age_days")


def order_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, quarter and Monday-to-Sunday week labels of each journey's order date."""
    j = journey.order_date_backfill(journeys(spark, data_dir))
    return journey.order_periods(j).select("customer_id", "order_month", "order_quarter", "order_week")


def surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense order and event identifiers by ascending customer id."""
    return journey.surrogate_ids(journeys(spark, data_dir))


# Filters and facets --------------------------------------------------------


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest order date over all journeys."""
    return filters.date_bounds(journey.order_date_backfill(journeys(spark, data_dir)))


def date_preset_filter(spark: SparkSession, data_dir: str, preset: str = "Last 90 Days") -> DataFrame:
    """Journeys in a preset window ending at the latest order date."""
    return filters.date_preset_filter(prepared(spark, data_dir), preset).select("customer_id", "order_date")


def date_custom_filter(spark: SparkSession, data_dir: str, start="2024-01-01", end="2024-03-31") -> DataFrame:
    """Journeys ordered between two dates, both taken at midnight."""
    return filters.date_custom_filter(prepared(spark, data_dir), start, end).select("customer_id", "order_date")


def segment_filter(
    spark: SparkSession, data_dir: str, deal_status="Won", country="US", sales_rep=None, acquisition="Paid"
) -> DataFrame:
    """Journeys matching chosen status, country, rep and channel values."""
    v = filters.segment_filter(all_time(spark, data_dir), deal_status, country, sales_rep, acquisition)
    return v.select("customer_id", "deal_status", "country", "sales_rep", "acquisition")


def purchasers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchasing journeys with price, total hours and whether all stages are set."""
    return filters.purchaser_rows(all_time(spark, data_dir))


def explore_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default browsing columns of every all-time journey."""
    return filters.explore(all_time(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys per deal status over all journeys."""
    return filters.status_counts(prepared(spark, data_dir))


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct countries, reps and channels offered as filter choices."""
    return filters.dimension_values(journeys(spark, data_dir))


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored event rows, journeys built and journeys with an order date."""
    raw = read_funnel_events(spark, data_dir)
    j = journey.order_date_backfill(journey.customer_journey(typed_events(raw)))
    return filters.record_counts(raw, j, filters.all_time(j))


# Funnel --------------------------------------------------------------------


def funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict stage counts and all purchasers over the all-time journeys."""
    return funnel.funnel_counts(all_time(spark, data_dir))


def conversion_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict conversion rate and its gap to a 5 percent target."""
    return funnel.conversion_vs_target(all_time(spark, data_dir), target=5.0)


def funnel_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four stages with strict counts and their share of viewers."""
    return funnel.funnel_breakdown(all_time(spark, data_dir))


def stage_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion of each funnel step relative to the stage before."""
    return funnel.stage_conversion(all_time(spark, data_dir))


def funnel_bottleneck(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel step with the lowest step conversion."""
    return funnel.funnel_bottleneck(all_time(spark, data_dir))


def checkout_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkouts started, abandoned and completed, with the abandonment rate."""
    return funnel.checkout_abandonment(all_time(spark, data_dir))


def monthly_funnel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict counts, revenue and conversion per order month."""
    return funnel.monthly_funnel_trend(all_time(spark, data_dir))


def country_funnel_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict counts, revenue and conversion per country."""
    return funnel.country_funnel_breakdown(all_time(spark, data_dir))


def weekly_abandonment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkout abandonment per order week."""
    return funnel.weekly_abandonment_trend(all_time(spark, data_dir))


# Revenue -------------------------------------------------------------------


def revenue_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, discount, average deal and overall discount rate."""
    return revenue.revenue_overview(all_time(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchaser revenue per order month."""
    return revenue.monthly_revenue(buyers(spark, data_dir))


def discount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchasers in twenty equal-width bins of discount rate."""
    return revenue.discount_histogram(buyers(spark, data_dir))


def discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, revenue and mean discount for normal versus high discounts."""
    return revenue.discount_impact(buyers(spark, data_dir))


def quarterly_discount_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, discounts, discount rate and high-discount deals per order quarter."""
    return revenue.quarterly_discount_report(buyers(spark, data_dir))


# Rankings and breakdowns ---------------------------------------------------


def rep_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, mean deal, deals and mean discount per rep, ranked by revenue."""
    return performance.rep_performance(buyers(spark, data_dir))


def country_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, deals and customers per country among purchasers."""
    return performance.country_performance(buyers(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` countries with the highest purchaser revenue."""
    return performance.top_countries(buyers(spark, data_dir), k)


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers, purchasers, revenue, conversion and mean deal per channel, ranked by revenue."""
    return performance.channel_performance(all_time(spark, data_dir))


def top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top rep, channel and country by revenue, with their headline figures."""
    return performance.top_performers(all_time(spark, data_dir))


def rep_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel counts, status mix, revenue and median funnel hours per rep."""
    return performance.rep_scorecard(all_time(spark, data_dir))


def channel_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchaser revenue, deals and customers per (channel, country), with the channel share."""
    return performance.channel_country_revenue(buyers(spark, data_dir))


def segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel and revenue figures for every combination of status, country, rep and channel selections."""
    return performance.segment_cube(all_time(spark, data_dir))


def rep_revenue_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rep revenue rescaled to 0..1."""
    return formatting.rep_revenue_scaled(rep_performance(spark, data_dir))


def format_rep_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rep performance as display text (currency, thousands separators)."""
    return formatting.format_rep_report(rep_performance(spark, data_dir))


# Velocity and buyer speed ----------------------------------------------------


def velocity_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median hours of each funnel step and of the whole funnel among purchasers."""
    return velocity.velocity_medians(buyers(spark, data_dir))


def velocity_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three step durations of every purchaser as (stage, hours) rows."""
    return velocity.velocity_long(buyers(spark, data_dir))


def velocity_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchaser step durations between the pooled 5th and 95th percentiles."""
    return velocity.velocity_trim(buyers(spark, data_dir))


def velocity_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics per step over the trimmed durations."""
    return velocity.velocity_box_stats(buyers(spark, data_dir))


def speed_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fast, Medium or Slow Buyers by tertiles of total funnel hours."""
    seg = velocity.speed_segments(buyers(spark, data_dir))
    return seg.select("customer_id", "total_funnel_hours", "speed_segment", "segment_order")


def speed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal value, revenue, deals, median hours and mean discount rate per speed segment."""
    return velocity.speed_summary(buyers(spark, data_dir))


def speed_insight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether fast or slow buyers bring larger deals."""
    return velocity.speed_insight(velocity.speed_summary(buyers(spark, data_dir)))


def speed_segments_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed segment summaries computed within each channel."""
    b = buyers(spark, data_dir).where(F.col("acquisition").isNotNull())
    return velocity.speed_summary(b, by="acquisition")


# What-if scenarios ---------------------------------------------------------------


def scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The what-if scenarios table of the folder."""
    return read_table(spark, data_dir, "scenarios")


def scenario_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected revenue gain of every valid scenario."""
    return scenario.scenario_projection(all_time(spark, data_dir), scenarios(spark, data_dir))


def scenario_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three revenue impacts of every valid scenario as rows."""
    return scenario.scenario_breakdown(scenario_projection(spark, data_dir))


def scenario_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid scenario projected within each channel."""
    return scenario.scenario_by_channel(all_time(spark, data_dir), scenarios(spark, data_dir))


# Summaries and saved requests --------------------------------------------------


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of conversion, bottleneck, revenue, top performers, discounts and speed."""
    return summary.executive_summary(all_time(spark, data_dir))


def report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved dashboard requests table of the folder."""
    return read_table(spark, data_dir, "report_requests")


def dashboard_request_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of every saved request's filtered journeys, in one pass."""
    return saved_requests.dashboard_request_reports(report_requests(spark, data_dir), prepared(spark, data_dir))


def segment_executive_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The executive summary of each deal status, country, sales rep and channel."""
    return segment_summaries.segment_summaries(all_time(spark, data_dir))


def request_report_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard report for every saved request."""
    return report_book.request_report_book(report_requests(spark, data_dir), prepared(spark, data_dir))


def request_scenario_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request naming a valid scenario, that scenario over the request's journeys."""
    return saved_requests.request_scenario_reports(
        report_requests(spark, data_dir), prepared(spark, data_dir), scenarios(spark, data_dir)
    )


# Uploaded CSV exports ---------------------------------------------------------


def ingest_event_csv(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Parse the uploaded export lines, write typed events and quarantined lines, return the events as stored."""
    target = out or new_work_folder(spark, "csv-ingest")
    csv_lines.write_ingested(csv_lines.read_csv_lines(spark, data_dir), target)
    return csv_lines.read_ingested(spark, target)


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: acceptance, missing columns and line counts."""
    return csv_lines.csv_file_validation(csv_lines.read_csv_lines(spark, data_dir))


def csv_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys built from the uploaded exports, in file order."""
    typed = csv_lines.ingest_event_csv(csv_lines.read_csv_lines(spark, data_dir))
    return journey.customer_journey(csv_lines.csv_journey_events(typed))


# Approximate reports and data quality ---------------------------------------------


def approx_distinct_customers_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers and exact events per raw channel value."""
    return approx.approx_distinct_customers_by_channel(typed_funnel_events(spark, data_dir))


def approx_high_discount_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 90th percentile of positive discounts and the journeys above it."""
    return approx.approx_high_discount_threshold(journey.mask_prices(journeys(spark, data_dir)))


def approx_speed_tertiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate tertile edges of purchasers' total funnel hours."""
    return approx.approx_speed_tertiles(buyers(spark, data_dir))


def approx_velocity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of purchaser step durations per stage."""
    return approx.approx_velocity_quantiles(buyers(spark, data_dir))


def event_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of unparseable times, missing values, copies and events without customer."""
    return quality.event_quality_audit(read_funnel_events(spark, data_dir, with_ingest_time=True))


# Stored tables: export and incremental merge ---------------------------------------


def export_report_tables(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the all-time reports as Parquet and CSV under ``out`` (default: a fresh work folder)."""
    root = out or new_work_folder(spark, "report-export")
    stored = prepare.build_prepared_journeys(spark, data_dir, REPORT_AS_OF, f"{root}/_journeys")
    return export.export_report_tables(spark, filters.all_time(stored), scenarios(spark, data_dir), root)


def _merged_store(spark: SparkSession, data_dir: str, store_path: str | None, days_per_merge: int | None) -> incremental.JourneyStore:
    store = incremental.JourneyStore(spark, store_path or new_work_folder(spark, "journey-store"))
    events = typed_events(read_funnel_events(spark, data_dir, with_ingest_time=True))
    incremental.run_incremental(store, events, days_per_merge=days_per_merge)
    return store


def incremental_journey_merge(
    spark: SparkSession, data_dir: str, store_path: str | None = None, days_per_merge: int | None = None
) -> DataFrame:
    """Upsert the events into a stored journey table by ingest day and return the final table.

    With an existing ``store_path`` the run resumes after the last merged day.
    """
    return _merged_store(spark, data_dir, store_path, days_per_merge).journeys()


def journey_change_feed(
    spark: SparkSession, data_dir: str, store_path: str | None = None, days_per_merge: int | None = None
) -> DataFrame:
    """The journeys that each ingest day made or changed, from the merges into the stored table."""
    return _merged_store(spark, data_dir, store_path, days_per_merge).changes()


# Streaming ---------------------------------------------------------------------------
#
# Each run streams the folder's event file from the start into a fresh work
# folder (checkpoint and output); pass ``work`` to resume an earlier run.


def stream_dedup_events(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Each event number passed once by a streaming job; returns the stored output."""
    return funnel_streams.stream_dedup_events(spark, data_dir, work or new_work_folder(spark, "stream-dedup"))


def stream_journey_state(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Streaming per-customer journey state; returns the final table."""
    return funnel_streams.stream_journey_state(spark, data_dir, work or new_work_folder(spark, "stream-journeys"))


def stream_status_counts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Streaming deal-status counts; returns the final counts."""
    return funnel_streams.stream_status_counts(
        spark, data_dir, work or new_work_folder(spark, "stream-status"), REPORT_AS_OF
    )


def stream_running_funnel(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Streaming cumulative distinct customers per stage by ingest day."""
    return funnel_streams.stream_running_funnel(spark, data_dir, work or new_work_folder(spark, "stream-funnel"))


def stream_hourly_stage_counts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Streaming event-time counts of stage events per hour."""
    return funnel_streams.stream_hourly_stage_counts(spark, data_dir, work or new_work_folder(spark, "stream-hourly"))


def stream_late_arrivals(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Streaming per-ingest-day counts of events over a day late."""
    return funnel_streams.stream_late_arrivals(spark, data_dir, work or new_work_folder(spark, "stream-late"))


def cart_alert_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Streaming alerts for carts left alone for a day, each raised once as it falls due."""
    return cart_alerts.cart_alert_stream(spark, data_dir, work or new_work_folder(spark, "stream-alerts"))


# Purchase intent ---------------------------------------------------------------------


def purchase_intent_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of recent carted journeys from a model fitted on earlier ones."""
    return intent_model.purchase_intent_scores(prepared(spark, data_dir))



# Further reports -----------------------------------------------------------------------


def signup_cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict conversion and revenue per signup-month cohort of all-time journeys."""
    return funnel.signup_cohort_conversion(all_time(spark, data_dir))


def abandoned_checkout_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abandoned checkouts and their list value per order week (unmasked prices)."""
    j = journey.order_periods(journey.order_date_backfill(journeys(spark, data_dir)))
    return revenue.abandoned_checkout_value(j)


def rep_channel_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel figures per (sales rep, channel) pair, with each rep's channels ranked by revenue."""
    return performance.rep_channel_matrix(all_time(spark, data_dir))


def customer_age_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict conversion and revenue per band of customer age at order (days from signup)."""
    return funnel.customer_age_conversion(all_time(spark, data_dir))


# Reports that look past the journey --------------------------------------


def delivery_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promised days to delivery per country and order month: the median, and the share above a week."""
    return deals.delivery_lead_time(buyers(spark, data_dir))


def discount_conversion_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether discounts help: purchases and revenue of checkouts by the discount offered, bought or not."""
    return deals.discount_conversion_effect(events(spark, data_dir))


def closing_rep_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals per rep by who closed them, beside who was first in touch with the customer."""
    return deals.closing_rep_report(events(spark, data_dir))


def abandoned_cart_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts that nothing followed within a day, with any later recovery: whom to contact again."""
    return deals.abandoned_cart_followups(events(spark, data_dir), REPORT_AS_OF)


def purchase_event_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue of all purchase events against that of journeys, which keep one deal per customer."""
    monthly = buyers(spark, data_dir).groupBy("order_month").agg(F.count(F.lit(1)).alias("journey_deals"), money_sum("final_price").alias("journey_revenue"))
    return deals.purchase_event_reconciliation(events(spark, data_dir), monthly)


def revenue_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How revenue spreads over deals: size range and share of each tenth, largest first."""
    return deals.revenue_distribution(buyers(spark, data_dir))


def month_end_pipeline_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, funnel and revenue as they were known at the end of each month."""
    return deals.month_end_pipeline_history(events(spark, data_dir), "2023-02-01", REPORT_AS_OF[:10])


# Order and timing of customers' events -----------------------------------------------------


def customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's visits: how far they went in the funnel, and what they earned."""
    return customer_paths.customer_sessions(typed_funnel_events(spark, data_dir))


def time_ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who pass the funnel's stages in order within a day, a week or a month."""
    return customer_paths.time_ordered_funnel(events(spark, data_dir))


def time_to_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of viewers who have bought after so many days, per channel, open customers included."""
    return customer_paths.time_to_purchase_curve(events(spark, data_dir), REPORT_AS_OF)


def purchase_attributes_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with the rep, channel and country in force at its time."""
    return customer_paths.purchase_attributes_as_of(typed_funnel_events(spark, data_dir))


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue credit for every channel that customers touched, by what would be lost without it."""
    return attribution.channel_attribution(typed_funnel_events(spark, data_dir))


# Causes and chance ---------------------------------------------------------------------------


def abandonment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traits that abandoned checkouts have in common, beyond the usual rate."""
    return abandonment.abandonment_drivers(events(spark, data_dir))


def scenario_gain_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each what-if gain with its 95% range over chance in which customers came."""
    return scenario_ranges.scenario_gain_intervals(all_time(spark, data_dir), scenarios(spark, data_dir))
