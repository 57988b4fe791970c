"""What-if projections: score a table of scenarios against journey aggregates.

For each group of journeys the job needs four figures: C (journeys with a
checkout), S (strict purchases), R (revenue) and D (total discount). Those
aggregates are small (one row per group), and the scenarios table is joined
to them, so the work grows with the journeys only through one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.expressions import count_where, pct
from funnelscope.operators.funnel import any_checkout, purchased, revenue_columns

SCENARIO_PARAMETERS = ("conv_improve", "disc_reduce", "vel_improve")
PARAMETER_RANGE = (0, 50)

PROJECTION_COLUMNS = (
    "scenario_id",
    "current_rate",
    "improved_rate",
    "new_purchases",
    "extra_purchases",
    "projected_revenue",
    "conversion_impact",
    "discount_impact",
    "velocity_impact",
    "total_gain",
    "gain_pct",
)

IMPACT_CATEGORIES = (("Conversion", "conversion_impact"), ("Discount", "discount_impact"), ("Velocity", "velocity_impact"))


def valid_scenarios(scenarios: DataFrame) -> DataFrame:
    """Scenarios whose three parameters are set and within 0..50; others are rejected."""
    lo, hi = PARAMETER_RANGE
    ok = F.lit(True)
    for p in SCENARIO_PARAMETERS:
        ok = ok & F.col(p).isNotNull() & F.col(p).between(lo, hi)
    return scenarios.where(ok).select(
        "scenario_id", *[F.col(p).cast("bigint").alias(p) for p in SCENARIO_PARAMETERS]
    )


def scenario_inputs(journeys: DataFrame, by=()) -> DataFrame:
    """C, S, R and D per group of journeys."""
    by = [by] if isinstance(by, str) else list(by)
    g = journeys.groupBy(*by) if by else journeys.groupBy()
    return g.agg(
        count_where(any_checkout()).alias("C"),
        count_where(purchased()).alias("S"),
        *revenue_columns(),
    ).withColumnsRenamed({"revenue": "R", "total_discount": "D"})


def project(inputs: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Apply every scenario to every row of C, S, R, D."""
    return apply_scenario(inputs.crossJoin(scenarios))


def apply_scenario(paired: DataFrame) -> DataFrame:
    """Projection columns for rows that hold C, S, R, D and one scenario's parameters."""
    c, s, r, d = F.col("C"), F.col("S"), F.col("R"), F.col("D")
    conv, disc, vel = F.col("conv_improve"), F.col("disc_reduce"), F.col("vel_improve")
    current = pct(s, c)
    new_purchases = F.least(c, s + F.floor(c * conv / F.lit(100)).cast("bigint"))
    avg_deal = F.when(s > 0, r / s.cast("double")).otherwise(F.lit(0.0))
    out = paired.withColumns(
        {
            "current_rate": current,
            "improved_rate": F.least(current + conv.cast("double"), F.lit(100.0)),
            "new_purchases": new_purchases,
        }
    )
    out = out.withColumns(
        {
            "extra_purchases": F.col("new_purchases") - s,
            "projected_revenue": F.col("new_purchases").cast("double") * avg_deal,
            "discount_impact": d * disc.cast("double") / F.lit(100.0),
            "velocity_impact": r * vel.cast("double") / F.lit(100.0) * F.lit(0.5),
        }
    )
    out = out.withColumn("conversion_impact", F.col("projected_revenue") - r)
    out = out.withColumn(
        "total_gain", F.col("conversion_impact") + F.col("discount_impact") + F.col("velocity_impact")
    )
    return out.withColumn("gain_pct", F.when(r > 0, F.col("total_gain") / r * F.lit(100.0)))


def scenario_projection(journeys: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Projected gain of each valid scenario over all the given journeys."""
    inputs = F.broadcast(scenario_inputs(journeys))
    return project(inputs, valid_scenarios(scenarios)).select(*PROJECTION_COLUMNS)


def scenario_breakdown(projection: DataFrame) -> DataFrame:
    """The three impacts of each scenario as rows."""
    rows = F.array(*[F.struct(F.lit(cat).alias("category"), F.col(c).alias("impact")) for cat, c in IMPACT_CATEGORIES])
    return projection.select("scenario_id", F.explode(rows).alias("r")).select("scenario_id", "r.category", "r.impact")


def scenario_by_channel(journeys: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Every valid scenario applied separately within each channel."""
    inputs = scenario_inputs(journeys.where(F.col("acquisition").isNotNull()), "acquisition")
    return project(inputs, valid_scenarios(scenarios)).select(
        "acquisition",
        "scenario_id",
        "current_rate",
        "new_purchases",
        "conversion_impact",
        "discount_impact",
        "velocity_impact",
        "total_gain",
        "gain_pct",
    )
