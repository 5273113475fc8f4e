"""Reports: county and statewide tables of the inventory.

Every report starts from a scenario inventory (``tons`` per year, county,
SCC, yard and pollutant) and is bounded by counties x SCCs x pollutants,
so after the first aggregation every table here is small; the first
aggregation itself is a map-side-combined group-by over the inventory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracktally import config as C
from tracktally.functions.expressions import fips5
from tracktally.operators.allocate import bounded_broadcast

# Keys of a county-level row: the inventory keys without the yard.
ROLLUP_KEYS = [
    "year",
    "stcntyfips",
    "county_name",
    "dat_cat_code",
    "sector_description",
    "scc_description_level_1",
    "scc_description_level_2",
    "scc_description_level_3",
    "scc",
    "scc_description_level_4",
    "pol_type",
    "pollutant",
    "pol_desc",
]


def county_scc_rollup(scenario_rows: DataFrame, year: int | None = None) -> DataFrame:
    """Yards summed into counties: mean factor and summed tons per county row.

    ``scenario_rows`` carry ``tons``. With ``year`` only that year is kept
    (the filter is on a grouping key, so Spark applies it before the
    aggregation). ``tons_daily`` = tons / 365.
    """
    rows = scenario_rows if year is None else scenario_rows.filter(F.col("year") == year)
    out = rows.groupBy(*ROLLUP_KEYS).agg(
        F.avg("em_fac").alias("em_fac"), F.coalesce(F.sum("tons"), F.lit(0.0)).alias("tons")
    )
    return out.withColumn("tons_daily", F.col("tons") / F.lit(C.DAYS_PER_YEAR))


def _report_pollutant(col: str = "pollutant") -> F.Column:
    """Report name of a pollutant: lead is shown by name."""
    return F.when(F.col(col) == C.LEAD_CODE, F.lit("Lead")).otherwise(F.col(col))


def pollutant_column_name(p: str) -> str:
    return p.lower().replace("-", "_")


def county_pivot(
    rollup: DataFrame, pollutants: list[str] = C.REPORT_POLLUTANTS
) -> DataFrame:
    """County x SCC rows with one column per report pollutant, annual and daily.

    Criteria pollutants and greenhouse gases only; lead is reported under
    its name. A row whose eight values are all exactly 0 is dropped; a null
    value keeps the row. ``period`` is ``annual`` or ``daily`` (annual/365).
    """
    rows = rollup.filter(F.col("pol_type").isin("CAP", "GHG")).withColumn("pollutant", _report_pollutant())
    keys = ["year", "stcntyfips", "county_name", "scc", "scc_description_level_4"]
    wide = rows.groupBy(*keys).pivot("pollutant", pollutants).agg(F.sum("tons"))
    names = [pollutant_column_name(p) for p in pollutants]
    wide = wide.select(*keys, *[F.col(f"`{p}`").alias(n) for p, n in zip(pollutants, names)])
    all_zero = F.forall(F.array(*[F.col(n) for n in names]), lambda x: x.eqNullSafe(0.0))
    wide = wide.filter(~all_zero)
    periods = F.array(
        F.struct(F.lit("annual").alias("period"), F.lit(1.0).alias("__scale")),
        F.struct(F.lit("daily").alias("period"), F.lit(1.0 / C.DAYS_PER_YEAR).alias("__scale")),
    )
    out = wide.select("*", F.inline(periods))
    return out.select(
        "period", *keys, *[(F.col(n) * F.col("__scale")).alias(n) for n in names]
    )


def statewide_pivot(
    rollup: DataFrame,
    pollutants: list[str] = C.REPORT_POLLUTANTS,
    order: list[str] = C.CATEGORY_ORDER,
) -> DataFrame:
    """Source category x report pollutants statewide, in the fixed category order.

    ``category_order`` is the 1-based position of the category in the
    report order (0 for a category outside it).
    """
    rows = rollup.filter(F.col("pol_type").isin("CAP", "GHG")).withColumn("pollutant", _report_pollutant())
    wide = rows.groupBy("year", "scc_description_level_4").pivot("pollutant", pollutants).agg(F.sum("tons"))
    names = [pollutant_column_name(p) for p in pollutants]
    pos = F.array_position(F.array(*[F.lit(c) for c in order]), F.col("scc_description_level_4"))
    return wide.select(
        "year",
        pos.cast("int").alias("category_order"),
        "scc_description_level_4",
        *[F.col(f"`{p}`").alias(n) for p, n in zip(pollutants, names)],
    ).orderBy("year", "category_order")


def rint_places(col: F.Column, places: int) -> F.Column:
    """Round half to even at ``places`` decimals (as NumPy's ``round``)."""
    scale = float(10**places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def dense_trend_report(
    rollup: DataFrame,
    county_dim: DataFrame,
    scc_pollutants: DataFrame,
    annual_places: int = 2,
    o3d_places: int = 4,
) -> DataFrame:
    """Every county x (SCC, pollutant) cell with annual and ozone-day tons.

    The grid is the county dimension crossed with the (scc, pollutant)
    pairs of the factor table; both are bounded by the county list and the
    factor table, not by the link network, so the smaller side is broadcast. Cells with
    no emissions are 0. Annual tons are rounded half to even to 2 places;
    ozone-day tons are the *rounded* annual / 365, rounded to 4 places.
    """
    pairs = scc_pollutants.select("scc", "pollutant").distinct()
    grid = county_dim.select("stcntyfips", "county_name").crossJoin(bounded_broadcast(pairs))
    cells = rollup.groupBy("stcntyfips", "scc", "pollutant").agg(F.sum("tons").alias("tons"))
    out = grid.join(cells, ["stcntyfips", "scc", "pollutant"], "left")
    annual = rint_places(F.coalesce(F.col("tons"), F.lit(0.0)), annual_places)
    out = out.withColumn("annual_tons", annual)
    out = out.withColumn("o3d_tons", rint_places(F.col("annual_tons") / F.lit(C.DAYS_PER_YEAR), o3d_places))
    return out.select(
        fips5("stcntyfips").alias("fips"), "county_name", "scc", "pollutant", "annual_tons", "o3d_tons"
    )


def county_carrier_report(
    detail: DataFrame,
    programme: DataFrame,
    county: int = C.HOT_COUNTY,
    pollutants: list[str] = C.CARRIER_REPORT_POLLUTANTS,
    grams_per_ton: float = C.GRAMS_PER_US_TON,
) -> DataFrame:
    """Controlled grams and tons of one county at carrier grain.

    Rows of the emissions detail for the county and pollutants, with the
    fuel-programme factor of the county applied (1 for other pollutants).
    """
    rows = detail.filter((F.col("stcntyfips") == county) & F.col("pollutant").isin(*pollutants))
    f = programme.select("stcntyfips", "pollutant", "txled_fac")
    out = rows.join(F.broadcast(f), ["stcntyfips", "pollutant"], "left")
    out = out.withColumn("txled_fac", F.coalesce(F.col("txled_fac"), F.lit(1.0)))
    out = out.withColumn("controlled_em_quant", F.col("em_quant") * F.col("txled_fac"))
    return out.withColumn("controlled_em_quant_ton", F.col("controlled_em_quant") / F.lit(grams_per_ton))
