"""Invariants of the published queries on the delivered tables."""

import math

import pytest
from pyspark.sql import functions as F

from tracktally import config as C
from tracktally.operators import inventory as IN
from tracktally.plans import audit_queries as AQ
from tracktally.plans import fuel_queries as FQ
from tracktally.plans import inventory_queries as IQ
from tracktally.plans import report_queries as RQ
from tracktally.plans.pipeline import Pipeline
from tracktally.sources.tables import Tables

FOLDERS = ["odd", "sf0.001"]


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def close(a, b, rel=1e-9):
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)


def test_class1_co2_gallons_equal_pool_times_shares_with_track(spark, folder):
    out = FQ.class1_county_co2_2019(spark, folder)
    t = Tables(spark, folder)
    pool = (
        t.fuel_usage.join(t.carrier_groups.filter(F.col("rr_group") == C.CLASS_I), F.col("rr_carrier") == F.col("carrier"))
        .agg(F.sum("line_haul"))
        .first()[0]
    )
    shares = t.county_shares.join(out.select(F.col("stcntyfips").alias("fips")), "fips").agg(F.sum("county_pct")).first()[0]
    assert close(out.agg(F.sum("gallons")).first()[0], pool * shares, 1e-8)
    for r in out.collect():
        assert close(r["co2_tons"], r["gallons"] * C.CO2_G_PER_GAL / C.GRAMS_PER_US_TON, 1e-8)


def test_yard_pool_is_conserved_per_year(spark, folder):
    out = AQ.audit_conservation(spark, folder)
    pool = out.filter(F.col("check") == "yard_pool").collect()
    assert pool and all(r["ok"] for r in pool if r["before"])


def test_county_yard_trend_sums_to_pool(spark, folder):
    p = Pipeline(spark, folder)
    pool = dict(
        (r[0], r[1])
        for r in p.scc_rows.filter(F.col("scc") == C.SCC_YARD).groupBy("year").agg(F.sum("gallons")).collect()
    )
    trend = IQ.county_yard_fuel_trend(spark, folder).groupBy("year").agg(F.sum("gallons")).collect()
    assert trend
    for year, g in trend:
        assert close(g, pool[year], 1e-8)


def test_inventory_summed_first_equals_detail_summed(spark, folder):
    p = Pipeline(spark, folder)
    fast = p.inventory
    slow = IN.emissions_inventory(p.detail)
    keys = [k for k in IN.INVENTORY_KEYS]
    a = fast.select(*keys, F.col("em_quant").alias("a"), F.col("gallons").alias("ga"))
    b = slow.select(*keys, F.col("em_quant").alias("b"), F.col("gallons").alias("gb"))
    both = a.join(b, [a[k].eqNullSafe(b[k]) for k in keys], "full")
    assert both.filter(F.col("a").isNull() | F.col("b").isNull()).count() == 0
    bad = both.filter(F.abs(F.col("a") - F.col("b")) > F.lit(1e-9) * F.abs(F.col("b")) + F.lit(1e-12))
    assert bad.count() == 0
    assert a.count() == b.count()


def test_statewide_fuel_equals_inventory_co_gallons(spark, folder):
    p = Pipeline(spark, folder)
    state = dict(
        (r["scc"], r["gallons"]) for r in IQ.statewide_fuel(spark, folder).collect()
    )
    co = (
        p.inventory.filter((F.col("pollutant") == "CO") & (F.col("year") == C.BASE_YEAR))
        .groupBy("scc")
        .agg(F.sum("gallons").alias("g"))
        .collect()
    )
    assert co
    for r in co:
        assert close(r["g"], state[r["scc"]], 1e-8)


def test_carrier_shares_sum_to_one(spark, folder):
    out = RQ.carrier_shares(spark, folder).groupBy("rr_group").agg(F.sum("share").alias("s")).collect()
    assert out
    for r in out:
        if r["s"] is not None:
            assert close(r["s"], 1.0, 1e-8)


def test_class1_link_tons_add_back_to_county_tons(spark, folder):
    p = Pipeline(spark, folder)
    links = RQ.class1_link_emissions(spark, folder)
    link_tot = links.groupBy("stcntyfips", "year", "pollutant").agg(F.sum("tons").alias("t"))
    county = (
        p.controlled.filter((F.col("scc") == C.SCC_CLASS_I) & F.col("year").isin(*C.LAYER_YEARS))
        .groupBy("stcntyfips", "year", "pollutant")
        .agg(F.sum("controlled_em_quant_ton").alias("c"))
    )
    both = link_tot.join(county, ["stcntyfips", "year", "pollutant"], "inner").collect()
    assert both
    for r in both:
        assert close(r["t"], r["c"], 1e-7)


def test_scenarios_differ_only_where_expected(spark, folder):
    out = IQ.nox_scenario_comparison(spark, folder)
    assert out.count() > 0
    # Controlled NOX never exceeds uncontrolled: the programme cuts and grants add.
    assert out.filter(F.col("controlled_tons") > F.col("uncontrolled_tons") * (1 + 1e-9) + 1e-12).count() == 0


def test_audit_domains_and_completeness_shapes(spark, folder):
    dom = AQ.audit_domains(spark, folder).collect()
    assert sorted(r["carrier"] for r in dom) == ["AMTK", "DART", "TREX"]
    comp = AQ.audit_completeness(spark, folder)
    checks = {(r["check"], r["subject"]) for r in comp.collect()}
    assert ("counties", "all") in checks and ("projection_years", "Freight") in checks


def test_link_layer_totals_equal_the_sum_of_its_rows(spark, folder):
    layer = RQ.link_layer(spark, folder, years=[2019, 2035], pollutants=["NOX", "NH3"])
    rows = layer.select("year", "scc_description_level_4", "statewide_tons", F.explode("tons").alias("pollutant", "tons"))
    sums = rows.groupBy("scc_description_level_4", "pollutant", "year").agg(
        F.sum("tons").alias("s"),
        F.max(F.col("statewide_tons")[F.col("pollutant")]).alias("t"),
        F.min(F.col("statewide_tons")[F.col("pollutant")]).alias("t0"),
    ).collect()
    assert {(r["pollutant"], r["year"]) for r in sums} == {(p, y) for p in ("NOX", "NH3") for y in (2019, 2035)}
    for r in sums:
        assert r["t"] == r["t0"]
        assert close(r["s"], r["t"], 1e-7)
