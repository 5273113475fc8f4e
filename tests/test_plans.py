"""Physical plan checks: built-in expressions only, link rows joined by broadcast."""

import re

import pytest

from tracktally.operators import inventory as IN
from tracktally.operators import reports as RP
from tracktally.plans import inventory_queries as IQ
from tracktally.plans.pipeline import Pipeline
from tracktally.plans import report_queries as RQ
from tracktally.plans.publish import publish

PYTHON_EVAL = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture
def pipeline(spark, data_root):
    return Pipeline(spark, f"{data_root}/sf0.001")


def test_link_fuel_plan_has_no_python_and_no_window(pipeline, capsys):
    from tracktally.operators import fuel as FU

    t = pipeline.t
    plan = _plan(FU.link_fuel(pipeline.links, t.carrier_groups, t.fuel_usage, t.county_shares), capsys)
    assert not any(p in plan for p in PYTHON_EVAL)
    # Group totals are aggregates joined back by broadcast, not windows over link rows.
    assert "Window" not in plan
    assert "SortMergeJoin" not in plan
    assert "BroadcastHashJoin" in plan
    # The link scan is pruned to the columns used and the state filter is pushed down.
    assert "EqualTo(STATEAB,TX)" in plan
    assert "GEOMETRY" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_inventory_and_layers_have_no_python(pipeline, spark, data_root, capsys):
    for df in (pipeline.inventory, pipeline.uncontrolled, RQ.link_layer(spark, f"{data_root}/sf0.001")):
        assert not any(p in _plan(df, capsys) for p in PYTHON_EVAL)


def test_a_one_year_report_computes_one_year(spark, data_root):
    p = Pipeline(spark, f"{data_root}/sf0.001", years=[2020], pollutants=["NOX"])
    every = Pipeline(spark, f"{data_root}/sf0.001")
    every.__dict__["link_fuel"], every.__dict__["factors"] = p.link_fuel, p.factors
    assert [tuple(r) for r in p.scc_rows.select("year").distinct().collect()] == [(2020,)]
    wanted = every.inventory.filter("year = 2020 AND pollutant = 'NOX'")
    assert p.inventory.exceptAll(wanted).count() == wanted.exceptAll(p.inventory).count() == 0 < wanted.count()


def test_stored_years_are_read_alone(spark, data_root, tmp_path, capsys):
    p = Pipeline(spark, f"{data_root}/sf0.001", stage_root=str(tmp_path), years=[2019, 2020], pollutants=["NOX"])
    plan = _plan(RP.county_scc_rollup(p.scenario("controlled"), 2020), capsys)
    inventory = next(part for part in plan.split("\n\n") if "/inventory/version=" in part and "PartitionFilters" in part)
    assert "(year#" in inventory and "= 2020)" in inventory


def test_miles_are_rounded_before_the_years_are_added(pipeline, spark, capsys):
    projected = IQ.project_fuel(spark, pipeline.data_dir)
    steps = {int(n): text for n, text in re.findall(r"\n\((\d+)\) (.*?)(?=\n\n)", _plan(projected, capsys), re.S)}
    years = next(n for n, text in steps.items() if text.startswith("Generate"))
    assert {n < years for n, text in steps.items() if "LOG10(" in text} == {True, False}

    # Rounding last gives the same table, also for carrier groups without a growth factor.
    growth = pipeline.projection.filter("rr_group != 'Class III'")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in projected.schema)
    last = publish(IN.project_fuel(pipeline.link_fuel, growth), schema)
    same = projected.filter("rr_group != 'Class III'")
    others = last.filter("rr_group = 'Class III'")
    assert last.filter("rr_group != 'Class III'").exceptAll(same).count() == same.exceptAll(last).count() == 0 < same.count()
    assert others.filter("gallons != 0").count() == 0 < others.count()
