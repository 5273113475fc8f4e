"""Audits and reconciliation: each returns a DataFrame of findings.

Every audit is a join or aggregate that runs on the executors; a caller
that wants a hard failure passes the findings to :func:`require_none` or
:func:`require_ok`, which count on the cluster and raise on the driver
with a few example rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracktally import config as C
from tracktally.functions.expressions import name_key, safe_divide, sig_round
from tracktally.operators.allocate import bounded_broadcast

# Significant digits of published figures (see tracktally.plans.publish).
SIGNIFICANT_DIGITS = 9


class AuditError(AssertionError):
    """An audit found rows that break its rule."""


def require_none(findings: DataFrame, what: str, examples: int = 5) -> None:
    """Raise :class:`AuditError` when ``findings`` has any row."""
    bad = findings.limit(examples).collect()
    if bad:
        raise AuditError(f"{what}: e.g. {[r.asDict() for r in bad]}")


def require_ok(findings: DataFrame, what: str, flag: str = "ok") -> None:
    """Raise when any row has a false or null ``flag``."""
    require_none(findings.filter(~F.coalesce(F.col(flag), F.lit(False))), what)


def within(a: F.Column, b: F.Column, rel: float, absolute: float = 0.0) -> F.Column:
    """``|a - b| <= absolute + rel x |b|``; false when either side is null."""
    return F.coalesce(F.abs(a - b) <= F.lit(absolute) + F.lit(rel) * F.abs(b), F.lit(False))


# --- V1 shares ----------------------------------------------------------------


def audit_shares(link_fuel: DataFrame, control_totals: DataFrame, fuel: DataFrame) -> DataFrame:
    """Per allocation group: mile mixes sum to 1 and gallons to the target.

    Groups are (county, fuel category) for Class I line haul, whose target
    is the county control total, and (carrier, fuel category) otherwise,
    whose target is the carrier's statewide amount. Null sums fail.
    """
    is_c1 = (F.col("rr_group") == C.CLASS_I) & (F.col("friylab") == C.LINE_HAUL)
    keyed = link_fuel.select(
        F.when(is_c1, F.lit("county")).otherwise(F.lit("carrier")).alias("group_kind"),
        F.when(is_c1, F.col("stcntyfips").cast("string")).otherwise(F.col("carrier")).alias("group_value"),
        "friylab",
        "milemx",
        "link_fuel_consmp",
    )
    sums = keyed.groupBy("group_kind", "group_value", "friylab").agg(
        F.sum("milemx").alias("mix_sum"), F.sum("link_fuel_consmp").alias("gallons")
    )
    county_t = control_totals.select(
        F.lit("county").alias("group_kind"),
        F.col("stcntyfips").cast("string").alias("group_value"),
        F.lit(C.LINE_HAUL).alias("friylab"),
        F.col("county_gallons").alias("target"),
    )
    carrier_t = fuel.select(
        F.lit("carrier").alias("group_kind"),
        F.col("carrier").alias("group_value"),
        "friylab",
        F.col("st_fuel_consmp").alias("target"),
    )
    targets = county_t.unionByName(carrier_t)
    out = sums.join(F.broadcast(targets), ["group_kind", "group_value", "friylab"], "left")
    ok = within(F.col("mix_sum"), F.lit(1.0), 0.0, C.MIX_TOLERANCE) & within(
        F.col("gallons"), F.col("target"), C.RELATIVE_TOLERANCE
    )
    return out.withColumn("ok", ok)


# --- V2 conservation ----------------------------------------------------------


def audit_yard_pool(scc_rows: DataFrame, yard_fuel: DataFrame, rel: float = C.RELATIVE_TOLERANCE) -> DataFrame:
    """Per year: yard-category gallons before and after the redistribution."""
    before = scc_rows.filter(F.col("scc") == C.SCC_YARD).groupBy("year").agg(F.sum("gallons").alias("before"))
    after = yard_fuel.groupBy("year").agg(F.sum("gallons").alias("after"))
    return _conservation("yard_pool", before, after, rel)


def _conservation(check: str, before: DataFrame, after: DataFrame, rel: float) -> DataFrame:
    """Per year: both totals, their difference and whether it is within ``rel``.

    ``diff`` is taken between the totals rounded to their published
    precision: the raw difference of two equal sums added in different
    orders is rounding noise, not a finding.
    """
    out = before.join(after, "year", "full")
    out = out.select(
        F.lit(check).alias("check"),
        "year",
        "before",
        "after",
        (sig_round(F.col("after"), SIGNIFICANT_DIGITS) - sig_round(F.col("before"), SIGNIFICANT_DIGITS)).alias("diff"),
    )
    return out.withColumn("ok", within(F.col("after"), F.col("before"), rel))


def audit_conservation(
    scc_rows: DataFrame,
    yard_fuel: DataFrame,
    amortized: DataFrame,
    regions: DataFrame,
    weights: DataFrame,
    county_dim: DataFrame,
    rel: float = C.RELATIVE_TOLERANCE,
) -> DataFrame:
    """Totals before and after the yard redistribution and the grant add-back.

    ``yard_pool``: yard-category gallons of the county rows against the
    redistributed yard gallons, per year. ``grant_total``: amortised grant
    tons against the part whose region has a usable yard in a member
    county, per year.
    """
    pool = audit_yard_pool(scc_rows, yard_fuel, rel)
    before = amortized.groupBy("year").agg(F.sum("nox_tons").alias("before"))
    keys = county_dim.select("stcntyfips", name_key("county_name").alias("__key"))
    yard_keys = weights.select("stcntyfips").distinct().join(F.broadcast(keys), "stcntyfips", "inner").select("__key")
    reached = (
        regions.select("region", name_key("county_name").alias("__key"))
        .join(yard_keys, "__key", "left_semi")
        .select("region")
        .distinct()
    )
    after = amortized.join(F.broadcast(reached), "region", "left_semi").groupBy("year").agg(
        F.sum("nox_tons").alias("after")
    )
    after = before.select("year").join(after, "year", "left").withColumn(
        "after", F.coalesce(F.col("after"), F.lit(0.0))
    )
    grants = _conservation("grant_total", before, after, rel)
    return pool.unionByName(grants)


def audit_grant_credit(
    amortized: DataFrame,
    regions: DataFrame,
    county_dim: DataFrame,
    uncontrolled: DataFrame,
    rel: float = C.RELATIVE_TOLERANCE,
) -> DataFrame:
    """Per region and year: granted NOX tons against those that the finished inventory adds to yards.

    The credited tons are read from the inventory as uncontrolled tons less
    the grams in tons, over the yards of the region's member counties. A
    region without yards is credited 0.
    """
    yards = uncontrolled.filter((F.col("scc") == C.SCC_YARD) & (F.col("pollutant") == "NOX"))
    added = F.col("uncontrolled_em_quant_ton") - F.col("em_quant") / F.lit(C.GRAMS_PER_US_TON)
    member = name_key("county_name").alias("member")
    members = regions.select("region", member).distinct().join(F.broadcast(county_dim.select("stcntyfips", member)), "member")
    credited = (
        yards.select("stcntyfips", "year", "eis_facility_id", added.alias("added"))
        .join(F.broadcast(members), "stcntyfips")
        .groupBy("region", "year")
        .agg(F.sum("added").alias("credited"), F.countDistinct("eis_facility_id").alias("n_yards"))
    )
    out = amortized.join(credited, ["region", "year"], "left").select(
        "region",
        "year",
        F.col("nox_tons").alias("granted"),
        F.coalesce("credited", F.lit(0.0)).alias("credited"),
        F.coalesce("n_yards", F.lit(0)).alias("n_yards"),
    )
    diff = sig_round(F.col("credited"), SIGNIFICANT_DIGITS) - sig_round(F.col("granted"), SIGNIFICANT_DIGITS)
    return out.withColumn("diff", diff).withColumn("ok", within(F.col("credited"), F.col("granted"), rel))


# --- V3 coverage --------------------------------------------------------------


def audit_coverage(
    carrier_rows: DataFrame,
    carrier_groups: DataFrame,
    fuel_usage: DataFrame,
    county_shares: DataFrame,
    links: DataFrame,
) -> DataFrame:
    """Keys found on one side only, as (kind, value) findings.

    carrier_no_group, carrier_no_fuel, fuel_no_track, share_no_track and
    link_no_county; matching is exact.
    """
    carriers = carrier_rows.select("carrier").distinct()
    groups = carrier_groups.select("carrier").distinct()
    no_group = carriers.join(groups, "carrier", "left_anti").select(
        F.lit("carrier_no_group").alias("kind"), F.col("carrier").alias("value")
    )
    with_fuel = fuel_usage.filter(F.col("line_haul").isNotNull() | F.col("yard").isNotNull()).select(
        F.col("rr_carrier").alias("carrier")
    )
    no_fuel = (
        carriers.join(groups, "carrier", "left_semi")
        .join(with_fuel, "carrier", "left_anti")
        .select(F.lit("carrier_no_fuel").alias("kind"), F.col("carrier").alias("value"))
    )
    no_track = (
        fuel_usage.select(F.col("rr_carrier").alias("carrier"))
        .join(carriers, "carrier", "left_anti")
        .select(F.lit("fuel_no_track").alias("kind"), F.col("carrier").alias("value"))
    )
    c1_counties = (
        carrier_rows.filter((F.col("rr_group") == C.CLASS_I) & (F.col("friylab") == C.LINE_HAUL))
        .select("stcntyfips")
        .distinct()
    )
    share_no_track = (
        county_shares.select(F.col("fips").alias("stcntyfips"))
        .join(c1_counties, "stcntyfips", "left_anti")
        .select(F.lit("share_no_track").alias("kind"), F.col("stcntyfips").cast("string").alias("value"))
    )
    in_state = F.col("stateab") == C.STATE_AB  # of any network group
    link_no_county = links.filter(in_state & F.col("stcntyfips").isNull()).select(
        F.lit("link_no_county").alias("kind"), F.col("fraarcid").cast("string").alias("value")
    )
    return no_group.unionByName(no_fuel).unionByName(no_track).unionByName(share_no_track).unionByName(link_no_county)


def lost_fuel(link_fuel: DataFrame, control_totals: DataFrame, fuel: DataFrame) -> DataFrame:
    """Gallons that no link receives, per allocation target.

    (kind, key, friylab, target, allocated, lost): county control totals
    of counties without Class I line-haul track, and carrier amounts of
    carriers without track of that fuel category.
    """
    shares = audit_shares(link_fuel, control_totals, fuel)
    county_t = control_totals.select(
        F.lit("county").alias("group_kind"),
        F.col("stcntyfips").cast("string").alias("group_value"),
        F.lit(C.LINE_HAUL).alias("friylab"),
        F.col("county_gallons").alias("target"),
    )
    carrier_t = fuel.filter(F.col("st_fuel_consmp").isNotNull()).select(
        F.lit("carrier").alias("group_kind"),
        F.col("carrier").alias("group_value"),
        "friylab",
        F.col("st_fuel_consmp").alias("target"),
    )
    targets = county_t.unionByName(carrier_t)
    got = shares.select("group_kind", "group_value", "friylab", F.col("gallons").alias("allocated"))
    out = targets.join(got, ["group_kind", "group_value", "friylab"], "left")
    out = out.withColumn("allocated", F.coalesce(F.col("allocated"), F.lit(0.0)))
    out = out.withColumn("lost", F.col("target") - F.col("allocated"))
    return out.filter(F.abs(F.col("lost")) > F.lit(C.RELATIVE_TOLERANCE) * F.abs(F.col("target")))


# --- V4 uniqueness ------------------------------------------------------------


def audit_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that occur on more than one row, with ``n_rows``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1)


# --- V5 domains ---------------------------------------------------------------


def audit_domains(carrier_rows: DataFrame, expected: dict[str, list[str]] = C.EXPECTED_CARRIER_DOMAINS) -> DataFrame:
    """Sorted distinct network groups used per audited carrier, against the expected set."""
    spark = carrier_rows.sparkSession
    exp = spark.createDataFrame(
        [(k, sorted(v)) for k, v in expected.items()], "carrier string, expected array<string>"
    )
    used = (
        carrier_rows.filter(F.col("carrier").isin(*expected))
        .groupBy("carrier")
        .agg(F.sort_array(F.collect_set("rr_netgrp")).alias("used"))
    )
    out = exp.join(used, "carrier", "left").withColumn(
        "used", F.coalesce(F.col("used"), F.array().cast("array<string>"))
    )
    return out.select("carrier", "used", "expected", (F.col("used") == F.col("expected")).alias("ok"))


# --- V6 completeness ----------------------------------------------------------


def audit_completeness(
    factors: DataFrame,
    series: DataFrame,
    counties: DataFrame,
    programme: DataFrame,
    n_years: int = C.LAST_YEAR - C.FIRST_YEAR + 1,
    n_counties: int = C.EXPECTED_COUNTY_COUNT,
    n_programme: int = C.EXPECTED_PROGRAMME_COUNTIES,
) -> DataFrame:
    """Expected against found counts of the factor grid, projections and counties."""
    cells = factors.agg(
        (F.count_distinct("scc", "pollutant") * F.lit(n_years)).alias("expected"),
        F.count(F.col("em_fac")).alias("found"),
    ).select(F.lit("factor_cells").alias("check"), F.lit("all").alias("subject"), "expected", "found")
    proj = series.groupBy("series").agg(F.count(F.col("factor")).alias("found")).select(
        F.lit("projection_years").alias("check"),
        F.col("series").alias("subject"),
        F.lit(n_years).cast("bigint").alias("expected"),
        "found",
    )
    cnt = counties.agg(F.count(F.lit(1)).alias("found")).select(
        F.lit("counties").alias("check"), F.lit("all").alias("subject"), F.lit(n_counties).cast("bigint").alias("expected"), "found"
    )
    prog = programme.agg(F.count(F.when(F.col("listed"), 1)).alias("found")).select(
        F.lit("programme_counties").alias("check"),
        F.lit("all").alias("subject"),
        F.lit(n_programme).cast("bigint").alias("expected"),
        "found",
    )
    out = cells.unionByName(proj).unionByName(cnt).unionByName(prog)
    return out.select(
        "check", "subject", F.col("expected").cast("bigint"), F.col("found").cast("bigint"),
        (F.col("expected") == F.col("found")).alias("ok"),
    )


# --- V7 implied rates ---------------------------------------------------------


def implied_rates(inventory: DataFrame, base_year: int = C.BASE_YEAR) -> DataFrame:
    """Recover factor, growth and county share from the inventory.

    Per (year, county, SCC, pollutant): ``implied_fac`` = grams / gallons
    (should equal the factor); ``growth`` = grams / base-year grams of the
    same county, SCC and pollutant; ``county_share`` = the county's share
    of the statewide grams of its (year, SCC, pollutant). Totals are
    grouped aggregates joined back, not windows, so the hot county does
    not put a whole group in one task.
    """
    keys = ["year", "stcntyfips", "scc", "pollutant"]
    cell = inventory.groupBy(*keys).agg(
        F.sum("em_quant").alias("grams"), F.sum("gallons").alias("gallons"), F.avg("em_fac").alias("em_fac")
    )
    base = cell.filter(F.col("year") == base_year).select(
        "stcntyfips", "scc", "pollutant", F.col("grams").alias("base_grams")
    )
    state = cell.groupBy("year", "scc", "pollutant").agg(F.sum("grams").alias("state_grams"))
    out = cell.join(base, ["stcntyfips", "scc", "pollutant"], "left").join(
        bounded_broadcast(state), ["year", "scc", "pollutant"], "left"
    )
    out = out.select(
        *keys,
        "em_fac",
        "grams",
        "gallons",
        safe_divide(F.col("grams"), F.col("gallons")).alias("implied_fac"),
        safe_divide(F.col("grams"), F.col("base_grams")).alias("growth"),
        safe_divide(F.col("grams"), F.col("state_grams")).alias("county_share"),
    )
    return out.withColumn(
        "factor_ok",
        F.when(F.col("implied_fac").isNull(), F.lit(None)).otherwise(
            within(F.col("implied_fac"), F.col("em_fac"), 1e-9, 1e-12)
        ),
    )


# --- V8 fuel from a submission --------------------------------------------------


def fuel_from_submission(
    submitted: DataFrame,
    raw: DataFrame,
    tolerance: float = C.SUBMISSION_FUEL_TOLERANCE,
) -> DataFrame:
    """Gallons per SCC recovered from submitted annual CO2 tons, against raw fuel.

    ``submitted``: scanned records (period, pollutant, scc, tons);
    ``raw``: (scc, gallons) of the same year.
    """
    co2 = submitted.filter((F.col("period") == "A") & (F.col("pollutant") == "CO2"))
    sub = co2.groupBy("scc").agg(
        (F.sum("tons") * F.lit(C.GRAMS_PER_US_TON) / F.lit(C.CO2_G_PER_GAL)).alias("gallons_sub")
    )
    out = sub.join(raw.select("scc", F.col("gallons").alias("gallons_raw")), "scc", "full")
    out = out.withColumn("ratio", safe_divide(F.col("gallons_sub"), F.col("gallons_raw")))
    return out.withColumn("ok", F.coalesce(F.abs(F.col("ratio") - 1) <= F.lit(tolerance), F.lit(False)))


# --- V9 inventory comparison ----------------------------------------------------


def compare_inventories(
    current: DataFrame,
    prior: DataFrame,
    keys: list[str],
    value: str = "tons",
    rel: float = 0.01,
) -> DataFrame:
    """Current against prior values on ``keys``: difference, percent and a flag.

    Rows on one side only keep a null on the other; ``within_tolerance`` is
    false for them.
    """
    cur = current.groupBy(*keys).agg(F.sum(value).alias("current"))
    pri = prior.groupBy(*keys).agg(F.sum(value).alias("prior"))
    out = cur.join(pri, keys, "full")
    out = out.withColumn("diff", F.col("current") - F.col("prior"))
    out = out.withColumn("pct_diff", safe_divide(F.col("diff") * 100, F.col("prior")))
    return out.withColumn("within_tolerance", within(F.col("current"), F.col("prior"), rel))


def compare_yards(submitted: DataFrame, now: DataFrame) -> DataFrame:
    """Tons per (year, facility, pollutant) of an earlier submission and of the inventory, side by side.

    Facilities match by id alone. A side without a row is null, and so is the
    difference then; the percentage is null also where nothing was submitted.
    """
    keys = ["year", "eis_facility_id", "pollutant"]
    before = submitted.groupBy(*keys).agg(F.sum("tons").alias("tons_submitted"))
    out = before.join(now.groupBy(*keys).agg(F.sum("tons").alias("tons_now")), keys, "full")
    out = out.withColumn("diff", F.col("tons_now") - F.col("tons_submitted"))
    return out.withColumn("pct_diff", safe_divide(F.col("diff") * 100, F.col("tons_submitted")))


# --- V10 network comparison -----------------------------------------------------


def compare_networks(new: DataFrame, old: DataFrame, tolerance: float = C.NETWORK_MIX_TOLERANCE) -> DataFrame:
    """Two link-fuel vintages per (carrier, fuel category).

    Mean gallons, mean total miles and summed mile mix of each side;
    ``equal`` when both mix sums exist and differ by at most ``tolerance``.
    """

    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy("carrier", "friylab").agg(
            F.avg("link_fuel_consmp").alias(f"gal_{tag}"),
            F.avg("totnetmiles").alias(f"miles_{tag}"),
            F.sum("milemx").alias(f"mix_{tag}"),
        )

    out = side(new, "new").join(side(old, "old"), ["carrier", "friylab"], "full")
    eq = F.coalesce(F.abs(F.col("mix_new") - F.col("mix_old")) <= F.lit(tolerance), F.lit(False))
    return out.select(
        "carrier", "friylab", "gal_new", "gal_old", "miles_new", "miles_old", "mix_new", "mix_old", eq.alias("equal")
    )


def network_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """Links that were added, retired or changed between two deliveries.

    Compares the columns that both have; two nulls are equal, and text and
    numbers are compared exactly. ``changed_columns`` is empty for added and
    retired links.
    """
    shared = sorted(set(new.columns) & set(old.columns) - {"fraarcid"})
    n = new.select("fraarcid", F.struct(*shared).alias("new"))
    o = old.select("fraarcid", F.struct(*shared).alias("old"))
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in shared])
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "retired").otherwise("changed")
    out = n.join(o, "fraarcid", "full").filter(~F.col("new").eqNullSafe(F.col("old"))).withColumn("change", change)
    return out.select(
        "fraarcid",
        "change",
        F.when(F.col("change") == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.col("old.miles").alias("miles_old"),
        F.col("new.miles").alias("miles_new"),
    )


# --- V11 carrier x county matrix ------------------------------------------------


def carrier_county_matrix(
    carrier_rows: DataFrame, county_shares: DataFrame, carriers: list[str] = ("BNSF", "KCS", "UP")
) -> DataFrame:
    """County x Class I carrier link counts beside the county shares, with totals.

    One row per county with Class I line-haul track or a share, plus a
    totals row with a null county. ``no_track`` marks counties that have a
    share but no Class I track: their fuel is assigned but never allocated.
    """
    rows = carrier_rows.filter(
        (F.col("rr_group") == C.CLASS_I) & (F.col("friylab") == C.LINE_HAUL) & F.col("stcntyfips").isNotNull()
    )
    names = [f"n_{c.lower()}" for c in carriers]
    counts = rows.groupBy("stcntyfips").pivot("carrier", list(carriers)).agg(F.count(F.lit(1)))
    counts = counts.select("stcntyfips", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(n) for c, n in zip(carriers, names)])
    shares = county_shares.select(F.col("fips").alias("stcntyfips"), "county_pct")
    out = counts.join(shares, "stcntyfips", "full").select(
        "stcntyfips", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names], "county_pct"
    )
    totals = out.agg(*[F.sum(n).cast("bigint").alias(n) for n in names], F.sum("county_pct").alias("county_pct"))
    totals = totals.select(F.lit(None).cast("int").alias("stcntyfips"), *names, "county_pct")
    both = out.unionByName(totals)
    no_track = F.col("county_pct").isNotNull() & F.forall(F.array(*[F.col(n) for n in names]), lambda x: x == 0)
    return both.withColumn("no_track", F.coalesce(no_track, F.lit(False)))


# --- V12 yard reconciliation ----------------------------------------------------


def reconcile_yards(network_yards: DataFrame, external_yards: DataFrame) -> DataFrame:
    """Match network yard names with external yards on (county, name key).

    ``network_yards``: (fraarcid, stcntyfips, yardname_v1) of yard links;
    one row per name key statewide is kept, the link with the smallest id.
    ``external_yards``: yard weights (eis_facility_id, stcntyfips,
    yard_name). The result has found flags for both sides.
    """
    net = network_yards.select("fraarcid", "stcntyfips", name_key("yardname_v1").alias("name_key")).filter(
        F.col("name_key").isNotNull() & (F.col("name_key") != "")
    )
    first = net.groupBy("name_key").agg(F.min_by(F.struct("fraarcid", "stcntyfips"), F.col("fraarcid")).alias("s"))
    net = first.select("name_key", F.col("s.fraarcid").alias("fraarcid"), F.col("s.stcntyfips").alias("stcntyfips"))
    ext = external_yards.select("eis_facility_id", "stcntyfips", name_key("yard_name").alias("name_key"))
    out = net.withColumn("__n", F.lit(True)).join(
        ext.withColumn("__e", F.lit(True)), ["stcntyfips", "name_key"], "full"
    )
    return out.select(
        "stcntyfips",
        "name_key",
        F.coalesce(F.col("__n"), F.lit(False)).alias("found_network"),
        F.coalesce(F.col("__e"), F.lit(False)).alias("found_external"),
        "fraarcid",
        "eis_facility_id",
    )


def reconcile_register(yards: DataFrame, register: DataFrame, counties: DataFrame) -> DataFrame:
    """Each yard beside the county and position that the facility register has for it.

    A yard listed twice gives two rows, one that is not listed gives null
    register columns. ``county_agrees`` ignores case and surrounding white space.
    """
    listed = register.filter(F.col("state") == C.STATE_AB).select(
        "eis_facility_id",
        "eis_unit_id",
        F.lit(True).alias("found"),
        F.col("county").alias("register_county"),
        F.col("site_latitude").alias("register_latitude"),
        F.col("site_longitude").alias("register_longitude"),
    )
    out = yards.select("eis_facility_id", "stcntyfips", "yard_name").join(listed, "eis_facility_id", "left")
    out = out.join(F.broadcast(counties.select("stcntyfips", "county_name")), "stcntyfips", "left")
    agrees = name_key("register_county") == name_key("county_name")
    return out.withColumn("found", F.col("found").isNotNull()).withColumn("county_agrees", agrees)
