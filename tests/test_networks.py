"""Two deliveries of the network, freight flows and the facility register."""

import pytest

from tests.oracle import compare, duck
from tracktally.operators import audits as AU
from tracktally.plans import audit_queries as AQ
from tracktally.plans import audit_sql as S
from tracktally.plans import report_queries as RQ

CASES = [
    (AQ.compare_networks, S.COMPARE_NETWORKS_SQL),
    (AQ.reconcile_register, S.RECONCILE_REGISTER_SQL),
    (RQ.link_flows, S.LINK_FLOWS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, query, sql, folder):
    d = f"{data_root}/{folder}"
    compare(query(spark, d), duck(d), sql)


def test_network_changes(spark, data_root):
    columns = "fraarcid long, net string, miles double"
    new = spark.createDataFrame([(1, "M", 1.0), (2, "M", None), (3, None, 2.0), (5, "", 1.0)], columns)
    old = spark.createDataFrame([(1, "M", 1.0), (2, "m", 3.0), (4, "M", None), (5, None, 1.0)], columns)
    got = {r.fraarcid: tuple(r)[1:] for r in AU.network_changes(new, old).collect()}
    assert got == {
        2: ("changed", ["miles", "net"], 3.0, None),
        3: ("added", [], None, 2.0),
        4: ("retired", [], None, None),
        5: ("changed", ["net"], 1.0, 1.0),
    }
    changes = AQ.network_changes(spark, f"{data_root}/sf0.001")
    assert {r.change for r in changes.select("change").distinct().collect()} == {"added", "retired", "changed"}
