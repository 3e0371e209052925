"""Campaign results on audiences and purchases made up for the test."""

from __future__ import annotations

from tests.lines import frame, line
from tillroll.operators.transactions import classify_transactions
from tillroll.operators.value import campaign_results

SCHEMA = ("strategy string, customer_id long, segment string, is_at_risk boolean, "
          "clv_winsorized double")


def test_results_by_audience(spark):
    everyone, at_risk, high = ("A_target_everyone", "B_target_all_at_risk",
                               "C_target_high_value_at_risk")
    audiences = spark.createDataFrame(
        [(everyone, 1, "Champions", False, 90.0), (everyone, 2, "At Risk", True, 100.0),
         (everyone, 3, "Hibernating", True, None), (at_risk, 2, "At Risk", True, 100.0),
         (at_risk, 3, "Hibernating", True, None)], SCHEMA)
    sales = classify_transactions(frame(spark, [
        line("1", "10001", 1, "2012-01-01 10:00", 500, 1),
        line("2", "10001", 2, "2012-01-01 10:00", 10, 2), line("3", "10001", 1, "2012-01-02 10:00", 5, 2),
        line("4", "10001", 1, "2012-01-02 10:00", 5, None), line("5", "10001", 1, "2012-01-02 10:00", 5, 9)]))
    found = {r["strategy"]: r for r in campaign_results(audiences, sales).collect()}
    assert set(found) == {everyone, at_risk, high}
    a, b, c = found[everyone], found[at_risk], found[high]
    assert tuple(a)[1:5] == (3, 2, 1, 50.0)
    assert (a["recovered_revenue"], a["expected_recovered_value"], a["campaign_cost"]) == (25, 20.0, 15.0)
    assert (a["net_value"], a["roi"]) == (10.0, 10 / 15)
    assert tuple(b)[1:5] == (2, 2, 1, 50.0) and b["net_value"] == 15.0
    assert tuple(c)[1:] == (0, 0, 0, None, 0, 0.0, 0.0, 0.0, None)
