"""Approximate reports stay within their stated error, and back-tests learn a plain pattern."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storelens.operators import forecast
from storelens.plans import jobs


def test_monthly_customers_are_near_the_exact_count(spark, sf001):
    month = F.trunc("date", "month").alias("month_start")
    exact = jobs.clean_rows(spark, sf001).groupBy(month).agg(F.count_distinct("customer_id").alias("n"), F.count("*").alias("rows"))
    wanted = {r["month_start"]: r for r in exact.collect()}
    got = jobs.approx_monthly_customers(spark, sf001).collect()
    assert {r["month_start"] for r in got} == set(wanted)
    for r in got:
        n = wanted[r["month_start"]]["n"]
        assert r["rows"] == wanted[r["month_start"]]["rows"]
        assert abs(r["approx_customers"] - n) <= (0 if n <= 1000 else 0.05 * n)


def test_rfm_scores_move_by_one_at_most(spark, sf001):
    exact = {r["customer_id"]: r for r in jobs.rfm_scores(spark, sf001).collect()}
    near = {r["customer_id"]: r for r in jobs.approx_rfm_scores(spark, sf001).collect()}
    assert set(near) == set(exact)
    for value, score, sign in (("recency", "R", -1), ("frequency", "F", 1), ("monetary", "M", 1)):
        assert all(near[c][value] == exact[c][value] and abs(near[c][score] - exact[c][score]) <= 1 for c in exact)
        assert sum(near[c][score] != exact[c][score] for c in exact) <= 0.1 * len(exact)
        ordered = [sign * r[score] for r in sorted(near.values(), key=lambda r: (r[value], sign * r[score]))]
        assert ordered == sorted(ordered)


def test_drift_is_near_the_exact_index(spark, sf001):
    exact = {r["feature"]: r for r in jobs.drift_report(spark, sf001).collect()}
    near = {r["feature"]: r for r in jobs.approx_temporal_psi(spark, sf001).collect()}
    assert set(near) == set(exact)
    for name, r in near.items():
        assert abs(r["psi"] - exact[name]["psi"]) <= max(0.01, 0.1 * exact[name]["psi"])
        assert [r["ref_mean"], r["cur_mean"]] == pytest.approx([exact[name]["ref_mean"], exact[name]["cur_mean"]])


@pytest.mark.parametrize(
    "backtest",
    [
        forecast.raw_ridge_backtest,
        lambda daily: forecast.tree_backtest(daily, "gbt", trees=5),
        lambda daily: forecast.tree_backtest(daily, "forest", trees=5),
    ],
    ids=["ridge", "gbt", "forest"],
)
def test_backtests_learn_a_weekly_pattern(spark, backtest):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(300)]
    revenue = {d: 1000.0 + 800.0 * (d.weekday() >= 5) for d in days}
    rows = backtest(spark.createDataFrame(list(revenue.items()), "date date, revenue double")).collect()
    assert sorted(r["date"] for r in rows) == days[-60:]
    assert all(r["actual"] == revenue[r["date"]] for r in rows)
    assert sum(abs(r["predicted"] - r["actual"]) for r in rows) / 60 < 100
