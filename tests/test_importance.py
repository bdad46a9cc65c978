"""Permutation importance and the day-by-day replay of reorder policies."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from storelens.operators import churn, replay


@pytest.fixture(scope="module")
def customers(spark):
    rng = np.random.default_rng(0)
    rows = [(f"c{i}", i % 2, float(i % 2 + rng.normal(0, 0.3)), float(rng.normal())) for i in range(400)]
    return spark.createDataFrame(rows, "customer_id string, churned int, useful double, useless double")


def test_only_the_useful_feature_matters(customers):
    model = Pipeline(stages=[VectorAssembler(inputCols=["useful", "useless"], outputCol="features"), LogisticRegression(labelCol="churned")])
    found = churn.permutation_importance(model.fit(customers), customers, ["useful", "useless"], repeats=5).collect()
    assert [r.feature for r in sorted(found, key=lambda r: r["rank"])] == ["useful", "useless"]
    drop = {r.feature: r.importance_mean for r in found}
    # A shuffled feature ranks at random, so the AUC falls from nearly 1 to about a half.
    assert 0.4 < drop["useful"] < 0.6 and abs(drop["useless"]) < 0.02


def slow_replay(units, point, quantity, lead):
    """One product, orders kept in a list."""
    stock, open_orders, lost, bad_days, placed = point + quantity, [], 0, 0, 0
    for day, wanted in enumerate(units):
        stock += sum(quantity for due in open_orders if due == day)
        open_orders = [due for due in open_orders if due > day]
        sold = min(stock, wanted)
        stock, lost, bad_days = stock - sold, lost + wanted - sold, bad_days + (sold < wanted)
        if quantity and stock + quantity * len(open_orders) <= point:
            open_orders.append(day + max(lead, 1))
            placed += 1
    return lost, bad_days, placed, stock


def test_products_replayed_together_equal_one_by_one():
    rng = np.random.default_rng(1)
    units = rng.poisson(3, (60, 90)) * rng.integers(0, 2, (60, 90))
    plan = [rng.integers(0, 40, 60), rng.integers(0, 50, 60), rng.integers(0, 120, 60)]
    plan[1][:5] = 0
    got = replay.replay(units, *plan)
    rows = zip(got["lost_units"], got["stockout_days"], got["orders"], got["closing_stock"], strict=True)
    assert list(rows) == [slow_replay(u, *p) for u, *p in zip(units, *plan, strict=True)]
    assert got["lost_units"].any() and got["orders"].any()
