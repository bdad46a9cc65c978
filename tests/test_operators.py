"""Operator tests against brute force or NumPy, on small inputs built here (values are made up)."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.functions import round_half_even
from storelens.operators import churn, dbscan, drift, explore, features, forecast, kmeans, proximity, ranking, segmentation, timeseries
from storelens.operators.quantiles import exact_quantiles


def _np_quantile(values, p):
    return float(np.quantile(np.array(values, dtype=float), p))


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(7)
    rows = []
    for g in ["a", "b", None]:
        for _ in range(3000):
            v = rnd.choice([rnd.gauss(0, 1), float(rnd.randint(0, 5))])
            rows.append((g, v))
    rows += [("a", None), ("b", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.2, 0.5, 0.995, 1.0]
    got = {(r["g"], r["q_index"]): r["q"] for r in exact_quantiles(df, "v", probs, keys=["g"]).collect()}
    for g in ["a", "b", None]:
        vals = [v for gg, v in rows if gg == g and v is not None and not math.isnan(v)]
        for i, p in enumerate(probs):
            assert got[(g, i)] == pytest.approx(_np_quantile(vals, p), abs=1e-12)


def test_global_row_number_and_running_sum(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["x", "y"]), rnd.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    numbered = ranking.global_row_number(df, ["v", "id"], "rn", keys=["g"], partitions=7).collect()
    for g in ["x", "y"]:
        want = sorted((v, i) for gg, v, i in rows if gg == g)
        got = sorted((r["rn"], (r["v"], r["id"])) for r in numbered if r["g"] == g)
        assert [t for _, t in got] == want
    sums = ranking.global_running_sum(df, [F.col("v").desc(), F.col("id").desc()], ["v"], partitions=5).collect()
    order = sorted(rows, key=lambda r: (-r[1], -r[2]))
    running, expect = 0, {}
    for _, v, i in order:
        running += v
        expect[i] = running
    assert all(r["v_cum"] == expect[r["id"]] for r in sums)


def test_quintile_scores_share_ties(spark):
    # 1,2,2,2,3,4,5,6,7,8,9 gives F = 1,1,1,1,2,3,3,4,4,5,5
    values = [1, 2, 2, 2, 3, 4, 5, 6, 7, 8, 9]
    df = spark.createDataFrame([(f"c{i}", 1, v, float(v)) for i, v in enumerate(values)], "customer_id string, recency int, frequency long, monetary double")
    scored = features.score_rfm(df, features.rfm_edges(df)).orderBy("frequency", "customer_id").collect()
    assert [r["F"] for r in scored] == [1, 1, 1, 1, 2, 3, 3, 4, 4, 5, 5]
    repeated = [1, 1, 1, 1, 1, 1, 2, 3, 4, 5]
    df2 = spark.createDataFrame([(f"c{i}", v, v, float(v)) for i, v in enumerate(repeated)], "customer_id string, recency int, frequency long, monetary double")
    out = features.score_rfm(df2, features.rfm_edges(df2)).collect()
    assert all(1 <= r["F"] <= 5 and 1 <= r["R"] <= 5 for r in out)


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (1.015,)], "x double")
    got = df.select(round_half_even("x").alias("r0"), round_half_even("x", 2).alias("r2")).collect()
    assert [r["r0"] for r in got[:3]] == [0.0, 2.0, 2.0]
    assert got[3]["r2"] == pytest.approx(1.01)


def test_segment_rank_ties(spark):
    rows = []
    for cluster, total in enumerate([9, 9, 5, 5, 5, 1]):
        rows.append((cluster, total))
    df = spark.createDataFrame(rows, "cluster int, rfm_total int")
    ranks = {r["cluster"]: r["rank"] for r in segmentation.segment_names(df).collect()}
    assert [ranks[c] for c in range(6)] == [1, 1, 4, 4, 4, 6]


def test_risk_bands(spark):
    df = spark.createDataFrame([("a", 0.0), ("b", 0.3), ("c", 0.6), ("d", 1.0), ("e", None)], "customer_id string, churn_probability double")
    bands = {r["customer_id"]: r["churn_risk"] for r in churn.risk_bands(df).collect()}
    assert bands == {"a": None, "b": "Low Risk", "c": "Medium Risk", "d": "High Risk", "e": None}


def test_churn_cohort_boundaries(spark):
    d = dt.date(2025, 6, 30)
    rows = [("anchor", d)]
    for name, back in [("d181", 181), ("d180", 180), ("d91", 91), ("d90", 90)]:
        rows.append((name, d - dt.timedelta(days=back)))
    df = spark.createDataFrame(rows, "customer_id string, date date")
    got = {r["customer_id"]: r["churned"] for r in churn.churn_labels(df).collect()}
    assert got == {"d180": 1, "d91": 1}


def test_psi_bins_and_constant_baseline(spark):
    base = spark.createDataFrame([("f", 0.0), ("f", 1.0), ("f", 2.0)], "feature string, value double")
    cur = spark.createDataFrame([("f", v) for v in [-1.0, 0.0, 1.0, 2.0, 3.0]], "feature string, value double")
    edges = drift.baseline_edges(base).collect()[0]["edges"]
    assert edges == pytest.approx([i / 5 for i in range(11)])
    # Left-closed bins, the last closed; -1 and 3 fall in no bin but count in the totals.
    counts = [0] * 10
    for v in [0.0, 1.0, 2.0]:
        counts[min(sum(1 for x in edges if x <= v) - 1, 9)] += 1
    e = [(c + 1e-4) / 3 for c in counts]
    a = [(c + 1e-4) / 5 for c in counts]
    want = round(sum((x - y) * math.log(x / y) for x, y in zip(a, e)), 4)
    assert drift.psi(base, cur).collect()[0]["psi"] == pytest.approx(want, abs=1e-12)
    const = spark.createDataFrame([("f", 1.0)] * 3, "feature string, value double")
    assert drift.psi(const, cur).collect()[0]["psi"] == 0.0


def test_monthly_and_quarterly_gaps(spark):
    rows = [(dt.date(2024, 1, 5), 10.0, "Online"), (dt.date(2024, 3, 5), 5.0, "In-Store"), (dt.date(2024, 8, 1), 1.0, "online")]
    df = spark.createDataFrame(rows, "date date, revenue double, channel string")
    months = {r["month_end"]: r["revenue"] for r in explore.monthly_revenue(df).collect()}
    assert months[dt.date(2024, 2, 29)] == 0.0 and len(months) == 8
    quarters = [r["quarter_end"] for r in explore.quarterly_channel_revenue(df).collect()]
    assert quarters == [dt.date(2024, 3, 31), dt.date(2024, 9, 30)]


def test_roc_auc_matches_pairwise_count(spark):
    rnd = random.Random(11)
    rows = [(f"c{i}", rnd.randint(0, 1), round(rnd.random(), 2)) for i in range(300)]
    df = spark.createDataFrame(rows, "customer_id string, churned int, score double")
    pos = [s for _, y, s in rows if y == 1]
    neg = [s for _, y, s in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    got = churn.roc_auc(df).collect()[0]["auc"]
    assert got == pytest.approx(round(wins / (len(pos) * len(neg)), 4))


def test_ridge_matches_closed_form(spark):
    rnd = np.random.default_rng(5)
    n, p = 200, 3
    x = rnd.normal(size=(n, p))
    y = x @ np.array([1.0, -2.0, 0.5]) + 3 + rnd.normal(scale=0.1, size=n)
    rows = [(float(y[i]), *map(float, x[i]), "train" if i < 150 else "test") for i in range(n)]
    df = spark.createDataFrame(rows, "y double, a double, b double, c double, split string")
    model = forecast.fit_ridge(df, ["a", "b", "c"], alpha=0.5)
    pred = forecast.ridge_predict(df.where("split = 'test'"), model, ["a", "b", "c"]).orderBy("y").collect()
    xt, yt = x[:150], y[:150]
    mu, sd = xt.mean(axis=0), xt.std(axis=0)
    z = (xt - mu) / sd
    w = np.linalg.solve(z.T @ z + 0.5 * np.eye(p), z.T @ (yt - yt.mean()))
    want = {float(y[i]): yt.mean() + ((x[i] - mu) / sd) @ w for i in range(150, n)}
    for r in pred:
        assert r["_pred"] == pytest.approx(want[r["y"]], rel=1e-9, abs=1e-9)


@pytest.mark.parametrize(
    ("feature", "history", "wanted"),
    [
        ("lag_1", [1.0, 4.0], [4.0, 4.0, 4.0]),
        ("lag_7", [1.0, 2.0, 6.0], [3.0, 3.0, 3.0]),  # short history: mean of what there is
        ("lag_7", [9.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0], [1.0, 2.0, 3.0]),
        ("roll_mean_7", [9.0, 0.0, 0.0, 7.0, 0.0, 0.0, 0.0, 0.0], [1.0, 8 / 7, 64 / 49]),
        ("roll_std_30", [1.0, 3.0], [1.0, math.sqrt(8 / 9), 0.8745919137963014]),
        ("is_weekend", [5.0], [1.0, 1.0, 0.0]),
    ],
)
def test_recursive_forecast_worked_by_hand(spark, feature, history, wanted):
    """The model passes one feature through, so each forecast is that feature's value."""
    friday = dt.date(2024, 3, 1)
    days = [friday - dt.timedelta(days=n) for n in range(len(history))][::-1]
    daily = spark.createDataFrame(
        [(d, math.expm1(y)) for d, y in zip(days, history, strict=True)], "date date, revenue double"
    )
    names = timeseries.LOG_FEATURES
    model = spark.range(1).select(
        F.lit(0.0).alias("_ybar"),
        F.array(*[F.lit(float(n == feature)) for n in names]).alias("coef"),
        *[F.lit(0.0).alias(f"_m_{n}") for n in names],
        *[F.lit(1.0).alias(f"_s_{n}") for n in names],
    )
    rows = forecast.recursive_forecast(daily, model, horizon=3).orderBy("date").collect()
    assert [r["date"] for r in rows] == [friday + dt.timedelta(days=n) for n in (1, 2, 3)]
    assert [math.log1p(r["forecast_revenue"]) for r in rows] == pytest.approx(wanted)


def test_ranks_and_sums_on_a_large_input(spark):
    """More rows than range sampling looks at, with columns that the ranking does not need."""
    n = 400_000
    rows = spark.range(n, numPartitions=8).select(
        "id", F.md5(F.col("id").cast("string")).alias("hash"), (F.col("id") % 7).alias("value"), F.lit("more").alias("extra")
    )
    ranked = ranking.global_row_number(rows, ["hash", "id"], "rank", partitions=8)
    assert ranked.columns == [*rows.columns, "rank"]
    assert tuple(ranked.agg(F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()) == (n, 1, n)
    half = ranked.where(F.col("rank") <= n // 2).agg(F.count("*"), F.max("hash")).first()
    exact = rows.orderBy("hash", "id").limit(n // 2).agg(F.count("*"), F.max("hash")).first()
    assert tuple(half) == tuple(exact)
    summed = ranking.global_running_sum(rows, ["id"], ["value"], partitions=8)
    wrong = summed.where("value_cum != floor(id / 7) * 21 + (id % 7) * (id % 7 + 1) / 2")
    assert wrong.count() == 0


def test_quantiles_with_heavy_ties_and_null_groups(spark):
    rows = [(k, float(v)) for k in ("a", None) for v in [1] * 500 + [2] * 3 + [7] * 200]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {(r.k, r.q_index): r.q for r in exact_quantiles(df, "v", [0.0, 0.5, 0.71, 0.99], keys=["k"]).collect()}
    want = np.quantile([v for k, v in rows if k], [0.0, 0.5, 0.71, 0.99])
    assert got == {(k, i): pytest.approx(q) for k in ("a", None) for i, q in enumerate(want)}


def test_kmeans_recovers_separated_blobs(spark):
    rnd = random.Random(2)
    centres = [(0.0, 0.0), (10.0, 10.0), (-10.0, 10.0)]
    rows = [(f"p{i}", cx + rnd.gauss(0, 0.3), cy + rnd.gauss(0, 0.3)) for i, (cx, cy) in enumerate(centres * 40)]
    df = spark.createDataFrame(rows, "customer_id string, a double, b double")
    pts = kmeans.as_points(df, ["a", "b"])
    models = kmeans.fit_many(pts, [3], restarts=3, seed=1)
    labels = kmeans.assign(pts, models).collect()
    by_blob = {}
    for r in labels:
        blob = int(r["_id"][1:]) % 3
        by_blob.setdefault(blob, set()).add(r["cluster"])
    assert all(len(v) == 1 for v in by_blob.values()) and len({next(iter(v)) for v in by_blob.values()}) == 3


def _brute_dbscan(points, eps, min_samples):
    ids = sorted(points)
    nb = {a: [b for b in ids if b != a and math.dist(points[a], points[b]) <= eps] for a in ids}
    core = {a for a in ids if len(nb[a]) + 1 >= min_samples}
    comp = {}
    for a in sorted(core):
        if a in comp:
            continue
        stack, members = [a], set()
        while stack:
            x = stack.pop()
            if x in members:
                continue
            members.add(x)
            stack.extend(b for b in nb[x] if b in core and b not in members)
        root = min(members)
        for m in members:
            comp[m] = root
    numbers = {root: i for i, root in enumerate(sorted(set(comp.values())))}
    out = {}
    for a in ids:
        if a in core:
            out[a] = (numbers[comp[a]], True)
        else:
            near = [numbers[comp[b]] for b in nb[a] if b in core]
            out[a] = (min(near) if near else -1, False)
    return out


def test_dbscan_matches_brute_force(spark):
    rnd = random.Random(4)
    pts = {}
    for i in range(120):
        cx = [0.0, 3.0, 8.0][i % 3]
        pts[f"c{i:03d}"] = (cx + rnd.gauss(0, 0.4), rnd.gauss(0, 0.4), rnd.gauss(0, 0.4))
    pts["lonely"] = (50.0, 50.0, 50.0)
    df = spark.createDataFrame([(k, *v) for k, v in pts.items()], "customer_id string, a double, b double, c double")
    got = {r["customer_id"]: (r["cluster"], r["is_core"]) for r in dbscan.dbscan(df, ["a", "b", "c"], eps=0.5, min_samples=5).collect()}
    assert got == _brute_dbscan(pts, 0.5, 5)


def test_dbscan_follows_long_chains_past_an_extreme_point(spark):
    """A chain of 300 hops in shuffled order is one cluster, and so is a dense heap beside an outlier."""
    order = random.Random(5).sample(range(300), 300)
    rows = [(f"c{name:03d}", 0.4 * step, 0.0) for step, name in enumerate(order)]
    rows += [(f"h{i:03d}", 500.0 + i * 1e-4, 50.0) for i in range(200)] + [("x", 1e6, 1e6)]
    df = spark.createDataFrame(rows, "customer_id string, a double, b double")
    found = {r["customer_id"]: (r["cluster"], r["is_core"]) for r in dbscan.dbscan(df, ["a", "b"], 0.5, 3).collect()}
    assert found.pop("x") == (-1, False)
    assert {v[0] for k, v in found.items() if k[0] == "c"} == {0}
    assert {v for k, v in found.items() if k[0] == "h"} == {(1, True)}
    assert sum(not core for _, core in found.values()) == 2  # the ends of the chain


def test_crowded_groups_are_searched_until_the_first_hit(spark, monkeypatch):
    """Boxes are cut in half down to two comparisons; the hits equal those of comparing all points."""
    monkeypatch.setattr(proximity, "COMPARISONS", 2)
    rnd, eps = random.Random(8), 1.0
    side = proximity.cell_side(["a", "b"], eps)
    rows = []
    for _ in range(400):
        x, y = rnd.uniform(0, 4), rnd.uniform(0, 2) ** 2
        rows.append((int(x // side) * 100 + int(y // side), x, y))
    points = spark.createDataFrame(rows, "_group long, a double, b double")
    hits = {}
    for (g, *p), (h, *q) in itertools.product(rows, rows):
        if g < h and (p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2 <= eps * eps:
            hits[g, h] = hits.get((g, h), 0) + 1
    got = proximity.close_groups(points, points, ["a", "b"], eps, ["a", "b"], ["a_group", "b_group"], enough=10**9)
    assert {(r["a_group"], r["b_group"]): r["hits"] for r in got.collect()} == hits
    first = proximity.close_groups(points, points, ["a", "b"], eps, ["a", "b"], ["a_group", "b_group"]).collect()
    assert {(r["a_group"], r["b_group"]) for r in first} == set(hits) and sum(r["hits"] for r in first) < sum(hits.values())


def test_two_crowds_side_by_side_are_linked_without_comparing_them(spark):
    """100,000 points in each of two adjoining cells, and a third crowd just out of reach."""
    side = proximity.cell_side(["a", "b"], 1.0)
    crowd = spark.range(300_000).select(
        F.format_string("c%06d", "id").alias("customer_id"),
        ((F.rand(1) * 0.98 + 0.01 + F.element_at(F.array(F.lit(0), F.lit(1), F.lit(5)), (F.col("id") % 3 + 1).cast("int"))) * side).alias("a"),
        (F.rand(2) * side).alias("b"),
    )
    sizes = dbscan.dbscan(crowd, ["a", "b"], 1.0, 5).groupBy("cluster", "is_core").count().collect()
    assert sorted(map(tuple, sizes)) == [(0, True, 200_000), (1, True, 100_000)]


def test_kmeans_segments_are_profiles_of_the_nearest_centre(spark):
    names = segmentation.SEGMENT_FEATURES
    rnd = random.Random(6)
    rows = [(f"c{i}", *[10.0 * (i % 3) + rnd.gauss(0, 0.5) for _ in names], 3 + i % 3) for i in range(90)]
    feats = spark.createDataFrame(rows, ["customer_id", *names, "rfm_total"])
    points = segmentation.standardize(feats)
    sweep, models = segmentation.k_sweep(points, ks=[2, 3, 4], restarts=2)
    got = segmentation.named_segments(points, feats, sweep, models).collect()
    assert sorted(r["size"] for r in got) == [30, 30, 30]
    assert {r["rfm_total"]: r["segment"] for r in got} == {
        5.0: "Champions", 4.0: "Loyal Customers", 3.0: "Potential Loyalists"
    }
    assert len({r["silhouette"] for r in got}) == 1 and got[0]["silhouette"] > 0.8
    z = {r["customer_id"]: [r[c] for c in names] for r in points.collect()}
    for r in got:
        members = [v for v in z.values() if min(got, key=lambda s: math.dist(s["center"], v)) is r]
        assert len(members) == r["size"] and np.allclose(np.mean(members, axis=0), r["center"], atol=0.01)


def test_churn_model_report_adds_up(spark):
    rnd = random.Random(7)
    rows = [(f"c{i}", i % 2, "test" if i % 5 == 0 else "train", 1.0, 3.0 * (i % 2) + rnd.random() * 4) for i in range(400)]
    training = spark.createDataFrame(rows, "customer_id string, churned int, split string, weight double, frequency double")
    test, everyone = churn.score_held_out(training, training, ["frequency"], trees=5)
    r = churn.model_report(test, everyone).first()
    assert r["test_customers"] == r["low_risk"] + r["medium_risk"] + r["high_risk"] == 80
    assert r["test_churned"] == r["low_churned"] + r["medium_churned"] + r["high_churned"] == 40
    assert r["auc"] > 0.8 and r["precision_top20"] > 0.9 and r["churn_rate_pct"] == 50.0 and r["high_risk_customers"] > 0

    one_class = training.withColumn("churned", F.lit(0))
    r = churn.model_report(*churn.score_held_out(one_class, training, ["frequency"])).first()
    assert r["test_customers"] == 80 and r["test_churned"] == 0
    assert [r[c] for c in ("auc", "precision_top20", "low_risk", "high_churned", "high_risk_customers")] == [None] * 5


def test_later_sales_do_not_change_a_past_forecast(spark):
    start = dt.date(2023, 1, 1)
    series = [(start + dt.timedelta(days=i), 1000.0 + 100 * (i % 7) + i) for i in range(460)]
    schema = "date date, revenue double"
    full = {r["origin"]: r for r in forecast.origin_backtest(spark.createDataFrame(series, schema)).collect()}
    assert sorted(full) == [dt.date(2023, 12, 31), dt.date(2024, 1, 31), dt.date(2024, 2, 29)]
    assert all(r["rows"] == 30 and r["mape"] < 12 and r["passed"] and r["mae"] <= r["rmse"] for r in full.values())
    changed = [(d, v if d <= dt.date(2024, 1, 30) else 5 * v) for d, v in series]
    again = {r["origin"]: r for r in forecast.origin_backtest(spark.createDataFrame(changed, schema)).collect()}
    first = dt.date(2023, 12, 31)
    assert tuple(again[first]) == pytest.approx(tuple(full[first]))


def test_inventory_rules_for_products_without_sales(spark):
    from storelens.operators import inventory

    clean = spark.createDataFrame(
        [("p2", dt.date(2025, 12, 1), 4)], "product_id string, date date, quantity int"
    )
    products = spark.createDataFrame(
        [("p1", "One", "Sports", 10.0, 5.0), ("p2", "Two", "Sports", 10.0, 5.0)],
        "product_id string, product_name string, category string, price double, cost double",
    )
    stock = spark.createDataFrame([("p1", 7, 3), ("p2", 7, 3)], "product_id string, stock_on_hand int, lead_time_days int")
    recs = {r["product_id"]: r for r in inventory.inventory_recommendations(clean, products, stock).collect()}
    assert recs["p1"]["EOQ"] == 0 and recs["p1"]["days_of_stock"] == 700 and recs["p1"]["safety_stock"] == 0
    assert recs["p2"]["safety_stock"] == 0


def test_first_by_hash_equals_sorting(spark):
    rows = [(f"c{i:04d}", i % 3 if i % 7 else None) for i in range(900)]
    df = spark.createDataFrame(rows, "id string, label int").withColumn("code", F.md5("id"))
    sizes = df.groupBy("label").agg(F.floor(F.count("*") * 0.3).alias("wanted"))
    got = ranking.mark_first(df, "code", "id", sizes, ["label"], few=1).collect()
    assert len(got) == 900
    for label in (0, 1, 2, None):
        own = sorted((r["code"], r["id"]) for r in got if r["label"] == label)
        assert sorted((r["code"], r["id"]) for r in got if r["label"] == label and r["first"]) == own[: int(len(own) * 0.3)]
    none = df.agg(F.lit(0).alias("wanted"))
    assert ranking.mark_first(df, "code", "id", none).where("first").isEmpty()


def test_cluster_fit_equals_all_pairs(spark):
    names, rnd = ["a", "b"], random.Random(9)
    rows = [(f"c{i}", rnd.gauss(3.0 * (i % 3), 1.0), rnd.gauss(0.0, 1.0), i % 3) for i in range(300)] + [("alone", 50.0, 50.0, 3)]
    df = spark.createDataFrame(rows, "customer_id string, a double, b double, cluster int")
    points, labels = df.select("customer_id", *names), df.select("customer_id", "cluster")
    got = {r["customer_id"]: r for r in segmentation.cluster_fit(points, labels, names).collect()}
    for name, x, y, own in rows:
        away = {k: [(x - p) ** 2 + (y - q) ** 2 for n, p, q, c in rows if c == k and n != name] for k in range(4)}
        b, other = min((sum(d) / len(d), k) for k, d in away.items() if k != own and d)
        a = sum(away[own]) / len(away[own]) if away[own] else None
        want = 0.0 if a is None else (b - a) / max(a, b)
        assert got[name]["other_cluster"] == other and math.isclose(got[name]["silhouette"], want, abs_tol=1e-9)
        assert got[name]["misplaced"] == (want < 0)
    same = df.select("customer_id", F.lit(1.1).alias("a"), F.lit(0.1).alias("b"))
    assert {r["silhouette"] for r in segmentation.cluster_fit(same, labels, names).collect()} == {0.0}
    single = segmentation.cluster_fit(points, labels.withColumn("cluster", F.lit(0)), names)
    assert single.where("other_cluster is not null or silhouette is not null or misplaced is not null").isEmpty()


def test_headlines_are_readable(spark):
    kpis = "revenue double, transactions long, avg_order_value double, active_customers long, high_risk long"
    row = spark.createDataFrame([(12345678.0, 1234567, 1234.5, None, 1234)], kpis)
    days = spark.createDataFrame([(99999.6,), (0.0,)], "forecast_revenue double")
    got = {r["metric"]: r["shown"] for r in explore.headlines(row, days).collect()}
    assert got == {
        "revenue": "Rs.1.23Cr", "transactions": "1,234,567", "avg_order_value": "Rs.1234", "active_customers": None,
        "high_risk": "1234", "forecast_total": "Rs.100,000", "forecast_mean": "Rs.50,000", "forecast_peak": "Rs.100,000",
    }
    lakh = explore.headlines(row.withColumn("revenue", F.lit(250000.0)), days).where("metric = 'revenue'").first()
    assert lakh["shown"] == "Rs.2.5L" and lakh["value"] == 250000.0


def test_score_histogram_counts_every_group(spark):
    scores = "customer_id string, churn_probability double, churned int"
    test = spark.createDataFrame([(f"c{i}", i / 100, int(i > 60)) for i in range(100)], scores)
    got = churn.score_histogram(test, test.drop("churned")).groupBy("score_group").agg(F.sum("count"), F.max("bin")).collect()
    assert {tuple(r) for r in got} == {("all", 100, 40), ("retained", 61, 30), ("churned", 39, 30)}
    none = test.withColumn("churn_probability", F.lit(None).cast("double"))
    assert churn.score_histogram(none, none).isEmpty()
