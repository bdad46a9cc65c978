"""How often jobs read their input and how many tasks they start: both decide how they scale."""

import datetime as dt
import threading
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.operators import churn, cleaning, features, kmeans, quality
from storelens.plans import jobs
from storelens.sources import read_table


@pytest.fixture
def sales(spark):
    """300 sales whose rows are counted each time they are derived."""
    rows = [
        (f"c{i % 40}" if i % 9 else None, f"p{i % 7}", dt.date(2024, 1, 1) + dt.timedelta(i), 10.0 + i, "Online", 0.1) for i in range(300)
    ]
    derived = spark.sparkContext.accumulator(0)

    def count(day):
        derived.add(1)
        return day

    columns = "customer_id string, product_id string, date date, revenue double, channel string, discount double"
    table = spark.createDataFrame(rows, columns)
    return table.withColumn("date", F.udf(count, "date").asNondeterministic()("date")), derived


def tasks_of(spark, action):
    """The tasks of every stage that ``action`` runs, by job."""
    group, tracker = uuid.uuid4().hex, spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(group, "counted")
    try:
        action()
    finally:
        spark.sparkContext.setJobGroup("", "")
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(group)]
    return [[tracker.getStageInfo(stage).numCompletedTasks for stage in job.stageIds if tracker.getStageInfo(stage)] for job in jobs]


def test_customer_features_read_sales_once(spark, sales):
    clean, derived = sales
    categories = ["Sports", "sports ", "Clothing", None]
    products = spark.createDataFrame([(f"p{i}", c) for i, c in enumerate(categories)], "product_id string, category string")
    people = "customer_id string, age int, gender string, region string, loyalty_tier string"
    shoppers = spark.createDataFrame([(f"c{i}", 30, "F", "North", "Gold") for i in range(40)], people)
    found = features.customer_features(clean, shoppers, products).collect()
    assert derived.value == 300
    assert len(found) == 40 and max(r.category_diversity for r in found) == 2


def test_churn_labels_read_sales_once(sales):
    clean, derived = sales
    assert churn.churn_labels(clean).count() == 40
    assert derived.value == 300


def test_split_derives_labels_once(spark):
    derived = spark.sparkContext.accumulator(0)

    def count(label):
        derived.add(1)
        return label

    labels = spark.range(200).selectExpr("string(id) customer_id", "int(id % 2) churned")
    labels = labels.withColumn("churned", F.udf(count, "int").asNondeterministic()("churned"))
    assert churn.stratified_split(labels).where("split = 'test'").count() == 40
    assert derived.value == 200


def test_kmeans_restarts_share_their_passes(spark):
    x = np.random.default_rng(3).normal(size=(500, 2))
    points = spark.createDataFrame([(str(i), p.tolist()) for i, p in enumerate(x)], "_id string, x array<double>")
    models = []
    jobs = tasks_of(spark, lambda: models.extend(kmeans.fit_many(points, [2, 3, 4], restarts=5, max_iter=10).collect()))
    assert len(jobs) < 30  # 15 fits of up to ten passes each
    for m in models:
        cents = np.array(m.cents)
        apart = ((x[:, None] - cents) ** 2).sum(axis=2)
        assert len(cents) == m.k and m.inertia == pytest.approx(apart.min(axis=1).sum())


def test_fewer_distinct_points_than_clusters(spark):
    points = spark.createDataFrame([(str(i), [float(i % 2), 1.0]) for i in range(20)], "_id string, x array<double>")
    (model,) = kmeans.fit_many(points, [3], restarts=2).collect()
    assert sorted(model.cents) == [[0.0, 1.0], [1.0, 1.0]] and model.inertia == 0 and model.converged


def test_boosting_passes_of_a_small_table_take_few_tasks(spark):
    rows = spark.range(400).selectExpr("string(id) customer_id", "int(id % 2) churned", "double(id % 7) a", "1.0D weight", "'train' split")
    training = rows.repartition(60).persist()
    jobs = tasks_of(spark, lambda: churn.fit_churn_model(training, ["a"], trees=3))
    wide = sum(max(stages, default=0) >= 60 for stages in jobs)
    assert wide < 3 * 4  # three trees of four levels
    training.unpersist()


def test_distinct_ids_are_counted_apart_from_other_checks(spark, sf0001):
    tables = [read_table(spark, sf0001, name) for name in ("purchases", "shoppers", "products", "stock_levels")]
    plan = quality.validate(*tables)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    per_id = [line for line in plan if "Aggregate [transaction_id" in line or "Aggregate [customer_id" in line]
    # Other results beside an id would be held in memory for every single id.
    assert per_id and not any("min(" in line for line in per_id)


def test_feature_sets_are_trained_at_the_same_time(spark, monkeypatch):
    both = threading.Barrier(2, timeout=60)  # breaks unless two models are in training at once

    def fit(training, columns, sign):
        both.wait()
        return sign

    scores = lambda sign, rows, columns: rows.select("customer_id", (F.col("x") * sign).alias("churn_probability"))
    monkeypatch.setattr(churn, "fit_churn_model", fit)
    monkeypatch.setattr(churn, "score", scores)
    rows = spark.createDataFrame([(f"c{i}", "test", int(i > 4), float(i)) for i in range(10)], "customer_id string, split string, churned int, x double")
    aucs = churn.compare_feature_sets(rows, {"up": (["x"], {"sign": 1.0}), "down": (["x"], {"sign": -1.0})})
    assert aucs == {"up": 1.0, "down": 0.0}


def test_latest_versions_are_sorted_only_after_their_shuffle(spark):
    sales = spark.range(100).selectExpr("string(id % 50) transaction_id", "id loaded_at")
    latest = cleaning.latest_per_key(sales, "transaction_id", "loaded_at")
    before_shuffle = latest._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" not in before_shuffle  # it would sort every input file as a whole
    assert sorted(r.loaded_at for r in latest.collect()) == list(range(50, 100))


def test_churn_labels_keep_few_days_per_customer(spark, monkeypatch):
    written = []
    monkeypatch.setattr(churn, "cut_lineage", lambda df: written.append(df.count()) or df)
    daily = spark.range(360).selectExpr("'c' customer_id", "date_add(date'2024-01-01', int(id)) date")
    assert [r.churned for r in churn.churn_labels(daily).collect()] == [0]
    assert written[0] <= 5  # one row per period of 90 days


@pytest.mark.parametrize("shift", [0, 1, 37, 89])
def test_churn_labels_at_the_ends_of_the_observed_window(spark, shift):
    last = dt.date(2024, 6, 1) + dt.timedelta(shift)
    ages = {"newest": [0], "too old": [181], "oldest": [180, 400], "youngest": [91, 300], "outcome": [90], "both": [5, 95], "around": [90, 181]}
    rows = [(name, last - dt.timedelta(days)) for name, all_days in ages.items() for days in all_days]
    labels = churn.churn_labels(spark.createDataFrame(rows, "customer_id string, date date"))
    assert {r.customer_id: r.churned for r in labels.collect()} == {"oldest": 1, "youngest": 1, "both": 0}


def test_churn_jobs_derive_clean_sales_once(spark, sf0001, monkeypatch):
    derived = []
    clean = jobs.clean_rows
    monkeypatch.setattr(jobs, "_clean", lambda *source: derived.append(source) or clean(*source))
    feats, labels = jobs.features_and_labels(spark, sf0001)
    assert len(derived) == 1 and feats.count() and labels.count()


def test_capped_sales_derive_clean_rows_once(spark, sf0001, monkeypatch):
    derived = spark.sparkContext.accumulator(0)

    def count(quantity):
        derived.add(1)
        return quantity

    clean = jobs.clean_rows(spark, sf0001)
    counted = clean.withColumn("quantity", F.udf(count, clean.schema["quantity"].dataType).asNondeterministic()("quantity"))
    monkeypatch.setattr(jobs, "_clean", lambda *source: counted)
    assert jobs.clean_sales(spark, sf0001).count() == derived.value


def test_forecast_builds_its_daily_series_once(spark, sf0001, monkeypatch):
    written = []
    cut = jobs.cut_lineage
    monkeypatch.setattr(jobs, "cut_lineage", lambda df: written.append(df.columns) or cut(df))
    assert jobs.recursive_forecast(spark, sf0001).count() == 30
    assert len(written) == 1 and "revenue" in written[0]
