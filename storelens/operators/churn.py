"""Churn: labels, stratified split, class weights, boosted-tree model, scoring,
evaluation (ROC/AUC, classification report, precision at top k, permutation
importance) and reports.

Labels come from one aggregate per customer with two flags; evaluation works on
score-grouped counts with distributed running sums, so nothing is sorted in a
single task.  Model training uses MLlib on a persisted training frame; only
trees (not rows) reach the driver.
"""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import canonical_region, round_half_even, seeded_order_key
from storelens.operators.explore import histogram
from storelens.operators.ranking import global_row_number, global_running_sum, mark_first
from storelens.session import cut_lineage

OBSERVATION_DAYS = 180
OUTCOME_DAYS = 90
#: Training rows that one task of a boosting pass takes.
ROWS_PER_TASK = 10_000

MODEL_FEATURES = [
    "frequency",
    "monetary",
    "avg_order_value",
    "online_ratio",
    "avg_discount_used",
    "customer_lifetime_days",
    "category_diversity",
    "F",
    "M",
    "age",
    "gender_enc",
    "region_enc",
    "loyalty_enc",
]
# Features that a customer's own sales up to any day can give.
BEHAVIOUR_FEATURES = MODEL_FEATURES[:7]
# Feature set that reads the label through recency and the recency-based scores.
LEAKY_FEATURES = [
    "recency",
    "frequency",
    "monetary",
    "avg_order_value",
    "online_ratio",
    "R",
    "F",
    "M",
    "rfm_total",
    "customer_lifetime_days",
    "age",
    "loyalty_enc",
]

RISK_BANDS = [("Low Risk", 0.0, 0.3), ("Medium Risk", 0.3, 0.6), ("High Risk", 0.6, 1.0)]


def churn_labels(clean: DataFrame, obs_days: int = OBSERVATION_DAYS, outcome_days: int = OUTCOME_DAYS) -> DataFrame:
    """Cohort: bought in [D-obs, D-outcome); churned = no purchase in [D-outcome, D].

    D is known only after all sales were read, so each customer's first and last day of
    every period as long as the observed window are written first.  A period reaches beyond
    one end of the window at most: if any of its days lies inside, so does one of these two.
    """
    period = F.floor(F.unix_date("date") / max(obs_days - outcome_days, 1)).alias("_period")
    days = cut_lineage(clean.groupBy("customer_id", period).agg(F.min("date").alias("_first"), F.max("date").alias("_last")))
    ref = days.agg(F.max("_last").alias("_d"))
    observed = lambda day: (F.col(day) >= F.date_sub("_d", obs_days)) & (F.col(day) < F.date_sub("_d", outcome_days))
    flags = (
        days.where(F.col("customer_id").isNotNull())
        .crossJoin(F.broadcast(ref))
        .groupBy("customer_id")
        .agg(F.bool_or(observed("_first") | observed("_last")).alias("_cohort"), F.bool_or(F.col("_last") >= F.date_sub("_d", outcome_days)).alias("_kept"))
    )
    return flags.where("_cohort").select("customer_id", F.when(F.col("_kept"), 0).otherwise(1).cast("int").alias("churned"))


def stratified_split(labels: DataFrame, test_fraction: float = 0.2, seed: int = 42, label: str = "churned") -> DataFrame:
    """Per class of n customers, the first round(test_fraction*n) by seeded md5 order are test."""
    labels = cut_lineage(labels)  # read several times below
    size = F.floor(F.lit(test_fraction) * F.count(F.lit(1)) + F.lit(0.5)).alias("wanted")
    ordered = labels.withColumn("_h", seeded_order_key(seed, "customer_id"))
    marked = mark_first(ordered, "_h", "customer_id", labels.groupBy(label).agg(size), [label], "_test")
    return marked.select("customer_id", label, F.when(F.col("_test"), "test").otherwise("train").alias("split"))


def class_weights(split: DataFrame, label: str = "churned") -> DataFrame:
    """Training rows weighted so both classes count equally: positives get neg/pos."""
    train = split.where(F.col("split") == "train")
    counts = train.agg(
        F.count_if(F.col(label) == 0).alias("_neg"), F.count_if(F.col(label) == 1).alias("_pos")
    )
    return train.crossJoin(F.broadcast(counts)).select(
        "customer_id",
        label,
        F.when(F.col(label) == 1, F.try_divide(F.col("_neg").cast("double"), F.col("_pos")))
        .otherwise(F.lit(1.0))
        .alias("weight"),
    )


def churn_training_table(features: DataFrame, split: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Features of cohort customers with label, split and weight; NULL features become 0."""
    weights = class_weights(split).select("customer_id", "weight")
    return (
        split.join(features.select("customer_id", *columns), on="customer_id", how="inner")
        .join(weights, on="customer_id", how="left")
        .withColumn("weight", F.coalesce(F.col("weight"), F.lit(1.0)))
        .na.fill(0, subset=list(columns))
    )


def fit_churn_model(
    training: DataFrame,
    columns: Sequence[str] = tuple(MODEL_FEATURES),
    trees: int = 200,
    depth: int = 4,
    rate: float = 0.05,
    subsample: float = 0.8,
    seed: int = 42,
    weighted: bool = True,
):
    """Class-weighted gradient-boosted trees on the training rows (MLlib pipeline model)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler

    assembler = VectorAssembler(inputCols=[*columns], outputCol="features", handleInvalid="keep")
    params = dict(
        labelCol="churned",
        featuresCol="features",
        maxIter=trees,
        maxDepth=depth,
        stepSize=rate,
        subsamplingRate=subsample,
        seed=seed,
        checkpointInterval=10,
    )
    if weighted:
        params["weightCol"] = "weight"
    gbt = GBTClassifier(**params)
    train = training.where(F.col("split") == "train").select("customer_id", "churned", "weight", *columns)
    # Each level of each tree is a pass of its own, so small tables are not cut into many tasks.
    tasks = math.ceil(max(train.count(), 1) / ROWS_PER_TASK)
    return Pipeline(stages=[assembler, gbt]).fit(train.repartition(tasks, "customer_id"))


def score(model, features: DataFrame, columns: Sequence[str] = tuple(MODEL_FEATURES)) -> DataFrame:
    """``customer_id, churn_probability`` for every row of ``features`` (NULL features as 0)."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(features.select("customer_id", *columns).na.fill(0, subset=list(columns)))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("churn_probability"))


def compare_feature_sets(training: DataFrame, sets: Mapping[str, tuple[Sequence[str], dict]]) -> dict[str, float | None]:
    """Test AUC per named feature set, given as (columns, settings of :func:`fit_churn_model`).

    The models are trained at the same time, each from a thread of its own.
    """
    test = training.where(F.col("split") == "test")

    def test_auc(name: str) -> float | None:
        columns, params = sets[name]
        model = fit_churn_model(training, columns, **params)
        scored = score(model, test, columns).join(test.select("customer_id", "churned"), on="customer_id")
        return roc_auc(scored.withColumnRenamed("churn_probability", "score")).first()["auc"]

    with ThreadPoolExecutor(max(len(sets), 1)) as pool:
        started = {name: pool.submit(inheritable_thread_target(training.sparkSession)(test_auc), name) for name in sets}
        return {name: auc.result() for name, auc in started.items()}


def score_held_out(
    training: DataFrame, others: DataFrame, columns: Sequence[str] = tuple(MODEL_FEATURES), trees: int = 200
) -> tuple[DataFrame, DataFrame]:
    """Train on the training rows; score the test rows and ``others``.

    Returns ``(test, others)`` with ``customer_id`` and ``churn_probability``, test rows also
    with ``churned``.  A model needs both classes: without them all scores are null.
    """
    training = cut_lineage(training)
    test = training.where(F.col("split") == "test")
    if training.where(F.col("split") == "train").agg(F.count_distinct("churned")).first()[0] < 2:
        none = F.lit(None).cast("double").alias("churn_probability")
        return test.select("customer_id", none, "churned"), others.select("customer_id", none)
    model = fit_churn_model(training, columns, trees=trees)
    scored = score(model, test, columns).join(test.select("customer_id", "churned"), on="customer_id")
    return cut_lineage(scored), cut_lineage(score(model, others, columns))


def score_histogram(test: DataFrame, everyone: DataFrame, bins: int = 40, class_bins: int = 30) -> DataFrame:
    """How scores spread over all customers, and over retained and churned test customers.

    Takes what :func:`score_held_out` returns.  Each group's bins reach from its lowest to its
    highest score; without scores there are no rows.
    """
    group = F.when(F.col("churned") == 1, "churned").otherwise("retained").alias("score_group")
    classes = histogram(test.select(group, "churn_probability"), "churn_probability", class_bins, ["score_group"])
    total = histogram(everyone, "churn_probability", bins).select(F.lit("all").alias("score_group"), "*")
    return total.where("lower is not null").unionByName(classes)


def model_report(test: DataFrame, everyone: DataFrame) -> DataFrame:
    """One row: how well scores rank the test customers, and their numbers per risk band.

    Takes what :func:`score_held_out` returns.  Results of the model are null without scores.
    """
    churned = F.col("churned") == 1
    band = risk_band()
    has_scores = F.count("churn_probability") > 0
    counts = test.agg(
        F.count(F.lit(1)).alias("test_customers"),
        F.count_if(churned).alias("test_churned"),
        round_half_even(F.try_divide(F.count_if(churned) * 100.0, F.count(F.lit(1))), 1).alias("churn_rate_pct"),
        *[F.when(has_scores, F.count_if(band == name)).alias(name.lower().replace(" ", "_")) for name, _, _ in RISK_BANDS],
        *[
            F.when(has_scores, F.count_if((band == name) & churned)).alias(name.lower().replace("risk", "churned").replace(" ", "_"))
            for name, _, _ in RISK_BANDS
        ],
    )
    high = everyone.agg(
        F.when(F.count("churn_probability") > 0, F.count_if(F.col("churn_probability") > 0.6)).alias("high_risk_customers")
    )
    scored = test.where("churn_probability is not null").withColumnRenamed("churn_probability", "score")
    precision = precision_at(scored).select(F.col("precision").alias("precision_top20"))
    return (
        counts.crossJoin(F.broadcast(roc_auc(scored)))
        .crossJoin(F.broadcast(precision))
        .crossJoin(F.broadcast(high))
        .select(
            "test_customers",
            "test_churned",
            "churn_rate_pct",
            "auc",
            "precision_top20",
            "low_risk",
            "medium_risk",
            "high_risk",
            "low_churned",
            "medium_churned",
            "high_churned",
            "high_risk_customers",
        )
    )


def risk_band(score_col: str = "churn_probability"):
    """(0,.3] Low, (.3,.6] Medium, (.6,1] High; 0, NULL or outside is NULL."""
    s = F.col(score_col)
    expr = None
    for name, lo, hi in RISK_BANDS:
        cond = (s > lo) & (s <= hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def risk_bands(scores: DataFrame) -> DataFrame:
    return scores.select("customer_id", "churn_probability", risk_band().alias("churn_risk"))


def roc_curve(scored: DataFrame, label: str = "churned", score_col: str = "score", keys: Sequence[str] = ()) -> DataFrame:
    """One row per distinct score (per key): threshold, fpr, tpr and the AUC (ties count half).

    Rows are first reduced to counts per distinct score; cumulative counts come from
    distributed running sums over the score order.
    """
    keys = list(keys)
    per = scored.groupBy(*keys, F.col(score_col).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) == 0).alias("_n")
    )
    totals = per.groupBy(*keys).agg(F.sum("_p").alias("_ptot"), F.sum("_n").alias("_ntot"))
    cum = global_running_sum(per, [F.col("threshold").desc()], ["_p", "_n"], keys=keys)
    # Positives outscoring negatives: sum over scores of p * (negatives strictly below + half the ties).
    below = F.col("_ntot") - F.col("_n_cum")
    auc_terms = cum.join(totals, on=keys, how="inner") if keys else cum.crossJoin(F.broadcast(totals))
    auc = auc_terms.groupBy(*keys).agg(
        F.sum(F.col("_p") * (below + F.col("_n") * 0.5)).alias("_u"), F.first("_ptot").alias("_ptot"), F.first("_ntot").alias("_ntot")
    )
    auc = auc.select(
        *keys,
        F.when((F.col("_ptot") > 0) & (F.col("_ntot") > 0), round_half_even(F.col("_u") / (F.col("_ptot") * F.col("_ntot")), 4)).alias(
            "auc"
        ),
    )
    rates = auc_terms.select(
        *keys,
        "threshold",
        F.when(F.col("_ntot") > 0, F.col("_n_cum") / F.col("_ntot")).alias("fpr"),
        F.when(F.col("_ptot") > 0, F.col("_p_cum") / F.col("_ptot")).alias("tpr"),
    )
    return (rates.join(auc, on=keys, how="inner") if keys else rates.crossJoin(F.broadcast(auc))).select(
        *keys, "threshold", "fpr", "tpr", "auc"
    )


def roc_auc(scored: DataFrame, label: str = "churned", score_col: str = "score", keys: Sequence[str] = ()) -> DataFrame:
    """AUC only, one row (per key)."""
    return roc_curve(scored, label, score_col, keys).groupBy(*keys).agg(F.first("auc").alias("auc"))


def classification_report(scored: DataFrame, threshold: float = 0.5, label: str = "churned", score_col: str = "score") -> DataFrame:
    """Precision, recall, F1 and support per class, macro and weighted means, accuracy."""
    pred = (F.col(score_col) >= threshold).cast("int")
    y = F.col(label)
    c = scored.agg(
        F.count_if((pred == 1) & (y == 1)).alias("tp"),
        F.count_if((pred == 1) & (y == 0)).alias("fp"),
        F.count_if((pred == 0) & (y == 1)).alias("fn"),
        F.count_if((pred == 0) & (y == 0)).alias("tn"),
    )

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b), F.lit(0.0))

    def f1(p, r):
        return F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))

    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    per = c.select(
        ratio(tn, tn + fn).alias("p0"),
        ratio(tn, tn + fp).alias("r0"),
        (tn + fp).alias("s0"),
        ratio(tp, tp + fp).alias("p1"),
        ratio(tp, tp + fn).alias("r1"),
        (tp + fn).alias("s1"),
        ratio(tp + tn, tp + tn + fp + fn).alias("acc"),
    ).select("*", f1(F.col("p0"), F.col("r0")).alias("f0"), f1(F.col("p1"), F.col("r1")).alias("f1"))
    n = F.col("s0") + F.col("s1")

    def weighted(a, b):
        return F.coalesce(F.try_divide(a * F.col("s0") + b * F.col("s1"), n.cast("double")), F.lit(0.0))

    def row(name, p, r, f, s):
        return F.struct(
            F.lit(name).alias("label"),
            p.alias("precision"),
            r.alias("recall"),
            f.alias("f1"),
            s.cast("long").alias("support"),
        )

    p0, r0, f0, p1, r1, f1_ = F.col("p0"), F.col("r0"), F.col("f0"), F.col("p1"), F.col("r1"), F.col("f1")
    return per.select(
        F.inline(
            F.array(
                row("retained", p0, r0, f0, F.col("s0")),
                row("churned", p1, r1, f1_, F.col("s1")),
                row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1_) / 2, n),
                row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1_), n),
                row("accuracy", F.col("acc"), F.col("acc"), F.col("acc"), n),
            )
        )
    )


def precision_at(scored: DataFrame, fraction: float = 0.2, label: str = "churned", score_col: str = "score") -> DataFrame:
    """k = max(floor(fraction*n), 1) highest scores (ties by customer_id): share truly churned."""
    ranked = global_row_number(scored, [F.col(score_col).desc(), F.col("customer_id")], "_pos")
    n = scored.agg(F.count(F.lit(1)).alias("_n")).select(
        F.greatest(F.floor(F.lit(fraction) * F.col("_n")), F.lit(1)).cast("long").alias("k")
    )
    top = ranked.crossJoin(F.broadcast(n)).where(F.col("_pos") <= F.col("k"))
    return n.join(
        top.groupBy("k").agg(round_half_even(F.avg(F.col(label).cast("double")), 4).alias("precision")),
        on="k",
        how="left",
    )


def churn_report(bands: DataFrame, auc: DataFrame, precision: DataFrame, labels: DataFrame) -> DataFrame:
    """Customers per risk band, AUC, top-20% precision, churn rate and high-risk count."""
    spark = bands.sparkSession
    spine = spark.createDataFrame([(i, name) for i, (name, _, _) in enumerate(RISK_BANDS)], "ord int, metric string")
    per_band = (
        F.broadcast(spine)
        .join(bands.groupBy(F.col("churn_risk").alias("metric")).agg(F.count(F.lit(1)).alias("_c")), on="metric", how="left")
        .select("metric", F.coalesce(F.col("_c"), F.lit(0)).cast("double").alias("value"))
    )
    auc_row = auc.select(F.lit("AUC_ROC").alias("metric"), round_half_even(F.col("auc"), 4).alias("value"))
    prec_row = precision.select(F.lit("Precision_Top20pct").alias("metric"), round_half_even(F.col("precision"), 4).alias("value"))
    rate_row = labels.agg(
        F.lit("Churn_Rate_pct").alias("metric"),
        round_half_even(F.try_divide(F.sum("churned").cast("double"), F.count(F.lit(1))) * 100, 1).alias("value"),
    )
    high_row = bands.agg(
        F.lit("High_Risk_Customers").alias("metric"),
        F.count_if(F.col("churn_probability") > 0.6).cast("double").alias("value"),
    )
    return per_band.unionByName(auc_row).unionByName(prec_row).unionByName(rate_row).unionByName(high_row)


def intervention_list(bands: DataFrame, features: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` highest-risk customers (High Risk band), with RFM values, tier and region."""
    high = bands.where(F.col("churn_risk") == "High Risk")
    order = [F.col("churn_probability").desc(), F.col("customer_id")]
    # Top-n: each task keeps its n best rows before the final merge; only n rows are ranked.
    top = high.orderBy(*order).limit(n).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return top.join(
        features.select("customer_id", "recency", "frequency", "monetary", "loyalty_tier", "region"),
        on="customer_id",
        how="left",
    ).select(
        F.col("rank").cast("int").alias("rank"),
        "customer_id",
        "churn_probability",
        "recency",
        "frequency",
        "monetary",
        "loyalty_tier",
        "region",
    )


def churn_rate_by(labels: DataFrame, groups: DataFrame, column: str) -> DataFrame:
    """Cohort size, churned count and churn rate per value of ``column`` in ``groups``."""
    return (
        labels.join(groups, on="customer_id", how="inner")
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("cohort"), F.sum("churned").cast("long").alias("churned"))
        .withColumn("churn_rate_pct", F.col("churned") / F.col("cohort") * 100)
    )


def churn_rate_by_region(labels: DataFrame, shoppers_current: DataFrame) -> DataFrame:
    """Churn rate per canonical region; cohort members without a shopper record are 'Unknown'."""
    regions = shoppers_current.select("customer_id", "region")
    tagged = labels.join(regions, on="customer_id", how="left").select(
        "customer_id", "churned", canonical_region("region").alias("region")
    )
    return (
        tagged.groupBy("region")
        .agg(F.count(F.lit(1)).alias("cohort"), F.sum("churned").cast("long").alias("churned"))
        .withColumn("churn_rate_pct", F.col("churned") / F.col("cohort") * 100)
    )


def permutation_importance(
    model,
    test: DataFrame,
    columns: Sequence[str] = tuple(MODEL_FEATURES),
    repeats: int = 10,
    top: int = 12,
    seed: int = 42,
    label: str = "churned",
) -> DataFrame:
    """Mean AUC drop when one feature's values are shuffled across test rows.

    Test rows are put in a seeded hash order once. A repeat then pairs each row with the
    one a drawn distance ahead, around the end: a shuffle whose partners are computed, not
    sorted. One join per row and repeat brings all features of the partner, from which the
    variants of every feature are built in place.  One ``transform`` scores all variants
    and one grouped ROC computes their AUCs.
    """
    from pyspark.ml.functions import vector_to_array

    cols = list(columns)
    base_rows = test.select("customer_id", label, *cols).na.fill(0, subset=cols)
    order = F.md5(F.concat_ws(":", F.lit(str(seed)), "customer_id"))
    positioned = cut_lineage(global_row_number(base_rows, [order, F.col("customer_id")], "_pos"))
    rows = positioned.count()
    draw = random.Random(seed)
    ahead = draw.sample(range(1, rows), repeats) if rows > repeats else [draw.randrange(max(rows, 1)) for _ in range(repeats)]
    partner = lambda distance: (F.col("_pos") - 1 + distance) % F.lit(rows) + 1
    pairings = F.array(*[F.struct(F.lit(r).alias("repeat"), partner(d).alias("partner")) for r, d in enumerate(ahead)])
    partners = positioned.select(F.col("_pos").alias("_partner"), F.struct(*cols).alias("_from"))
    paired = positioned.withColumn("_pair", F.explode(pairings)).join(partners, F.col("_pair.partner") == F.col("_partner"))
    variants = paired.withColumn("feature", F.explode(F.array(*[F.lit(c) for c in cols])))
    shuffled = variants.select(
        "feature",
        F.col("_pair.repeat").alias("repeat"),
        "customer_id",
        label,
        *[F.when(F.col("feature") == c, F.col("_from")[c]).otherwise(F.col(c)).alias(c) for c in cols],
    )
    # Score every variant once; the grouped ROC below reads the written scores.
    scored = cut_lineage(
        model.transform(shuffled).select(
            "feature", "repeat", label, "customer_id", vector_to_array("probability")[1].alias("score")
        )
    )
    aucs = roc_auc(scored, label=label, score_col="score", keys=["feature", "repeat"])
    base_scored = model.transform(base_rows).select(label, "customer_id", vector_to_array("probability")[1].alias("score"))
    base_auc = roc_auc(base_scored, label=label, score_col="score").select(F.col("auc").alias("_base"))
    drops = (
        aucs.crossJoin(F.broadcast(base_auc))
        .groupBy("feature")
        .agg(
            F.avg(F.col("_base") - F.col("auc")).alias("importance_mean"),
            F.stddev_pop(F.col("_base") - F.col("auc")).alias("importance_std"),
        )
    )
    w = Window.orderBy(F.col("importance_mean").desc(), F.col("feature"))
    return drops.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
