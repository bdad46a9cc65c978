"""Exploration and sales KPIs: revenue by month, category, channel and quarter,
histograms, shares, discount bands, correlations and headline figures.

Aggregations reduce the fact table first (per product, per day, per month)
and only then join the small results to dimensions or spines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import (
    canonical_category,
    canonical_channel,
    canonical_tier,
    compact_currency,
    money_sum,
    round_half_even,
)


def _cents(c: str) -> Column:
    return F.round(F.col(c) * 100).cast("long")


def _share(df: DataFrame, value: str, name: str = "share", scale: float = 100.0) -> DataFrame:
    """value / total over all rows * scale, with the total as a broadcast one-row aggregate."""
    total = df.agg(F.sum(value).alias("_total"))
    return (
        df.crossJoin(F.broadcast(total))
        .withColumn(name, F.try_divide(F.col(value), F.col("_total")) * F.lit(scale))
        .drop("_total")
    )


def month_end(c: Column | str) -> Column:
    return F.last_day(F.col(c) if isinstance(c, str) else c)


def quarter_end(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.last_day(F.add_months(F.trunc(c, "quarter"), 2))


def monthly_revenue(clean: DataFrame) -> DataFrame:
    """Revenue per calendar month (label: last day), every month from first to last, 0 if empty."""
    per_month = clean.groupBy(month_end("date").alias("month_end")).agg(F.sum(_cents("revenue")).alias("_cents"))
    bounds = per_month.agg(F.min("month_end").alias("lo"), F.max("month_end").alias("hi"))
    spine = bounds.select(
        F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH"))).alias("m")
    ).select(F.last_day("m").alias("month_end"))
    return (
        spine.join(per_month, on="month_end", how="left")
        .select("month_end", (F.coalesce(F.col("_cents"), F.lit(0)).cast("double") / 100.0).alias("revenue"))
        .orderBy("month_end")
    )


def revenue_by_category(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and share per canonical category over rows matched to products, largest first."""
    per_product = clean.groupBy("product_id").agg(F.sum(_cents("revenue")).alias("_cents"))
    cats = products.select("product_id", canonical_category("category").alias("category"))
    per_cat = (
        per_product.join(cats, on="product_id", how="inner")
        .groupBy("category")
        .agg(F.sum("_cents").alias("_cents"))
    )
    return (
        _share(per_cat, "_cents")
        .select("category", (F.col("_cents").cast("double") / 100.0).alias("revenue"), "share")
        .orderBy(F.desc("revenue"), "category")
    )


def revenue_by_channel(clean: DataFrame) -> DataFrame:
    """Revenue and share per canonical channel ('Unknown' for anything else), largest first."""
    per = clean.groupBy(F.coalesce(canonical_channel("channel"), F.lit("Unknown")).alias("channel")).agg(
        F.sum(_cents("revenue")).alias("_cents")
    )
    return (
        _share(per, "_cents")
        .select("channel", (F.col("_cents").cast("double") / 100.0).alias("revenue"), "share")
        .orderBy(F.desc("revenue"), "channel")
    )


def histogram(df: DataFrame, value: str, bins: int, keys: Sequence[str] = ()) -> DataFrame:
    """Equal-width histogram from min to max: bins left-closed, the last closed.

    One row per (key,) bin 1..bins with lower, upper and count; all values equal put every
    value in bin 1 with width 0.  Only min and max are joined back, never the values; the
    single global row is broadcast, per-key bounds are sized at run time.
    """
    keys = list(keys)
    x = df.select(*keys, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    bounds = x.groupBy(*keys).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    tagged = x.join(bounds, on=keys, how="inner") if keys else x.crossJoin(F.broadcast(bounds))
    width = F.col("_hi") - F.col("_lo")
    bin_expr = F.when(width == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("_x") - F.col("_lo")) * F.lit(bins) / width) + 1, F.lit(bins))
    )
    counts = tagged.groupBy(*keys, bin_expr.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spine = bounds.select(*keys, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    step = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    return spine.join(counts, on=[*keys, "bin"], how="left").select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - 1) * step).alias("lower"),
        (F.col("_lo") + F.col("bin") * step).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def value_shares(df: DataFrame, column: str, count_name: str = "count", pct_name: str = "pct") -> DataFrame:
    """Count and percentage of rows per value of ``column``."""
    per = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    return _share(per, count_name, pct_name)


def loyalty_tier_shares(shoppers_current: DataFrame) -> DataFrame:
    """Current customers per canonical loyalty tier ('Unknown' otherwise) and their percentage."""
    tiers = shoppers_current.select(canonical_tier("loyalty_tier").alias("loyalty_tier"))
    return value_shares(tiers, "loyalty_tier", "customers", "pct").select("loyalty_tier", "customers", "pct")


# Discount bands: label, lower bound (exclusive unless first), upper bound (inclusive).
DISCOUNT_BANDS = [
    ("0%", 0.0, 0.01),
    ("1-5%", 0.01, 0.06),
    ("6-10%", 0.06, 0.11),
    ("11-15%", 0.11, 0.16),
    ("16-20%", 0.16, 0.21),
]


def discount_band(c: Column | str) -> Column:
    """Right-closed discount band label; the first band also takes its lower bound."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for i, (label, lo, hi) in enumerate(DISCOUNT_BANDS):
        cond = (c >= lo) & (c <= hi) if i == 0 else (c > lo) & (c <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def discount_bands(clean: DataFrame) -> DataFrame:
    """Rows and mean revenue per discount band; all five bands present, NULL mean when empty."""
    spark = clean.sparkSession
    spine = spark.createDataFrame([(i, b[0]) for i, b in enumerate(DISCOUNT_BANDS)], "ord int, band string")
    per = (
        clean.select(discount_band("discount").alias("band"), "revenue")
        .where(F.col("band").isNotNull())
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(_cents("revenue")).alias("_cents"), F.count("revenue").alias("_n"))
    )
    return (
        F.broadcast(spine)
        .join(per, on="band", how="left")
        .select(
            "band",
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
            F.try_divide(F.col("_cents").cast("double") / 100.0, F.col("_n")).alias("avg_revenue"),
            "ord",
        )
        .orderBy("ord")
        .drop("ord")
    )


CORRELATION_COLUMNS = ["quantity", "unit_price", "discount", "revenue"]


def correlation_matrix(df: DataFrame, columns: Sequence[str] = tuple(CORRELATION_COLUMNS)) -> DataFrame:
    """Pairwise-complete Pearson correlations for every ordered pair, in one aggregate.

    NULL when either column has zero variance over the pair's rows; the diagonal is 1.
    """
    columns = list(columns)
    aggs = []
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    for a, b in pairs:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa = F.when(both, F.col(a).cast("double"))
        xb = F.when(both, F.col(b).cast("double"))
        ok = (F.var_pop(xa) > 0) & (F.var_pop(xb) > 0)
        value = F.lit(1.0) if a == b else F.corr(xa, xb)
        aggs.append(F.when(ok, value).alias(f"{a}|{b}"))
    one = df.agg(*aggs)
    entries = []
    for a, b in pairs:
        entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"`{a}|{b}`").alias("corr")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), F.col(f"`{a}|{b}`").alias("corr")))
    return one.select(F.inline(F.array(*entries)))


def quarterly_channel_revenue(clean: DataFrame) -> DataFrame:
    """Online and In-Store revenue per calendar quarter (label: last day); other channels ignored."""
    ch = canonical_channel("channel")
    rows = clean.select(quarter_end("date").alias("quarter_end"), ch.alias("_ch"), _cents("revenue").alias("_c")).where(
        F.col("_ch").isNotNull()
    )
    return (
        rows.groupBy("quarter_end")
        .agg(
            F.sum(F.when(F.col("_ch") == "Online", F.col("_c"))).alias("_on"),
            F.sum(F.when(F.col("_ch") == "In-Store", F.col("_c"))).alias("_in"),
        )
        .select(
            "quarter_end",
            (F.coalesce(F.col("_on"), F.lit(0)).cast("double") / 100.0).alias("online"),
            (F.coalesce(F.col("_in"), F.lit(0)).cast("double") / 100.0).alias("in_store"),
        )
        .orderBy("quarter_end")
    )


def sales_summary(current: DataFrame, products: DataFrame) -> DataFrame:
    """Headline statistics over current rows: totals, means, customers, top category."""
    head = current.agg(
        money_sum("revenue").alias("_rev"),
        F.count("revenue").alias("_rev_n"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
        F.avg("discount").alias("_disc"),
    )
    per_product = current.groupBy("product_id").agg(F.sum(_cents("revenue")).alias("_cents"))
    cats = products.select("product_id", canonical_category("category").alias("category")).where(
        F.col("category").isNotNull()
    )
    per_cat = per_product.join(cats, on="product_id", how="inner").groupBy("category").agg(F.sum("_cents").alias("_cents"))
    top = per_cat.where(F.col("_cents").isNotNull()).agg(
        F.min_by("category", F.struct(-F.col("_cents"), F.col("category"))).alias("top_category")
    )
    return head.crossJoin(F.broadcast(top)).select(
        round_half_even("_rev", 2).alias("total_revenue"),
        round_half_even(F.try_divide(F.col("_rev"), F.col("_rev_n")), 2).alias("avg_order_value"),
        F.col("transactions").cast("long"),
        F.col("customers").cast("long"),
        "top_category",
        round_half_even(F.col("_disc") * 100, 1).alias("avg_discount_pct"),
    )


def executive_kpis(cleaned: DataFrame, scores: DataFrame | None = None, high_risk_above: float = 0.6) -> DataFrame:
    """Revenue, transactions, mean order value, active customers and the high-risk count.

    ``scores`` holds ``churn_probability`` per customer; without it the count is 0.
    """
    head = cleaned.agg(
        money_sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_id").alias("active_customers"),
    )
    if scores is None:
        risk = head.sparkSession.range(1).select(F.lit(0).cast("long").alias("high_risk"))
    else:
        risk = scores.agg(F.count_if(F.col("churn_probability") > high_risk_above).cast("long").alias("high_risk"))
    return head.crossJoin(F.broadcast(risk)).select(
        "revenue",
        F.col("transactions").cast("long"),
        F.try_divide(F.col("revenue"), F.col("transactions")).alias("avg_order_value"),
        F.col("active_customers").cast("long"),
        "high_risk",
    )


def approx_monthly_customers(clean: DataFrame, rsd: float = 0.01, exact_below: int = 2_000) -> DataFrame:
    """Distinct buying customers per month from a HyperLogLog sketch (relative error ~rsd).

    Months whose estimate is below ``exact_below`` are recounted exactly from distinct
    (month, customer) pairs of those months only, so small months are exact while large
    months never pay for an exact distinct count.
    """
    rows = clean.select(F.trunc("date", "month").alias("month_start"), "customer_id")
    est = rows.groupBy("month_start").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("_approx"),
        F.count(F.lit(1)).alias("rows"),
    )
    small = est.where(F.col("_approx") < exact_below).select("month_start")
    exact = (
        rows.join(F.broadcast(small), on="month_start", how="left_semi")
        .where(F.col("customer_id").isNotNull())
        .distinct()
        .groupBy("month_start")
        .agg(F.count(F.lit(1)).cast("double").alias("_exact"))
    )
    return (
        est.join(exact, on="month_start", how="left")
        .select(
            "month_start",
            F.when(F.col("_approx") < exact_below, F.coalesce(F.col("_exact"), F.lit(0.0)))
            .otherwise(F.col("_approx"))
            .alias("approx_customers"),
            "rows",
        )
        .orderBy("month_start")
    )


def headlines(kpis: DataFrame, forecast: DataFrame) -> DataFrame:
    """The dashboard's figures as readable text: ``metric, value, shown``, one row each.

    ``kpis`` is the row of :func:`executive_kpis`; ``forecast`` has forecast_revenue per day.
    A missing value has no text.
    """
    revenue = F.col("forecast_revenue")
    ahead = forecast.agg(
        F.sum(revenue).alias("forecast_total"), F.avg(revenue).alias("forecast_mean"), F.max(revenue).alias("forecast_peak")
    )
    rupees = lambda text: F.concat(F.lit("Rs."), text)
    grouped, digits = lambda c: F.format_number(c, 0), lambda c: F.format_string("%.0f", F.rint(c))
    shown = {
        "revenue": compact_currency,
        "transactions": grouped,
        "avg_order_value": lambda c: rupees(digits(c)),
        "active_customers": grouped,
        "high_risk": digits,
        "forecast_total": compact_currency,
        "forecast_mean": lambda c: rupees(grouped(c)),
        "forecast_peak": lambda c: rupees(grouped(c)),
    }
    values = {name: F.col(name).cast("double") for name in shown}
    rows = [
        F.struct(F.lit(name).alias("metric"), values[name].alias("value"), F.when(values[name].isNotNull(), text(values[name])).alias("shown"))
        for name, text in shown.items()
    ]
    return kpis.crossJoin(ahead).select(F.inline(F.array(*rows)))
