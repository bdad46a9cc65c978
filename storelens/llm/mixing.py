"""Mixes sources to target token shares by entropy balancing, with built-in functions.

Every document gets a rate between 0 and ``limit``: how often the mix takes it.
The rates stay as close to one as relative entropy allows while each source meets
its token target, which makes them an exponential tilt in the document's size.
Newton's method finds the tilts of all sources at once from sums over sizes. The
rates are then rounded into whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.common import read_table, stored
from storelens.llm.expressions import count_words

#: Newton stops once every source is this near its target; rounding closes the rest.
TOLERANCE = 1e-3
BINS = 4096


def targets(sizes: DataFrame, weights: tuple[float, ...], limit: int) -> DataFrame:
    """Adds target: what each source gives to a mix as large as all sources together.

    Sources in code point order, null last, weigh ``weights`` in turn. No target
    exceeds ``limit`` times its source; the excess is shared anew by weight. The
    sources that end at this cap are those with the smallest cap per weight, so
    running sums in that order tell who is full and at which level the rest lies.
    ``sizes`` has one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    known = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(limit))
    order = Window.orderBy(F.col("cap") / F.col("weight"), "of")
    filled = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    ranked = known.withColumn("level", (total - filled) / sharing)
    full = F.col("level") * F.col("weight") >= F.col("cap")
    level = F.max(F.when(~full, F.col("level"))).over(Window.partitionBy())
    target = F.when(full, F.col("cap")).otherwise(level * F.col("weight"))
    return ranked.withColumn("target", target).drop("weight", "cap", "level")


def rate(size: Column, limit: int) -> Column:
    """The tilted rate: one without tilt, and always below ``limit``; full sources are at it."""
    tilted = F.lit(float(limit)) / (1 + (limit - 1) * F.exp(-F.col("tilt") * size / F.col("mean")))
    return F.when(F.col("target") >= F.col("source_size") * limit, float(limit)).otherwise(tilted)


def solve_tilts(cells: DataFrame, sources: DataFrame, limit: int, rounds: int = 60) -> DataFrame:
    """``sources`` with the tilt at which their tilted sizes add up to target.

    ``cells`` counts the documents of each source and size. The dual's gradient is
    the tokens still missing, its curvature a sum over the same cells, so a Newton
    step is one aggregation for all sources. A step that leaves the interval known
    to hold the solution is replaced by its middle.
    """
    kept = sources.columns
    now = stored(sources.withColumns({"tilt": F.lit(0.0), "low": F.lit(-1e3), "high": F.lit(1e3)}), "mix-tilts")
    for _ in range(rounds):
        tokens = F.col("docs") * F.col("size")
        r = rate(F.col("size"), limit)
        sums = cells.join(now, "of").groupBy("of").agg(
            F.sum(tokens * r).alias("mixed"), F.sum(tokens * F.col("size") / F.col("mean") * r * (1 - r / limit)).alias("slope")
        )
        missing = F.col("target") - F.col("mixed")
        low = F.when(missing > 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(missing > 0, F.col("high")).otherwise(F.col("tilt"))
        newton = F.col("tilt") + F.try_divide(missing, F.col("slope"))
        near = F.abs(missing) <= F.col("target") * TOLERANCE
        tilt = F.when(near, F.col("tilt")).when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        moved = now.join(sums, "of")
        now = stored(
            moved.select(*kept, tilt.alias("tilt"), low.alias("low"), high.alias("high"), near.alias("near")), "mix-tilts"
        )
        if now.where("not near").isEmpty():
            break
    return now.select(*kept, "tilt")


def copies(size: Column, doc_id: Column, shift: Column, limit: int) -> Column:
    """Whole copies: the rate plus a number from the document's hash and the source's shift, cut off."""
    return F.least(F.lit(limit), F.greatest(F.lit(0), F.floor(rate(size, limit) + draw(doc_id) + shift))).cast("int")


def draw(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(1 << 52)) / float(1 << 52)


def solve_shifts(thin: DataFrame, sources: DataFrame, limit: int) -> DataFrame:
    """``sources`` with the shift at which their rounded copies come nearest to target.

    A document gains its next copy once the shift passes a point of its own, so
    the mix grows as a running sum over these points. They are summed in bins;
    the bin in which the target is met is cut into bins once more.
    """
    kept = sources.columns
    size, doc_id = F.col("size"), F.col("doc_id")
    own = thin.where("size > 0").join(sources, "of")
    points = F.transform(F.sequence(F.lit(1), F.lit(limit)), lambda c: c - rate(size, limit) - draw(doc_id))
    gains = own.select("of", "size", F.explode(points).alias("point"))
    least = own.groupBy("of").agg(F.sum(size * copies(size, doc_id, F.lit(-1.0), limit)).alias("have"))
    now = sources.join(least, "of", "left").withColumns(
        {"have": F.coalesce("have", F.lit(0)), "low": F.lit(-1.0), "width": F.lit(2.0)}
    )
    for _ in range(2):
        now = stored(now, "mix-shifts")  # its known size lets joins with documents broadcast it
        past = F.try_divide(F.col("point") - F.col("low"), F.col("width"))
        bins = gains.join(now.select("of", "low", "width"), "of").where((past > 0) & (past <= 1))
        bins = bins.groupBy("of", (F.ceil(past * BINS) - 1).alias("bin")).agg(F.sum("size").alias("gain"))
        grown = F.sum("gain").over(Window.partitionBy("of").orderBy("bin"))  # at most BINS rows per source
        after = F.col("have") + F.col("grown")
        met = (
            bins.withColumn("grown", grown)
            .join(now.select("of", "have", "target"), "of")
            .groupBy("of")
            .agg(
                F.max(F.when(after <= F.col("target"), after)).alias("under"),
                F.min(F.when(after > F.col("target"), F.struct("bin", after.alias("sum")))).alias("over"),
            )
        )
        step = F.col("width") / BINS
        now = now.join(met, "of", "left").select(
            *kept,
            F.coalesce("under", "have").alias("have"),
            F.coalesce(F.col("low") + F.col("over.bin") * step, F.col("low") + F.col("width")).alias("low"),
            F.when(F.col("over").isNotNull(), step).otherwise(0.0).alias("width"),
            F.col("over.sum").alias("next"),
        )
    closer = F.coalesce(F.col("next") - F.col("target") < F.col("target") - F.col("have"), F.lit(False))
    return now.select(*kept, (F.col("low") + F.when(closer, F.col("width")).otherwise(0.0)).alias("shift"))


def mixed(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), limit: int = 3) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns the columns of ``docs`` with size (words), source_size, target, copies
    and taken (size times copies); existing columns of these names are replaced.
    The mix is as large as all documents together, and no document is taken more
    than ``limit`` times. A null text has size zero, and documents of size zero
    are taken once; a null source is a source of its own; repeated rows are
    rounded alike; an empty table gives an empty result. Reruns agree, as rounding
    depends on a hash of doc_id alone.
    """
    added = ["size", "source_size", "target", "copies", "taken"]
    of = F.concat(F.col("source").isNull().cast("int"), F.coalesce("source", F.lit("")))
    sized = docs.drop(*added).withColumns({"size": count_words(F.col("text")), "of": of})
    thin = stored(sized.select("doc_id", "source", "of", "size"), "document-sizes")
    cells = stored(thin.groupBy("of", "size").agg(F.count("*").alias("docs")), "mix-cells")
    sizes = thin.groupBy("of", "source").agg(
        F.sum("size").alias("source_size"), F.greatest(F.avg("size"), F.lit(1.0)).alias("mean")
    )
    plan = solve_tilts(cells, stored(targets(sizes, weights, limit).drop("source"), "mix-targets"), limit)
    plan = stored(solve_shifts(thin, plan, limit), "mix-plan")
    size = F.col("size")
    taken = F.when(size == 0, 1).otherwise(copies(size, F.col("doc_id"), F.col("shift"), limit))
    out = sized.join(plan, "of").withColumn("copies", taken).withColumn("taken", size * F.col("copies"))
    return out.select(*docs.drop(*added).columns, *added)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixed(docs).select("doc_id", "size", "source_size", "target", "taken", "copies")
