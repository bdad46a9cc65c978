"""Scalar column rules: rounding, money sums, text canonicalisation, seeded order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical spellings of the product categories.
CANONICAL_CATEGORIES = ["Electronics", "Clothing", "Groceries", "Home & Kitchen", "Sports"]
# Loyalty tiers from lowest to highest.
LOYALTY_TIERS = ["Bronze", "Silver", "Gold", "Platinum"]
# Customer regions.
REGIONS = ["North", "South", "East", "West", "Central"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int = 0) -> Column:
    """Round half to even on the binary value, as NumPy does.

    ``round``/``bround`` in Spark round half up, or round the decimal text; ``rint``
    on the scaled value keeps ties on the binary value to even.
    """
    c = _col(c)
    if digits == 0:
        return F.rint(c)
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def money_sum(c: Column | str) -> Column:
    """Exact sum of cent amounts, returned as double.

    Money is stored as double but always in whole cents; summing integer cents makes the
    total independent of partitioning and summation order, so quantile edges and hashes
    computed from sums are stable on any cluster size.
    """
    cents = F.round(_col(c) * F.lit(100.0)).cast("bigint")
    return F.sum(cents).cast("double") / F.lit(100.0)


def clamp_upper(c: Column | str, cap: Column) -> Column:
    """``min(c, cap)`` that keeps NULL inputs NULL (``least`` would skip them)."""
    c = _col(c)
    return F.when(c > cap, cap).otherwise(c)


def category_key(c: Column | str) -> Column:
    """Match key for categories: trimmed, inner spaces collapsed, lower case."""
    return F.lower(F.regexp_replace(F.trim(_col(c)), " +", " "))


def canonical_category(c: Column | str) -> Column:
    """Canonical spelling when the key matches one, else the trimmed text; NULL stays NULL."""
    c = _col(c)
    key = category_key(c)
    expr = F.trim(c)
    for name in reversed(CANONICAL_CATEGORIES):
        expr = F.when(key == F.lit(name.lower()), F.lit(name)).otherwise(expr)
    return expr


def canonical_channel(c: Column | str) -> Column:
    """'Online' or 'In-Store' (trimmed, any case, 'in store' too); NULL for anything else."""
    key = F.lower(F.trim(_col(c)))
    return F.when(key == "online", F.lit("Online")).when(
        key.isin("in-store", "in store"), F.lit("In-Store")
    )


def is_online(c: Column | str) -> Column:
    """1 when the trimmed channel is 'online' in any case; NULL channels count as not online."""
    return F.when(F.lower(F.trim(_col(c))) == "online", F.lit(1)).otherwise(F.lit(0))


def _match_list(c: Column | str, names: list[str], other: str) -> Column:
    key = F.lower(F.trim(_col(c)))
    expr = F.lit(other)
    for name in reversed(names):
        expr = F.when(key == F.lit(name.lower()), F.lit(name)).otherwise(expr)
    return expr


def canonical_tier(c: Column | str) -> Column:
    """Loyalty tier matched ignoring case and spaces; anything else, NULL included, is 'Unknown'."""
    return _match_list(c, LOYALTY_TIERS, "Unknown")


def canonical_region(c: Column | str) -> Column:
    """Region matched ignoring case and spaces; anything else, NULL included, is 'Unknown'."""
    return _match_list(c, REGIONS, "Unknown")


def canonical_warehouse(c: Column | str) -> Column:
    """Warehouse code: trimmed, upper case, inner spaces as '-'; NULL is 'UNKNOWN'."""
    c = _col(c)
    return F.coalesce(F.regexp_replace(F.upper(F.trim(c)), " +", "-"), F.lit("UNKNOWN"))


def seeded_order_key(seed: int, key: Column | str) -> Column:
    """Reproducible pseudo-random order: md5 hex of '<seed>:<key>'.

    Independent of partitioning and row order, unlike ``rand(seed)``.
    """
    return F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))


def compact_currency(c: Column | str) -> Column:
    """Dashboard money text: from 1e7 'Rs.x.xxCr', from 1e5 'Rs.x.xL', else grouped whole rupees.

    The amount itself decides the form; its text is rounded half to even.
    """
    c = _col(c)
    return (
        F.when(c >= 1e7, F.concat(F.lit("Rs."), F.format_string("%.2f", round_half_even(c / 1e7, 2)), F.lit("Cr")))
        .when(c >= 1e5, F.concat(F.lit("Rs."), F.format_string("%.1f", round_half_even(c / 1e5, 1)), F.lit("L")))
        .otherwise(F.concat(F.lit("Rs."), F.format_number(c, 0)))
    )
