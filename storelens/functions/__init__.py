"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from storelens.functions.columns import (
    CANONICAL_CATEGORIES,
    LOYALTY_TIERS,
    REGIONS,
    canonical_category,
    canonical_channel,
    canonical_region,
    canonical_tier,
    canonical_warehouse,
    category_key,
    clamp_upper,
    compact_currency,
    is_online,
    money_sum,
    round_half_even,
    seeded_order_key,
)

__all__ = [
    "CANONICAL_CATEGORIES",
    "LOYALTY_TIERS",
    "REGIONS",
    "canonical_category",
    "canonical_channel",
    "canonical_region",
    "canonical_tier",
    "canonical_warehouse",
    "category_key",
    "clamp_upper",
    "compact_currency",
    "is_online",
    "money_sum",
    "round_half_even",
    "seeded_order_key",
]
