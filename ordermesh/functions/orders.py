"""Order-level rules: platform, status, shop id, segment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermesh.config import DEFAULT_SEGMENT, PLATFORM_PREFIXES, SEGMENTS, STATUS_CANONICAL, UNKNOWN_PLATFORM
from ordermesh.functions.text import col_of, strip

# The shop id quoted inside a Python-dict-looking onboarding text, single quotes only.
ONBOARDED_SHOP_PATTERN = r"'shop_id':\s*'([^']+)'"


def platform(order_id, prefixes=PLATFORM_PREFIXES) -> Column:
    """Platform from the untrimmed order id's prefix, tested case-sensitively in order."""
    c = col_of(order_id)
    expr = None
    for prefix, label in prefixes:
        cond = c.startswith(prefix)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN_PLATFORM))


def order_status(c, mapping: dict | None = None) -> Column:
    """Trimmed status with known spellings canonicalised; null becomes 'Unknown'."""
    mapping = STATUS_CANONICAL if mapping is None else mapping
    t = strip(c)
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, F.lower(t)), t, F.lit("Unknown"))


def line_shop_id(onboarded_date, provider_id) -> Column:
    """Order-line shop: the id quoted in onboarded_date, else the trimmed provider id."""
    quoted = F.regexp_extract(col_of(onboarded_date), ONBOARDED_SHOP_PATTERN, 1)
    return F.coalesce(F.when(quoted != "", quoted), strip(provider_id))


def customer_segment(orders, segments=SEGMENTS, default: str = DEFAULT_SEGMENT) -> Column:
    c = col_of(orders)
    expr = None
    for threshold, label in segments:
        cond = c >= threshold
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def stage_rank(action, stages: dict) -> Column:
    """Rank of an exactly spelled funnel action, null for any other text."""
    lookup = F.create_map(*[F.lit(x) for kv in stages.items() for x in kv])
    return F.try_element_at(lookup, col_of(action)).cast("int")
