"""Address and pincode rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermesh.functions.text import col_of

# A run of exactly six digits with no letter, digit or underscore on either side.
PINCODE_PATTERN = r"(?U)(?<!\w)\d{6}(?!\w)"


def address_pincode(c) -> Column:
    """First standalone six-digit run of an address, else null."""
    return F.regexp_substr(col_of(c), F.lit(PINCODE_PATTERN))
