"""Campaign report rules."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermesh.config import CAMPAIGN_SUFFIXES
from ordermesh.functions.text import col_of
from ordermesh.functions.times import parse_time


def campaign_name(file_name) -> Column:
    """Campaign name from a report file's base name.

    Remove a final ``.csv`` in any case, then each of the report suffixes in turn, collapse
    runs of underscores and strip underscores at both ends.
    """
    n = F.regexp_replace(col_of(file_name), r"(?i)\.csv$", "")
    for suffix in CAMPAIGN_SUFFIXES:
        n = F.regexp_replace(n, re.escape(suffix) + "$", "")
    n = F.regexp_replace(n, "_+", "_")
    return F.regexp_replace(n, "^_+|_+$", "")


def workbook_campaign_name(file_name) -> Column:
    """Campaign name from a workbook's base name: drop ``.xlsx`` and a leading ``cmp_``."""
    n = F.regexp_replace(col_of(file_name), r"(?i)\.xlsx$", "")
    n = F.regexp_replace(n, "^cmp_", "")
    n = F.regexp_replace(n, "_+", "_")
    return F.regexp_replace(n, "^_+|_+$", "")


def repaired_scheduled_date(scheduled_date, sent_at: Column) -> Column:
    """Scheduled day as yyyy-MM-dd; a day before 2020 takes the send day when there is one."""
    d = F.to_date(parse_time(scheduled_date))
    fixed = F.when((F.year(d) < 2020) & sent_at.isNotNull(), F.to_date(sent_at)).otherwise(d)
    return F.date_format(fixed, "yyyy-MM-dd")


def delivery_status(is_read: Column, is_delivered: Column, is_sent: Column) -> Column:
    return (
        F.when(is_read == 1, F.lit("Read"))
        .when(is_delivered == 1, F.lit("Delivered"))
        .when(is_sent == 1, F.lit("Sent"))
        .otherwise(F.lit("Failed"))
    )
