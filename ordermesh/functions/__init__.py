"""Column -> Column cleaning rules, all native Spark expressions (no Python UDFs)."""

from ordermesh.functions.campaigns import campaign_name, delivery_status, repaired_scheduled_date, workbook_campaign_name
from ordermesh.functions.geo import address_pincode
from ordermesh.functions.numbers import parse_number, whole_number, whole_number_text
from ordermesh.functions.orders import customer_segment, line_shop_id, order_status, platform, stage_rank
from ordermesh.functions.phones import clean_phone
from ordermesh.functions.rates import pct_of_at_least_one, pct_or_null, pct_or_zero, round_half_even
from ordermesh.functions.text import lower_strip, null_tokens, strip
from ordermesh.functions.times import calendar, local_to_utc, parse_instant_utc, parse_time, parse_time_commas

__all__ = [
    "address_pincode", "calendar", "campaign_name", "clean_phone", "customer_segment",
    "delivery_status", "line_shop_id", "local_to_utc", "lower_strip", "null_tokens",
    "order_status", "parse_instant_utc", "parse_number", "parse_time", "parse_time_commas",
    "pct_of_at_least_one", "pct_or_null", "pct_or_zero", "platform", "repaired_scheduled_date",
    "round_half_even", "stage_rank", "strip", "whole_number", "whole_number_text",
    "workbook_campaign_name",
]
