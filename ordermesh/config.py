"""Constants and options shared by the cleaning rules and table builders."""

from __future__ import annotations

from dataclasses import dataclass, field

# Text values that a CSV export uses for "no value"; conforming a feed turns exactly these
# (untrimmed, case-sensitive) into null.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Order-id prefixes and the platform each one denotes, tested in this order, case-sensitively.
PLATFORM_PREFIXES = (
    ("GFFW", "gf_whatsapp"),
    ("SWWA", "swayo_whatsapp"),
    ("SWYO", "swayo_app"),
)
# The older nine-table run knew a single, shorter WhatsApp prefix.
PLATFORM_PREFIXES_V3 = (
    ("GF", "grabfood_whatsapp"),
    ("SWWA", "swayo_whatsapp"),
    ("SWYO", "swayo_app"),
)
UNKNOWN_PLATFORM = "unknown"
PLATFORMS = ("gf_whatsapp", "swayo_whatsapp", "swayo_app", "unknown")

# Lower-cased, trimmed order statuses and their canonical spelling.
STATUS_CANONICAL = {
    "completed": "Completed",
    "accepted": "Accepted",
    "in-progress": "In-Progress",
    "in progress": "In-Progress",
    "cancelled": "Cancelled",
    "canceled": "Cancelled",
}
# The older runs knew four spellings and kept "Canceled" as its own status.
STATUS_CANONICAL_FOUR = {
    "completed": "Completed",
    "accepted": "Accepted",
    "in-progress": "In-Progress",
    "cancelled": "Cancelled",
}

# App funnel stages and their rank.
APP_STAGES = {"PDP": 1, "PLP": 2, "VIEW_CART": 3, "CHECKOUT": 4, "ORDER": 5}
# WhatsApp journey stages and their rank.
WA_STAGES = {"VIEW_CATALOG": 1, "TOFU": 2, "VIEW_CART": 3, "CHECKOUT": 4, "ORDER": 5, "QUERY": 6}
# The intermediate run ranked TOFU level with VIEW_CATALOG.
WA_STAGES_V5 = {"VIEW_CATALOG": 1, "TOFU": 1, "VIEW_CART": 3, "CHECKOUT": 4, "ORDER": 5, "QUERY": 6}

# Customer segments by number of orders, highest threshold first.
SEGMENTS = ((10, "VIP"), (5, "Loyal"), (2, "Repeat"))
DEFAULT_SEGMENT = "One-time"

# Campaign report file-name suffixes removed, each in turn, to name a campaign.
CAMPAIGN_SUFFIXES = ("_xlsx_-_report", "_-_report", "_report")

# Hours a campaign read may precede the order it is credited with.
ATTRIBUTION_HOURS = 24
# The campaign reports' assumed local zone when read times are shifted to UTC.
CAMPAIGN_LOCAL_OFFSET = "+05:30"


@dataclass(frozen=True)
class Options:
    """Switches for the behaviours that differ between warehouse versions or callers."""

    platform_prefixes: tuple = PLATFORM_PREFIXES
    status_map: dict = field(default_factory=lambda: dict(STATUS_CANONICAL))
    wa_stages: dict = field(default_factory=lambda: dict(WA_STAGES))
    protect_ten_digits: bool = False
    keep_null_shop: bool = False
    match_campaign_id: bool = False
    campaign_utc_offset: str | None = None
    # Campaign names from workbook file names (``cmp_<name>.xlsx``) instead of report CSVs.
    workbook_names: bool = False
    attribution_hours: int = ATTRIBUTION_HOURS
    # Rows per block when numbering rows of one file; bounds the rows any one task sorts.
    row_id_block: int = 1 << 16


V6 = Options()
V5 = Options(status_map=dict(STATUS_CANONICAL_FOUR), wa_stages=dict(WA_STAGES_V5), workbook_names=True)
V3 = Options(platform_prefixes=PLATFORM_PREFIXES_V3, status_map=dict(STATUS_CANONICAL_FOUR))
