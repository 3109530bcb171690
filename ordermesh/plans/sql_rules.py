"""The cleaning rules as DuckDB SQL text, for the reference SQL that tests check queries against.

Each function returns a SQL expression over the given SQL expression. The reference SQL
runs over the feed tables registered as views under their own names.
"""

from __future__ import annotations

from ordermesh.config import PLATFORM_PREFIXES, STATUS_CANONICAL
from ordermesh.functions.numbers import NUMBER_PATTERN
from ordermesh.functions.phones import SCIENTIFIC_PATTERN
from ordermesh.functions.text import WHITE_SPACE
from ordermesh.functions.times import ISO_PATTERN, SLASH_PATTERN


def lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def strip(x: str) -> str:
    return f"trim({x}, {lit(WHITE_SPACE)})"


def number(x: str) -> str:
    t = strip(x)
    return f"(CASE WHEN regexp_full_match({t}, {lit(NUMBER_PATTERN.strip('^$'))}) THEN TRY_CAST({t} AS DOUBLE) END)"


def _slash(t: str) -> str:
    def part(i):
        return f"regexp_extract({t}, {lit(SLASH_PATTERN)}, {i})"

    a, b, y, h, mi, s, ampm = (part(i) for i in range(1, 8))
    hour = f"TRY_CAST(nullif({h}, '') AS INTEGER)"
    marker = f"upper({ampm})"
    hour24 = (f"(CASE WHEN {h} = '' THEN 0 WHEN {marker} = '' THEN {hour} "
              f"WHEN {hour} < 1 OR {hour} > 12 THEN NULL "
              f"WHEN {marker} = 'AM' THEN (CASE WHEN {hour} = 12 THEN 0 ELSE {hour} END) "
              f"ELSE (CASE WHEN {hour} = 12 THEN 12 ELSE {hour} + 12 END) END)")
    minute = f"(CASE WHEN {h} = '' THEN '00' ELSE {mi} END)"
    second = f"(CASE WHEN {s} = '' THEN '00' ELSE {s} END)"

    def build(m, d):
        return (f"TRY_CAST({y} || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0') || ' ' || "
                f"lpad(CAST({hour24} AS VARCHAR), 2, '0') || ':' || {minute} || ':' || {second} AS TIMESTAMP)")

    return f"coalesce({build(a, b)}, {build(b, a)})"


def time_text(t: str) -> str:
    return (f"(CASE WHEN regexp_full_match({t}, {lit(ISO_PATTERN.strip('^$'))}) THEN TRY_CAST({t} AS TIMESTAMP) "
            f"WHEN regexp_full_match({t}, {lit(SLASH_PATTERN.strip('^$'))}) THEN {_slash(t)} END)")


def time(x: str) -> str:
    return time_text(strip(x))


def phone(x: str) -> str:
    t = strip(x)
    whole = f"CAST(CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS BIGINT) AS VARCHAR)"
    text = f"(CASE WHEN regexp_full_match({t}, {lit(SCIENTIFIC_PATTERN.strip('^$'))}) THEN {whole} ELSE {t} END)"
    digits = f"regexp_replace(regexp_replace(replace({text}, '.0', ''), '^\\+?91', ''), '[^0-9]', '', 'g')"
    return f"(CASE WHEN length({digits}) >= 10 THEN right({digits}, 10) END)"


def platform(x: str) -> str:
    whens = " ".join(f"WHEN starts_with({x}, {lit(p)}) THEN {lit(label)}" for p, label in PLATFORM_PREFIXES)
    return f"(CASE {whens} ELSE 'unknown' END)"


def status(x: str) -> str:
    t = strip(x)
    whens = " ".join(f"WHEN {lit(k)} THEN {lit(v)}" for k, v in STATUS_CANONICAL.items())
    return f"(CASE lower({t}) {whens} ELSE coalesce({t}, 'Unknown') END)"


def line_shop(onboarded: str, provider: str) -> str:
    quoted = f"regexp_extract({onboarded}, {lit(chr(39) + 'shop_id' + chr(39) + ':[[:space:]]*' + chr(39) + '([^' + chr(39) + ']+)' + chr(39))}, 1)"
    return f"coalesce(nullif({quoted}, ''), {strip(provider)})"


def half_even(x: str, places: int) -> str:
    scale = 10 ** places
    return f"(round_even(({x}) * {scale}, 0) / {scale})"


def pct_at_least_one(num: str, den: str, places: int) -> str:
    return half_even(f"CAST({num} AS DOUBLE) / greatest({den}, 1) * 100", places)


def pct_or_null(num: str, den: str, places: int) -> str:
    return f"(CASE WHEN {den} <> 0 THEN {half_even(f'CAST({num} AS DOUBLE) / {den} * 100', places)} END)"


def pct_or_zero(num: str, den: str, places: int) -> str:
    return f"(CASE WHEN {den} <> 0 THEN {half_even(f'CAST({num} AS DOUBLE) / {den} * 100', places)} ELSE 0.0 END)"
