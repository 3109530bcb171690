"""Phone number cleaning.

Clean phone, applied exactly once to a raw value: trim; text in scientific notation is
first written as its whole number; delete every ``.0``; remove one leading ``+91`` or
``91``; delete every non-digit; keep the last ten digits when at least ten remain, else
null. A genuine number that starts with 91 therefore loses its first two digits and is
dropped; the protected variant keeps any trimmed value of exactly ten digits unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermesh.functions.text import strip

SCIENTIFIC_PATTERN = r"^[+-]?0*([0-9]+)(?:\.([0-9]+))?[eE]([+-]?[0-9]+)$"
TEN_DIGITS = r"^[0-9]{10}$"


def _whole_number(t: Column) -> Column:
    """Scientific notation written out as digits, of any size; a fraction is cut off.

    The digits are cut or filled with zeros to the number's length, with 40 zeros more than it has
    characters at most, which is more than any rule looks at. ``t`` is used as seldom as can be, since each
    use repeats its whole expression in the compiled code.
    """
    power = F.coalesce(F.regexp_extract(t, SCIENTIFIC_PATTERN, 3).try_cast("int"), F.lit(0))
    length = F.least(F.length(F.regexp_extract(t, SCIENTIFIC_PATTERN, 1)) + power, F.length(t) + 40)
    return F.rpad(F.regexp_replace(t, SCIENTIFIC_PATTERN, "$1$2"), length, F.lit("0"))


def clean_phone(c, protect_ten_digits: bool = False) -> Column:
    t = strip(c)
    text = F.when(t.rlike(SCIENTIFIC_PATTERN), _whole_number(t)).otherwise(t)
    text = F.regexp_replace(text, r"\.0", "")
    text = F.regexp_replace(text, r"^\+?91", "")
    digits = F.regexp_replace(text, "[^0-9]", "")
    # One look-up gives the last ten digits or null, without repeating the whole expression.
    cleaned = F.get(F.regexp_extract_all(digits, F.lit(r"[0-9]{10}$"), F.lit(0)), F.lit(0))
    if protect_ten_digits:
        return F.when(t.rlike(TEN_DIGITS), t).otherwise(cleaned)
    return cleaned
