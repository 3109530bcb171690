"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermesh.config import NULL_TOKENS

# White space of any kind: the characters Python's str.strip() removes (ASCII controls
# tab to carriage return, the information separators 0x1c-0x1f, space, NEL, no-break space,
# Ogham space mark, the en quad to hair space range, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space).
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing white space of any kind (Spark's trim only removes spaces)."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def lower_strip(c) -> Column:
    """Trimmed, lower-cased text (Unicode-aware)."""
    return F.lower(strip(c))


def null_tokens(c) -> Column:
    """Null when the value is exactly one of the export's null tokens, else the value unchanged."""
    c = col_of(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def nullif_text(c, text: str) -> Column:
    c = col_of(c)
    return F.when(c != F.lit(text), c)
