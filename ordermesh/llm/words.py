"""Words of a text without case and punctuation."""

from __future__ import annotations

#: Every ASCII character that is neither a digit nor a letter separates words.
_BLANKED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case (A-Z only), as UTF-8: runs of digits, letters and non-ASCII characters."""
    return text.encode().lower().translate(_BLANKED).split() if text else []
