"""Chat formatting on the level of tokens.

Each turn becomes ``TURN role BODY text END``. Role and text are encoded separately and the
three control ids, which no text can produce, are spliced in between. The loss mask is the
running sum of +1 where a learned text begins and -1 where it ends.

``render`` gives the same conversation as text, where the control ids appear as the strings in
``CONTROLS``. Such strings inside a text are escaped with a backslash, so a real control string
always has an even number of backslashes before it and an escaped one an odd number.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermesh.llm.batches import text_slices
from ordermesh.llm.byte_bpe import ByteDecoder, binary_rows, word_encoder

#: Control strings in the order of a turn; their ids follow the vocabulary's.
CONTROLS = ("<turn>", "</role>", "</turn>")
#: Roles whose texts are learned.
LEARNED = ("assistant",)

_ANY = "|".join(map(re.escape, CONTROLS))
_PLAIN = re.compile(rf"(?<!\\)(\\*)({_ANY}|\Z)")


def escape(text: str) -> str:
    """Double the backslashes before a control string or the end, and add one before a control string."""
    if "\\" not in text and "<" not in text:
        return text
    return _PLAIN.sub(lambda m: m[1] * 2 + ("\\" + m[2] if m[2] else ""), text)


def unescape(text: str) -> str:
    if "\\" not in text:
        return text
    return _PLAIN.sub(lambda m: m[1][:len(m[1]) // 2] + m[2], text)


def render(turns: Iterable[tuple[str, str]]) -> str:
    """The conversation as text."""
    turn, body, end = CONTROLS
    return "".join(turn + escape(role) + body + escape(text) + end for role, text in turns)


def parse(text: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation."""
    parts, at = [], 0
    for found in re.finditer(rf"(?<!\\)(\\*)({_ANY})", text):
        if len(found[1]) % 2 == 0:
            parts.append((text[at:found.start(2)], found[2]))
            at = found.end()
    if at != len(text) or [c for _, c in parts] != [*CONTROLS] * (len(parts) // 3) or any(p[0] for p in parts[::3]):
        raise ValueError("control strings are out of order")
    return [(unescape(parts[i + 1][0]), unescape(parts[i + 2][0])) for i in range(0, len(parts), 3)]


def format_chats(turns: DataFrame, source: str, first_control: int, learned: tuple[str, ...] = LEARNED) -> DataFrame:
    """Turns as tokens: conv_id, place, start, ids, mask.

    ``turns`` has conv_id, turn, role and text. ``place`` counts a conversation's rows in order of
    turn, rows of one turn in order of role and text; repeated rows stay. ``start`` is the position
    of the row's first token in the conversation. ``ids`` holds little-endian unsigned 32-bit
    integers and ``mask`` a byte for each, 1 where the token is learned. Null roles and texts are
    empty; rows without conv_id form one conversation. No row holds more than a turn.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}

    def assemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(source)
        controls = first_control + np.arange(3, dtype=np.uint32)
        for part, texts in text_slices(batches, "text"):
            roles = part.column(2).to_pylist()
            ids, counts = encoder.encode([escape(x) for pair in zip(roles, texts, strict=True) for x in pair])
            ends = np.cumsum(counts).reshape(-1, 2)
            cuts = np.column_stack((ends[:, 1] - counts.reshape(-1, 2).sum(1), ends))
            ids = np.insert(ids, cuts.ravel(), np.tile(controls, len(roles)))
            # Each row has grown by three ids, two of them before its text.
            grown = 3 * np.arange(len(roles))
            change = np.zeros(len(ids) + 1, np.int8)
            learn = np.isin(roles, learned)
            np.add.at(change, (ends[:, 0] + grown + 2)[learn], 1)
            np.add.at(change, (ends[:, 1] + grown + 2)[learn], -1)
            mask = np.cumsum(change[:-1], dtype=np.int8)
            sizes = counts.reshape(-1, 2).sum(1) + 3
            masks = pa.Array.from_buffers(pa.large_binary(), len(roles), [
                None, pa.py_buffer(np.concatenate(([0], np.cumsum(sizes)))), pa.py_buffer(mask)]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([*part.columns, binary_rows(ids, sizes), masks], ["conv_id", "turn", "role", "text", "ids", "mask"])

    tokens = rows.mapInArrow(assemble, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, role string, text string, ids binary, mask binary")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return tokens.select("conv_id", F.row_number().over(order).alias("place"),
                         F.coalesce(F.sum(F.length("mask")).over(before), F.lit(0)).alias("start"), "ids", "mask")


def read_chats(tokens: DataFrame, source: str, first_control: int) -> DataFrame:
    """The turns that formatted tokens stand for: conv_id, place, role, text, learned, formatted_chars.

    ``learned`` is the text under the loss mask; ``formatted_chars`` counts the rendered characters.
    """
    rows = tokens.select("conv_id", "place", "ids", "mask")
    kind = rows.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = ByteDecoder(source)
        for batch in batches:
            found = []
            for data, masked in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                ids = np.frombuffer(data, "<u4")
                cuts = np.flatnonzero(ids >= first_control)
                if (ids[cuts] - first_control).tolist() != [0, 1, 2] or cuts[0] != 0 or cuts[2] != len(ids) - 1:
                    raise ValueError("control ids are out of order")
                role, text = (decoder.decode(ids[a + 1:b]).decode() for a, b in zip(cuts, cuts[1:], strict=False))
                loss = decoder.decode(ids[np.frombuffer(masked, np.uint8) > 0]).decode()
                found.append((unescape(role), unescape(text), unescape(loss), len(role) + len(text) + sum(map(len, CONTROLS))))
            columns = zip(*found, strict=True) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(c, t) for c, t in zip(columns, [pa.string()] * 3 + [pa.int64()], strict=True))],
                ["conv_id", "place", "role", "text", "learned", "formatted_chars"])

    return rows.mapInArrow(read, f"conv_id {kind}, place int, role string, text string, learned string, formatted_chars long")
