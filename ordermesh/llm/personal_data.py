"""Personal data by patterns and a skip-chain conditional random field.

Patterns find data that is complete. The random field judges what they leave: every number or
mixed word of a text is a node with evidence of its own (shape and the words before it), chained
to its neighbour; so is a word of letters that is announced as a secret, wherever it stands; nodes that repeat, or whose digits end alike, are linked however far apart they
stand. Loopy message passing then settles the whole document at once, so a phone number given
in full once is also found where its country code is missing.

The field's weights are fitted to nodes that the patterns label, in a bounded sample of
documents, starting from plain expectations that hold where the sample says little.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.llm.batches import text_slices
from ordermesh.llm.byte_bpe import spread

KINDS = ("email", "ip", "card", "phone", "secret")
PATTERN_KINDS = KINDS[:4]
#: Documents that the weights are fitted to, about.
SAMPLE_DOCS = 2_000

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
#: A number with its separators, or a word that mixes digits with letters.
_NODE = re.compile(r"(?<![A-Za-z0-9_@.+/-])(?:[+(]{0,2}[0-9](?:[ ().-]{0,3}[0-9])*(?![A-Za-z0-9_@])|(?=[a-zA-Z_/+-]*[0-9])[A-Za-z0-9_/+=-]+)")
#: Words that announce a secret, as written before it.
_NAMED = re.compile(r"(?:token|secret|password|passwd|pwd|api[_ -]?key|key)[\"' ]*[:=][\"' ]*\Z", re.IGNORECASE)
#: A word of letters that is announced so, with the signs between, and any word that may repeat it.
_ANNOUNCED = re.compile(r"(?:token|secret|password|passwd|pwd|api[_ -]?key|key)([\"' ]*[:=][\"' ]*)([A-Za-z_/+=-]{6,})(?![A-Za-z0-9_@])", re.IGNORECASE)
_WORD = re.compile(r"(?<![A-Za-z0-9_@.+/=-])[A-Za-z_/+=-]{6,}(?![A-Za-z0-9_@])")
_INNER_CAPITAL = re.compile(r"[a-z][A-Z]")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    return sum(int(d) if i % 2 == 0 else (2 * int(d) - 1) % 9 + 1 if d != "0" else 0 for i, d in enumerate(reversed(digits))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Emails, IPv4 addresses, card numbers and phone numbers; each kind leftmost first, without overlaps of its own."""
    found: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        before = text[free:at]
        start = at - len(before) + len(before.rstrip(LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = at + 1
        if domain:
            found.append(("email", start, domain.end()))
            free = domain.end()
        at = text.find("@", free)
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append(("phone", *m.span()))
    return found


#: Evidence of a node, each with the expected weight for none, email, ip, card, phone and secret.
EVIDENCE = {
    "always": (1, -3, -3, -3, -3, -3),
    "four numbers with dots": (0, 0, 4, -2, 0, -2),
    "13 to 19 digits": (1, 0, -2, 2, -2, -1),
    "7 to 12 digits in groups": (0, 0, 0, -3, 2, -2),
    "plus sign": (0, 0, 0, -1, 3, 0),
    "fewer than 7 digits": (4, 0, 0, -4, -3, -2),
    "letters only": (4, -2, -2, -2, -2, -2),
    "letters in quotes, after =, 16 or more, or with inner capitals": (-2, 0, 0, 0, 0, 3),
    "letters and digits, 16 or more": (0, 0, -3, -3, -3, 2),
    "announced as a secret": (-2, 0, 0, 0, 0, 5),
}
#: Links' strength: the next node a few characters on, and a node that repeats.
NEXT, SAME = 0.2, 3.0


def _announced_words(text: str) -> dict[tuple[int, int], bool]:
    """The places of words of letters that the text announces as secrets anywhere, and whether they look like any."""
    found: dict[str, bool] = {}
    places = set()
    if ":" in text or "=" in text:
        for m in _ANNOUNCED.finditer(text):
            signs, word = m.groups()
            places.add(m.span(2))
            found[word] = found.get(word, False) or len(word) >= 16 or bool(set("='\"") & set(signs)) or bool(_INNER_CAPITAL.search(word))
    if found:
        places.update(m.span() for m in _WORD.finditer(text) if m[0] in found)
    return {(a, b): found[text[a:b]] for a, b in places}


def _nodes(text: str) -> tuple[list[tuple[int, int]], np.ndarray]:
    """The places of a text's nodes and their evidence; repeats of an announced word share its evidence."""
    found = []
    for m in _NODE.finditer(text):
        word = m[0]
        digits = sum(c.isdigit() for c in word)
        letters = any(c.isalpha() for c in word)
        found.append((m.span(), (1, not letters and word.count(".") == 3 and word.replace(".", "").isdigit(), not letters and 13 <= digits <= 19,
                                 not letters and 7 <= digits <= 12 and not word.isdigit(), word[0] == "+", not letters and digits < 7, 0, 0,
                                 letters and len(word) >= 16, bool(_NAMED.search(text, max(0, m.start() - 24), m.start())))))
    if announced := _announced_words(text):
        found += [(place, (1, 0, 0, 0, 0, 0, 1, secret, 0, 1)) for place, secret in announced.items()]
        found.sort()
    return [place for place, _ in found], np.array([row for _, row in found], float).reshape(-1, len(EVIDENCE))


def _labels(places: list[tuple[int, int]], spans: list[Span]) -> np.ndarray:
    """The number of the pattern's kind that covers each node's middle, 0 for none."""
    out = np.zeros(len(places), np.int64)
    middle = np.array([(a + b) // 2 for a, b in places], np.int64)
    for kind in dict.fromkeys(s[0] for s in spans):
        first, end = np.searchsorted(middle, np.array([s[1:] for s in spans if s[0] == kind]).T)
        out[spread(first, end - first)] = 1 + KINDS.index(kind)
    return out


def _links(text: str, places: list[tuple[int, int]]) -> list[tuple[int, int, float]]:
    """Chain links between neighbours, and skip links from each node to the last one like it.

    Numbers are alike when their last seven digits are; a chain of skip links joins any number of
    repeats with as many links.
    """
    links = [(i, i + 1, NEXT) for i in range(len(places) - 1) if places[i + 1][0] - places[i][1] <= 3]
    last: dict[str, int] = {}
    for i, (a, b) in enumerate(places):
        word = text[a:b]
        digits = "".join(filter(str.isdigit, word))
        key = word if any(c.isalpha() for c in word) else digits[-7:] if len(digits) >= 7 else None
        if key is not None:
            if key in last:
                links.append((last[key], i, SAME))
            last[key] = i
    return links


def settle(own: np.ndarray, links: list[tuple[int, int, float]], rounds: int = 20) -> np.ndarray:
    """The likeliest label of each node by loopy belief propagation.

    ``own`` holds log weights by node and label; a link adds its strength where both labels agree.
    """
    if not links:
        return own.argmax(1)
    a, b, strength = (np.array(x) for x in zip(*links, strict=True))
    source, target, gain = np.concatenate((a, b)), np.concatenate((b, a)), np.expm1(np.concatenate((strength, strength)))[:, None]
    back = np.concatenate((np.arange(len(a)) + len(a), np.arange(len(a))))
    message = np.zeros((len(source), own.shape[1]))
    belief = own
    for _ in range(rounds):
        out = belief[source] - message[back]
        out = np.exp(out - out.max(1, keepdims=True))
        new = np.log(out.sum(1, keepdims=True) + gain * out)
        new -= new.max(1, keepdims=True)
        settled = np.abs(new - message).max() < 1e-4
        message = new
        belief = own.copy()
        np.add.at(belief, target, message)
        if settled:
            break
    return belief.argmax(1)


def find_spans(text: str | None, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and those that the field adds where no pattern's span lies."""
    if not text:
        return [], []
    spans = pattern_spans(text)
    places, evidence = _nodes(text)
    if not places:
        return spans, []
    known = _labels(places, spans)
    own = evidence @ weights
    own[known > 0] = -20.0
    own[known > 0, known[known > 0]] = 20.0
    label = settle(own, _links(text, places))
    return spans, [(KINDS[k - 1], a, b) for (a, b), k, old in zip(places, label, known, strict=True) if k and not old]


def fit_weights(docs: DataFrame, text: str = "text", sample: int = SAMPLE_DOCS) -> np.ndarray:
    """Evidence weights fitted to about ``sample`` documents with digits, chosen by a hash of their text."""
    some = docs.select(F.col(text).alias("text")).where(F.col("text").rlike("[0-9]"))
    n = some.count()
    some = some.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, sample / max(n, 1))) + 1)
    width = len(EVIDENCE)

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            counts: dict[tuple, int] = {}
            for value in texts:
                places, evidence = _nodes(value)
                kinds = _labels(places, pattern_spans(value))
                for row, kind in zip(evidence.astype(int).tolist(), kinds.tolist(), strict=True):
                    key = (*row, KINDS.index("secret") + 1 if row[-1] and (row[-2] or row[-3]) else kind)
                    counts[key] = counts.get(key, 0) + 1
            yield pa.RecordBatch.from_arrays([pa.array([bytes(k) for k in counts], pa.binary()), pa.array(list(counts.values()), pa.int64())], ["node", "n"])

    # Few kinds of evidence exist, so the sample comes back as a short list of counts.
    rows = sorted((bytes(r.node), r.n) for r in some.mapInArrow(label, "node binary, n long").groupBy("node").agg(F.sum("n").alias("n")).collect())
    start = np.array(list(EVIDENCE.values()), float)
    if not rows:
        return start
    nodes = np.array([list(node) for node, _ in rows], float)
    evidence, n = nodes[:, :width], np.array([n for _, n in rows], float)
    target = np.eye(len(KINDS) + 1)[nodes[:, width].astype(int)]
    weights, n = start.copy(), n / max(n.sum(), 100.0)
    for _ in range(400):
        score = evidence @ weights
        p = np.exp(score - score.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        weights -= evidence.T @ ((p - target) * n[:, None]) + 0.002 * (weights - start)
    return weights


SPANS = "array<struct<kind:string,start:long,end:long>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def personal_data(docs: DataFrame, text: str = "text", weights: np.ndarray | None = None) -> DataFrame:
    """``row``, a struct of all columns of ``docs``, ``patterns`` and ``added`` spans, and the ``redacted`` text.

    Places are code points, the end exclusive. In the redacted text each span stands as its kind in
    angle brackets; it is null where no span lies. A null or empty text has no spans; rows repeat as given.
    Texts are taken whole; the work grows with their length, however much they hold.
    """
    weights = fit_weights(docs, text) if weights is None else weights
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    kind = rows.schema["row"].dataType.simpleString()

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        struct = lambda found: pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in row] for row in found], _SPANS)
        for part, texts in text_slices(batches, text, row="row"):
            found = [find_spans(t, weights) for t in texts]
            clean = [redact(t, old + new) if old or new else None for t, (old, new) in zip(texts, found, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column(0), struct([f[0] for f in found]), struct([f[1] for f in found]), pa.array(clean, pa.string())],
                                             ["row", "patterns", "added", "redacted"])

    return rows.mapInArrow(scan, f"row {kind}, patterns {SPANS}, added {SPANS}, redacted string")


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind; of overlapping spans, the first names them all."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])
