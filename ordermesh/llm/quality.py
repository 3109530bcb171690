"""Quality rules: robust multivariate outliers per language and source.

Each text becomes a vector of shares (symbols, repeated lines, repeated words, capitals, word
length). What is usual differs between sources, so location and scatter are estimated per
language and source by the minimum covariance determinant: the mean and covariance of that part
of the rows which lie closest together. Texts far from it by Mahalanobis distance are rejected.

The estimate comes from all rows. Each concentration step is one aggregation: rows are counted
and summed by group and by narrow classes of distance, so the closest part is a prefix of the
classes and its moments are sums of theirs. No group is ever brought together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermesh.llm.batches import text_slices
from ordermesh.sources.storage import cut_lineage

BLANKS, SYMBOLS, CAPITALS = b" \t\n\r\x0b\x0c", b"#*$%&|<>", bytes(range(65, 91))
#: Texts below this many words, or with more than this percentage of repeated words, fail outright.
MIN_WORDS, MAX_REPEATED = 50, 50
#: The closest part that carries the estimate, and the concentration steps that find it. Half
#: withstands the most rows that do not belong, such as the copies of one text.
CLOSEST, STEPS = 0.5, 3
#: How much wider normal data of five shares scatter than their closest half.
CONSISTENT = 1.912
#: Groups with fewer rows are estimated together with others of their language, then of all languages.
MIN_GROUP = 200
#: Each share with the spread that every group is granted at least.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.08),
    "symbols": ("sqrt(n_symbols / n_words)", 0.08),
    "repeated_lines": ("ln(1 + n_dup_lines)", 0.25),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.15),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.05),
}
#: Squared distance beyond which a text is an outlier.
CUTOFF = 36.0

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]


def count_words(texts: list[str | None]) -> np.ndarray:
    """``COUNTS`` of each text, a row each; a null text has no words.

    A repeated word lies in a window of three words that occurs again in the same text.
    """
    out = np.zeros((len(texts), len(COUNTS)), np.int64)
    codes: dict[bytes, int] = {}
    flat, sizes = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        if not text:
            continue
        data = text.encode()
        words = data.split()
        sizes[i] = len(words)
        flat += words
        lines = [line for line in data.split(b"\n") if line and not line.isspace()]
        out[i, 1] = len(text) - len(data) + len(data.translate(None, BLANKS))
        out[i, 2] = len(data) - len(data.translate(None, SYMBOLS))
        out[i, 3] = len(lines) - len(set(lines))
        out[i, 5] = len(data) - len(data.translate(None, CAPITALS))
    out[:, 0] = sizes
    if len(flat) > 2:
        code = np.fromiter((codes.setdefault(w, len(codes)) for w in flat), np.uint64, len(flat))
        owner = np.repeat(np.arange(len(texts)), sizes)
        # A window's key is exact as long as a slice has fewer than 2^21 distinct words; texts are kept apart below.
        if len(codes) < 1 << 21:
            key = code[:-2] << np.uint64(42) | code[1:-1] << np.uint64(21) | code[2:]
        else:
            key = np.unique(np.column_stack((code[:-2], code[1:-1], code[2:])), axis=0, return_inverse=True)[1].ravel()
        inside = np.flatnonzero(owner[:-2] == owner[2:])
        order = inside[np.lexsort((key[inside], owner[inside]))]
        same = (key[order[1:]] == key[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
        repeated = order[np.concatenate((same, [False])) | np.concatenate(([False], same))] if len(order) else order
        covered = np.zeros(len(flat), bool)
        for step in range(3):
            covered[repeated + step] = True
        out[:, 4] = np.bincount(owner[covered], minlength=len(texts))
    return out


def text_counts(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` and ``COUNTS`` for every row."""
    rows = docs.select(*keep, F.col(text).alias("_text"))
    names = [*keep, *COUNTS]
    schema = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep), *(f"{c} long" for c in COUNTS)])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "_text"):
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *map(pa.array, count_words(texts).T)], names)

    return rows.mapInArrow(count, schema)


def _groups(rows: DataFrame) -> DataFrame:
    """The estimate that serves each language and source: its own, its language's, or the common one."""
    sizes = rows.groupBy("lang", "source").agg(F.count("*").alias("n"))
    small = F.when(F.col("n") < MIN_GROUP, F.col("n")).otherwise(0)
    sizes = sizes.withColumn("rest", F.sum(small).over(Window.partitionBy("lang")))
    name = F.when(F.col("n") >= MIN_GROUP, F.to_json(F.struct("lang", "source"))) \
        .when(F.col("rest") >= MIN_GROUP, F.to_json(F.struct("lang"))).otherwise("")
    return sizes.select("lang", "source", name.alias("group"))


def _distance() -> Column:
    """Squared Mahalanobis distance of the row's shares ``x`` from ``mean`` under ``precision``."""
    d = len(FEATURES)
    delta = [F.col("x")[i] - F.col("mean")[i] for i in range(d)]
    terms = [(1 if i == j else 2) * F.col("precision")[i * d + j] * delta[i] * delta[j]
             for i, j in combinations_with_replacement(range(d), 2)]
    return sum(terms[1:], terms[0])


def _estimate(rows: DataFrame, share: float) -> DataFrame:
    """(group, mean, precision, scale) from the closest ``share`` of each group's rows.

    ``rows`` has group, x and the squared distance d2. Distances are put into classes 1.5 % wide.
    ``scale`` relates the median distance to what normal data would have.
    """
    d = len(FEATURES)
    pairs = list(combinations_with_replacement(range(d), 2))
    sums = rows.groupBy("group", F.floor(64 * F.log2(F.col("d2") + 1e-6)).alias("class")).agg(
        F.count("*").alias("n"), *(F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(d)),
        *(F.sum(F.col("x")[i] * F.col("x")[j]).alias(f"q{i}_{j}") for i, j in pairs))
    order = Window.partitionBy("group").orderBy("class")
    sums = sums.withColumn("before", F.sum("n").over(order) - F.col("n")).withColumn("all", F.sum("n").over(Window.partitionBy("group")))
    # The class in which the share ends counts for as much as is still needed.
    part = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (share * F.col("all") - F.col("before")) / F.col("n")))
    total = lambda c: F.sum(part * F.col(c))
    moments = sums.groupBy("group").agg(
        total("n").alias("n"), F.array(*(total(f"s{i}") for i in range(d))).alias("s"),
        F.array(*(total(f"q{i}_{j}") for i, j in pairs)).alias("q"),
        F.max(F.when(F.col("before") <= 0.5 * F.col("all"), F.col("class"))).alias("median"))
    floors = np.array([floor for _, floor in FEATURES.values()])

    def invert(tables: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in tables:
            found = []
            for row in table.itertuples(index=False):
                mean = np.array(row.s) / row.n
                scatter = np.zeros((d, d))
                for (i, j), q in zip(pairs, row.q, strict=True):
                    scatter[i, j] = scatter[j, i] = q / row.n - mean[i] * mean[j]
                scatter = CONSISTENT * scatter + np.diag(floors**2)
                found.append((row.group, mean.tolist(), np.linalg.inv(scatter).ravel().tolist(), 2 ** ((row.median + 1) / 64)))
            yield pd.DataFrame(found, columns=["group", "mean", "precision", "median"])

    return cut_lineage(moments.mapInPandas(invert, "group string, mean array<double>, precision array<double>, median double"), "scatter")


def quality_outliers(docs: DataFrame, keep: list[str] | None = None, text: str = "text", cutoff: float = CUTOFF) -> DataFrame:
    """Per row: ``row``, a struct of the columns ``keep`` (default: all), ``COUNTS``, base_failed, distance and kept.

    ``docs`` has lang and source besides its text; nulls there are values like any other.
    A text fails outright with fewer than 50 words (a null text has none) or with more than half of
    its words repeated; it then has no distance. Of the others, those beyond ``cutoff`` are outliers.
    Repeated rows are judged alike.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep or docs.columns)).alias("row"), "lang", "source", F.col(text).alias("text"))
    counts = text_counts(rows, ["row", "lang", "source"])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    counts = cut_lineage(counts.withColumn("base_failed", failed), "text-counts")
    shares = F.array(*(F.expr(e).cast("double") for e, _ in FEATURES.values()))
    judged = counts.where("not base_failed").withColumn("x", shares)
    groups = cut_lineage(_groups(judged), "quality-groups")
    same = lambda a, b: a["lang"].eqNullSafe(b["lang"]) & a["source"].eqNullSafe(b["source"])
    grouped = judged.join(groups, same(judged, groups)).select("group", "x")
    # The start: distance from the medians, each share on its own, in units of its granted spread.
    medians = cut_lineage(grouped.groupBy("group").agg(F.array(*(
        F.percentile_approx(F.col("x")[i], 0.5) for i in range(len(FEATURES)))).alias("mean")), "medians")
    start = np.diag([floor**-2 for _, floor in FEATURES.values()]).ravel().tolist()
    estimate = medians.withColumn("precision", F.array(*map(F.lit, start)))
    for _ in range(STEPS):
        estimate = _estimate(grouped.join(estimate, "group").withColumn("d2", _distance()).select("group", "x", "d2"), CLOSEST)
    estimate = groups.join(estimate, "group").select("lang", "source", "mean", "precision")
    estimate = cut_lineage(estimate, "quality-estimates")
    with_x = counts.withColumn("x", F.when(~F.col("base_failed"), shares))
    result = with_x.join(estimate, same(with_x, estimate), "left")
    return result.select("row", *COUNTS, "base_failed", _distance().alias("distance")).withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff))
