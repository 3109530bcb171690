"""Secret scans of every version of every file, with a ledger of what has been scanned.

Each version's text is addressed by its content, so copies, moved files and unchanged versions are
one blob. The ledger says which version of which rule has seen which blob. A run scans only
the pairs that are missing, adds them to the ledger, and joins the findings back to every path
that has the blob. A new version of one rule scans old blobs with that rule alone.

The ledger keeps places as the number of characters since the last match, which one pass of a
regular expression yields; running totals turn them into positions when they are read.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermesh.sources.storage import cut_lineage
from ordermesh.sources.store import TableStore

LEDGER = "secret_blobs"


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches count if the pattern's group ``part`` (0: all) has ``least`` characters.

    Raise ``version`` with every change, so that blobs scanned before are scanned again.
    """

    kind: str
    pattern: str
    part: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.version}"


#: Values given to names that announce secrets, access key ids, and long hexadecimal numbers.
BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", part=1, least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Secrets with a published form: private keys, signed web tokens, logins in addresses, and service tokens.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{16,}"),
    Rule("url_login", r"://[^\s/:@]{1,200}:[^\s/@]{1,200}@"),
    Rule("service_token", r"(?<![A-Za-z0-9])(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abeprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35})"),
)


def _address(text: str) -> Column:
    return F.unhex(F.sha2(F.col(text), 256)).alias("blob")


def _scan(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(blob, rules, found) for rows of (blob, text, rules): each rule's matches, by their distances."""
    numbered = list(enumerate(rules))
    hits = blobs.select("*", *(F.when(F.array_contains("rules", r.name), F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0))).alias(f"hits{i}") for i, r in numbered))
    some = lambda i, value: F.when(F.size(f"hits{i}") > 0, value)
    parts = hits.select("*", *(some(i, F.split("text", r.pattern)).alias(f"gaps{i}") for i, r in numbered),
                        *(some(i, F.regexp_extract_all("text", F.lit(r.pattern), F.lit(r.part))).alias(f"parts{i}") for i, r in numbered if r.part))

    def places(i: int, rule: Rule) -> Column:
        counted = f"parts{i}" if rule.part else f"hits{i}"
        each = F.transform(F.arrays_zip(F.col(f"gaps{i}").alias("gap"), F.col(f"hits{i}").alias("hit"), F.col(counted).alias("part")), lambda m: F.struct(
            F.length(m["gap"]).alias("gap"), F.length(m["hit"]).alias("size"), (F.length(m["part"]) >= rule.least).alias("kept")))
        return F.struct(F.lit(rule.name).alias("rule"), F.slice(each, 1, F.size(f"hits{i}")).alias("places"))

    return parts.select("blob", "rules", F.filter(F.array(*(F.when(F.size(f"hits{i}") > 0, places(i, r)) for i, r in numbered)), lambda x: x.isNotNull()).alias("found"))


def _findings(ledger: DataFrame, blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(blob, findings) for those of ``blobs`` in which the ledger has any."""
    names = F.array(*(F.lit(r.name) for r in rules))
    # A blob that two runs scanned at once stands in the ledger twice.
    runs = (ledger.where(F.size("found") > 0).join(blobs, "blob", "left_semi").select("blob", F.explode("found").alias("f"))
            .select("blob", F.array_position(names, F.col("f.rule")).cast("int").alias("rank"), F.col("f.places").alias("places")).where("rank > 0")
            .groupBy("blob", "rank").agg(F.first("places").alias("places")))
    order = Window.partitionBy("blob", "rank").orderBy("pos")
    ends = runs.select("blob", "rank", F.posexplode("places")).select("blob", "rank", "col.*", F.sum(F.col("col.gap").cast("long") + F.col("col.size")).over(order).alias("end"))
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    found = ends.where("kept").groupBy("blob").agg(F.sort_array(F.collect_list(F.struct((F.col("end") - F.col("size")).alias("start"), "rank", "end"))).alias("spans"))
    return found.select("blob", F.transform("spans", lambda s: F.struct(F.element_at(kinds, s["rank"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("findings"))


def scan_versions(versions: DataFrame, store: TableStore, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``row``, a struct of all columns but the text, and ``findings``, for every row of ``versions``.

    A row is one version of one file. Findings are (kind, start, end) in code points, the end
    exclusive, by start and then in the order of the rules. Matches of one rule don't overlap. A null
    or empty text has none, and repeated rows return as often as they are given. The ledger is the
    store's table ``secret_blobs``; a run that was broken off is made up for by the next.
    """
    columns = [F.col(f"`{c}`") for c in versions.columns if c != text]
    addressed = cut_lineage(versions.select(F.struct(*columns).alias("row"), _address(text)), "blob-addresses")
    blobs = cut_lineage(addressed.select("blob").where("blob is not null").distinct(), "blobs")
    wanted = F.array(*(F.lit(r.name) for r in rules))
    known = store.read(LEDGER)
    if known is None:
        todo = blobs.select("blob", wanted.alias("rules"))
    else:
        seen = known.join(blobs, "blob", "left_semi").groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
        missing = F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>")))
        todo = cut_lineage(blobs.join(seen, "blob", "left").select("blob", missing.alias("rules")).where(F.size("rules") > 0), "unseen-blobs")
    if not todo.isEmpty():
        texts = versions.select(_address(text), F.col(text).alias("text")).where("blob is not null").groupBy("blob").agg(F.first("text").alias("text"))
        store.append(LEDGER, _scan(texts.join(todo, "blob"), rules))
    stored = store.read(LEDGER)
    if stored is None:
        return addressed.select("row", F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>").alias("findings"))
    found = addressed.join(_findings(stored, blobs, rules), "blob", "left")
    return found.select("row", F.coalesce("findings", F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")).alias("findings"))
