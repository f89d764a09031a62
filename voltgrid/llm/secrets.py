"""Secrets in whole texts, found through a trigram index.

Each rule's regular expression tells which trigrams its matches must contain. The
corpus is indexed for those: a posting per trigram and document. Documents
in all postings of one of a rule's alternatives are its candidates, and only
they are searched. Rules without mandatory trigrams search every text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltgrid.llm.common import keyed, real_id
from voltgrid.llm.trigrams import trigram_query


@dataclass(frozen=True)
class Rule:
    """Leftmost non-overlapping matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Public token formats of common services.
SERVICE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[baprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)
RULES = BASE_RULES + SERVICE_RULES

REDACTED = "[secret]"

# Results are put aside after so many matches. One growing result would be copied for each match.
BLOCK = 256


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: ``trigram``, ``id``, ``hash`` for each document that has it in its lower-case text."""
    wanted = F.array(*[F.lit(t) for t in trigrams])
    # The text is lower-cased once as the element of an array, not anew for each trigram.
    present = F.transform(F.array(F.lower("doc.text")), lambda text: F.filter(wanted, lambda t: F.contains(text, t)))
    return keyed(docs).select("id", "hash", F.explode(present[0]).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``id``, ``hash`` and the ``kinds`` of rules whose trigram queries the document satisfies."""
    terms = [(rule.kind, number, trigram, len(needed)) for rule in rules
             for number, needed in enumerate(trigram_query(rule.pattern)) for trigram in needed]
    query = docs.sparkSession.createDataFrame(terms, "kind string, alternative int, trigram string, needed int")
    index = postings(docs, sorted({term[2] for term in terms})).distinct()
    return (index.join(query, "trigram").groupBy("id", "hash", "kind", "alternative", "needed").count()
            .where("count = needed").groupBy("id", "hash").agg(F.collect_set("kind").alias("kinds")))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """The rule's matches as structs of ``start``, ``order``, ``end``, ``kind``; places count code points."""
    value = (lambda match: match) if rule.group == 0 else (
        lambda match: F.regexp_extract(match, rule.pattern, rule.group))
    found = F.zip_with(
        F.split(text, rule.pattern, -1), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)),
        lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("length"),
                                    (F.length(value(match)) >= rule.least).alias("kept")))
    def step(seen: Column, match: Column) -> Column:
        start = seen["end"] + match["gap"]
        end = start + F.coalesce(match["length"], F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"),
                                F.lit(rule.kind).alias("kind")))
        return F.struct(end.alias("end"), F.when(match["kept"], F.concat(seen["out"], span)).otherwise(seen["out"]).alias("out"))

    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    spans = F.flatten(_in_blocks(found, none, lambda end, _: F.struct(end.alias("end"), none.alias("out")), step))
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), spans).otherwise(none)


def _in_blocks(items: Column, nothing: Column, begin: Callable[[Column, Column], Column],
               step: Callable[[Column, Column], Column]) -> Column:
    """Goes through ``items`` with a running ``end`` and returns each block's ``out``.

    ``begin`` gets the end so far and the block, and returns the struct that ``step`` carries on.
    """
    def block(seen: Column, number: Column, whole: Column) -> Column:
        part = F.slice(whole, number * BLOCK + 1, F.lit(BLOCK))
        # Bound as an array element, like ``items`` below, so that it is worked out once.
        done = F.transform(F.array(part), lambda own: F.aggregate(own, begin(seen["last"]["end"], own), step, lambda last: F.struct(
            last["end"].alias("end"), last["out"].alias("out"))))
        return F.struct(done[0].alias("last"), F.concat(seen["outs"], F.array(seen["last"]["out"])).alias("outs"))

    def through(whole: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.greatest(F.size(whole) - 1, F.lit(0)) / BLOCK).cast("int"))
        return F.aggregate(numbers, first, lambda seen, number: block(seen, number, whole),
                           lambda seen: F.concat(seen["outs"], F.array(seen["last"]["out"])))

    first = F.struct(F.struct(F.lit(0).alias("end"), nothing.alias("out")).alias("last"), F.slice(F.array(nothing), 1, 0).alias("outs"))
    return F.transform(F.array(items), through)[0]


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Rows ``id``, ``hash``, ``doc`` (the input row) and ``spans``, sorted by start and then rule.

    A null text has no spans, nor has an empty one. Ids may be null or repeat,
    repeated rows stay, other columns are kept inside ``doc``, and an empty
    table gives no rows.
    """
    everywhere = [rule.kind for rule in rules if trigram_query(rule.pattern) == [[]]]
    indexed = tuple(rule for rule in rules if rule.kind not in everywhere)
    rows = keyed(docs)
    rows = rows.join(candidates(docs, indexed), ["id", "hash"], "left") if indexed else rows.withColumn(
        "kinds", F.array().cast("array<string>"))
    text = F.coalesce("doc.text", F.lit(""))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    each = [_spans(text, rule, order) if rule.kind in everywhere else
            F.when(F.array_contains("kinds", rule.kind), _spans(text, rule, order)).otherwise(none)
            for order, rule in enumerate(rules)]
    return rows.select("id", "hash", "doc", F.sort_array(F.concat(*each)).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: how many secrets of each base kind, a digest of their places, and all places."""
    found = scan_secrets(docs)
    base = F.filter("spans", lambda s: s["order"] < len(BASE_RULES))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    counts = [count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES]
    return found.select(real_id("id").alias("doc_id"), *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret replaced by ``[secret]``; ``n_chars`` follows if there is one."""
    text = F.col("doc.text")

    def begin(end: Column, spans: Column) -> Column:
        # The block's own stretch of text, as finding a place takes time in proportion to it.
        length = F.greatest(F.array_max(spans["end"]) - end, F.lit(0))
        return F.struct(end.alias("end"), F.lit("").alias("out"), end.alias("from"), F.substring(text, end + 1, length).alias("part"))

    def step(seen: Column, span: Column) -> Column:
        before = F.substring(seen["part"], seen["end"] - seen["from"] + 1, F.greatest(span["start"] - seen["end"], F.lit(0)))
        marked = F.when(span["start"] >= seen["end"], F.concat(seen["out"], before, F.lit(REDACTED)))
        return F.struct(F.greatest(seen["end"], span["end"]).alias("end"), marked.otherwise(seen["out"]).alias("out"),
                        seen["from"].alias("from"), seen["part"].alias("part"))

    clean = F.concat(F.array_join(_in_blocks(F.col("spans"), F.lit(""), begin, step), ""),
                     F.substring(text, F.array_max("spans.end") + 1, F.length(text)))
    changed = scan_secrets(docs).select("doc", F.when(F.size("spans") > 0, clean).otherwise(text).alias("clean"))
    columns = {"text": F.col("clean")} | ({"n_chars": F.when(F.col("doc.n_chars").isNotNull(), F.length("clean")).cast(
        docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return changed.select(*[columns.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
