"""Benchmark passages in documents, by a prefix-filtered set join.

A benchmark item's windows are its runs of ``window`` words, and a window is a
set of shingles of three words. A document that contains a window contains all
of them, so the rarest alone is the prefix to join on. Shingles are counted over
the whole corpus to order them. A shingle's place in the item and in the document
give the only alignment at which the passage can lie. Its length and place must
fit the document. The words of each alignment left are then compared, once per
document and item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltgrid.llm.common import keyed, real_id, stored

WINDOW = 10
SHINGLE = 3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of a-z, 0-9 and characters beyond ASCII, after lower-casing A-Z alone; null has none."""
    marked = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.filter(F.split(marked, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda word: word != "")


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """``item_id``, ``item`` (its words), ``span`` (words in a window) and ``first`` (each window's first place)."""
    items = benchmark.select("item_id", words(F.col("text")).alias("item")).where(F.size("item") > 0).distinct()
    span = F.least(F.size("item"), F.lit(window))
    return items.select("item_id", "item", span.alias("span")).select(
        "*", F.explode(F.sequence(F.lit(0), F.size("item") - F.col("span"))).alias("first"))


def _hashes(parts: list[Column]) -> list[Column]:
    """Hashes of the first part, the first two, and so on."""
    return [F.xxhash64(*parts[:size]) for size in range(1, len(parts) + 1)]


def window_shingles(windows: DataFrame) -> DataFrame:
    """``windows`` with each ``shingle`` in them and its ``place`` in the item. Windows of fewer words have one, of all words."""
    size = F.least("span", F.lit(SHINGLE))
    places = windows.select("*", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("span") - size)).alias("place"))
    return places.withColumn("shingle", F.get(F.array(*_hashes(
        [F.get("item", F.col("place") + i) for i in range(SHINGLE)])), size - 1))


def document_shingles(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """``id``, ``hash``, ``at`` and ``shingle`` for each place of a document and each of the ``sizes``."""
    split = keyed(docs.select("doc_id", "text")).select("id", "hash", words(F.col("doc.text")).alias("words"))
    following = [F.slice("words", i + 1, F.size("words")).alias(f"word{i}") for i in range(max(sizes))]
    places = split.select("id", "hash", F.posexplode(F.arrays_zip(*following)).alias("at", "next"))
    parts = [F.col(f"next.word{i}") for i in range(max(sizes))]
    hashes = [F.when(parts[size - 1].isNotNull(), _hashes(parts)[size - 1]) for size in sizes]
    return places.select("id", "hash", "at", hashes[0].alias("shingle") if len(hashes) == 1 else
                         F.explode(F.array(*hashes)).alias("shingle"))


def rarest_shingles(members: DataFrame, counts: DataFrame) -> DataFrame:
    """For each window the ``shingle`` that is rarest in the corpus and its ``place`` in the item; equal ones once."""
    rarity = F.struct(F.coalesce("count", F.lit(0)), "shingle", "place")
    rarest = members.join(counts, "shingle", "left").groupBy("item_id", "item", "span", "first").agg(
        F.min(rarity).alias("rarest"))
    return rarest.select("item_id", "item", "span", "rarest.shingle", "rarest.place").distinct()


def alignments(places: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Where items may lie: ``id`` and ``hash`` of the document, ``item_id`` and the ``shifts`` from item to document."""
    return places.join(prefixes.select("shingle", "item_id", "place"), "shingle").groupBy("id", "hash", "item_id").agg(
        F.collect_set(F.col("at") - F.col("place")).alias("shifts"))


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Rows ``id``, ``hash``, ``doc``, ``n_words``, ``hits`` (places of words inside passages) and ``items``.

    An item with fewer words than ``window`` is one window; one without words is
    none. Null and empty texts have no words. Null items and repeated ones are
    fine, as are null or repeated document ids. Other columns are kept inside
    ``doc``. An empty table gives no rows, an empty benchmark no hits.
    """
    benchmark = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    windows = item_windows(benchmark, window)
    members = stored(window_shingles(windows), "benchmark-shingles")
    # At most three numbers; one, unless items have fewer than three words.
    sizes = sorted(row.size for row in members.select(F.least("span", F.lit(SHINGLE)).alias("size")).distinct().collect())
    places = document_shingles(docs, sizes or [SHINGLE])
    counts = places.join(members.select("shingle").distinct(), "shingle").groupBy("shingle").count()
    # Stored, so that Spark knows the size and broadcasts the prefixes only if they are few.
    prefixes = stored(rarest_shingles(members, counts), "benchmark-prefixes")
    items = prefixes.select("item_id", "item", "span").distinct()
    found = (alignments(places, prefixes.select("shingle", "item_id", "place").distinct()).join(items, "item_id")
             .groupBy("id", "hash").agg(F.collect_list(F.struct("item_id", "item", "span", "shifts")).alias("found")))
    rows = keyed(docs).join(found, ["id", "hash"], "left")
    candidates = F.coalesce("found", F.array().cast(rows.schema["found"].dataType))
    # The words are an array's element, so that they are split once per document, whatever is asked of the result.
    checked = F.transform(F.array(words(F.col("doc.text"))), lambda doc: F.struct(
        F.size(doc).alias("n_words"), F.filter(F.transform(candidates, lambda item: _hit(doc, item)),
                                               lambda hit: F.size(hit["places"]) > 0).alias("hit")))[0]
    return rows.select("id", "hash", "doc", checked.alias("checked")).select(
        "id", "hash", "doc", "checked.n_words", F.array_distinct(F.flatten("checked.hit.places")).alias("hits"),
        F.array_sort(F.array_distinct("checked.hit.item_id")).alias("items"))


def _hit(doc: Column, candidate: Column) -> Column:
    """The item and the places of all its windows that the document's words have at the candidate's alignments."""
    return F.struct(candidate["item_id"].alias("item_id"), F.flatten(F.transform(
        candidate["shifts"], lambda shift: _places(doc, candidate["item"], candidate["span"], shift))).alias("places"))


def _places(doc: Column, item: Column, span: Column, shift: Column) -> Column:
    low = F.greatest(F.lit(0), -shift)
    high = F.least(F.size(item), F.size(doc) - shift) - span
    firsts = F.when(high >= low, F.filter(
        F.sequence(low, F.greatest(low, high)),
        lambda first: F.slice(doc, first + shift + 1, span) == F.slice(item, first + 1, span))).otherwise(
        F.array().cast("array<int>"))
    return F.flatten(F.transform(firsts, lambda first: F.sequence(first + shift, first + shift + span - 1)))


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and a digest of the items found."""
    return find_passages(docs, benchmark, window).select(
        real_id("id").alias("doc_id"), F.col("n_words").cast("bigint"), F.size("hits").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without those that hold a benchmark passage."""
    return find_passages(docs, benchmark, window).where(F.size("hits") == 0).select("doc.*")
