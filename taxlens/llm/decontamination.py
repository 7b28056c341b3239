"""Benchmark items that leaked into documents.

Every window of a document that is as long as an item and shares a five-word
shingle with it gets a SimHash fingerprint. Fingerprints are cut into one
block more than the search radius, so two fingerprints within the radius
agree in at least one block, and an equality join on the blocks finds all of
them. The weighted Jaccard similarity of the shingles then decides. A window
without a common shingle cannot pass that test and is never built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.llm.texts import broadcast_if_small, read_table

WORDS = 5
SIMILARITY = 0.8
RADIUS = 11

# Bits of each block: 64 bits dealt over RADIUS + 1 blocks.
_EDGES = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]


def words(text: str = "text") -> Column:
    """Lower-case runs of letters and digits. NULL has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingle_hashes(array: str) -> Column:
    """Hash of the WORDS words from each position on, while there are as many."""
    following = ", ".join(f"get({array}, i + {k})" for k in range(1, WORDS))
    return F.expr(f"IF(size({array}) < {WORDS}, array(), transform(slice({array}, 1, greatest(size({array}) - {WORDS - 1}, 0)), (w, i) -> xxhash64(w, {following})))")


def simhash(array: str) -> Column:
    """64-bit fingerprint: each bit is the majority over the words' hashes."""
    return F.expr(f"""
        aggregate(sequence(0, 63), 0L, (bits, b) -> bits | IF(
            aggregate(transform({array}, w -> xxhash64(w)), 0, (n, h) -> n + 2 * getbit(h, b) - 1) > 0,
            shiftleft(1L, b), 0L))""")


def _blocks(fingerprint: str) -> Column:
    return F.array(*[F.expr(f"struct({i} AS block, shiftrightunsigned({fingerprint}, {low}) & {(1 << high - low) - 1}L AS bits)")
                     for i, (low, high) in enumerate(zip(_EDGES, _EDGES[1:]))])


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Pairs (doc_id, item_id, start_word, similarity): the window most like each leaked item.

    `docs` has doc_id and text, `items` item_id and text. Equal windows tie
    to the first. NULL or empty texts, and items of fewer than five words,
    match nothing. Rows that share a doc_id are searched as one document.
    """
    items = (items.where(F.col("item_id").isNotNull()).select("item_id", words().alias("words"))
             .withColumn("hashes", shingle_hashes("words")).where(F.size("hashes") > 0).checkpoint())
    known = items.select(F.size("words").alias("length"), F.posexplode("hashes").alias("at", "hash")).distinct()
    hits = (docs.select("doc_id", words().alias("words"))
            .select("doc_id", F.posexplode(shingle_hashes("words")).alias("pos", "hash"))
            .join(broadcast_if_small(known), "hash")
            .select("doc_id", F.struct(F.greatest(F.col("pos") - F.col("at"), F.lit(0)).alias("start"), "length").alias("window"))
            .groupBy("doc_id").agg(F.collect_set("window").alias("windows"))).checkpoint()
    windows = (docs.select("doc_id", "text").join(broadcast_if_small(hits), "doc_id")
               .select("doc_id", "windows", words().alias("words"))
               .select("doc_id", F.explode(F.expr("transform(windows, w -> struct(w.start AS start, slice(words, w.start + 1, w.length) AS words))")).alias("window"))
               .select("doc_id", "window.*")
               .withColumn("hashes", shingle_hashes("words")).where(F.size("hashes") > 0)
               .withColumn("fingerprint", simhash("words"))).checkpoint()
    marked = items.withColumn("item_fingerprint", simhash("words")).select("item_id", "item_fingerprint", F.col("hashes").alias("item_hashes"))
    candidates = (windows.withColumn("key", F.explode(_blocks("fingerprint")))
                  .join(marked.withColumn("key", F.explode(_blocks("item_fingerprint"))), "key")
                  .where(F.expr(f"bit_count(fingerprint ^ item_fingerprint) <= {RADIUS}")))
    return (candidates.withColumn("similarity", weighted_jaccard("hashes", "item_hashes"))
            .where(F.col("similarity") >= threshold)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.before")).alias("start_word"), "best.similarity"))


def weighted_jaccard(a: str, b: str) -> Column:
    """Jaccard similarity of two arrays of shingles, each weighing its number of occurrences."""
    both = f"""aggregate(array_intersect({a}, {b}), 0, (n, x) ->
        n + least(size(filter({a}, y -> y = x)), size(filter({b}, y -> y = x))))"""
    return F.expr(f"{both} / (size({a}) + size({b}) - {both})")


def without_leaks(docs: DataFrame, items: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """The rows of `docs` that hold no benchmark item."""
    leaked = find_leaks(docs, items, threshold).select("doc_id").distinct().checkpoint()
    return docs.join(broadcast_if_small(leaked), "doc_id", "left_anti").select(docs.columns)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
