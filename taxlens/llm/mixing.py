"""Mixing the sources of a corpus to target weights.

The words of each source are packed into blocks of equal length, and blocks
are drawn until the source has its target. Documents are spread over packs of
bounded size first, and each pack supplies its share, so no source is ever
numbered in one task. A slot of the mix belongs to a source's pack. It lands
in an output shard drawn at random, so the numbers of a source's blocks in the
shards are a multinomial draw, and its index goes through a pseudorandom
permutation of the pack's block numbers, which is how blocks are joined in. A
source that is due more than its size repeats whole passes over its blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxlens.llm.texts import broadcast_if_small, read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 128
PACK_WORDS = 1 << 18
SHARD_WORDS = 1 << 22
ROUNDS = 24


def source_targets(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Words each source has and is due: source_no, source, source_size, target, shards.

    Sources in code point order, NULL last, weigh `weights`, repeating, and
    share as many words as the corpus has. No target exceeds MOST_REPEATS
    times its source's size; what is over goes to the others by weight.
    """
    size = F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(WORD))
    sizes = docs.groupBy("source").agg(F.sum(size.cast("long")).alias("source_size"))
    # One row a source: the windows below order sources, never documents.
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    named = sizes.withColumn("source_no", number).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights) + 1))
    # Sources reach their limit in this order as the level (words per unit of weight) rises.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limit = MOST_REPEATS * F.col("source_size")
    before = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (named.withColumn("total", F.sum("source_size").over(every))
            .withColumn("level", (F.col("total") - before) / rest)
            .withColumn("level", F.max("level").over(every))
            .select("source_no", "source", "source_size", F.least(F.col("weight") * F.col("level"), limit.cast("double")).alias("target"),
                    F.ceil(F.col("total") / SHARD_WORDS).alias("shards")))


def _permuted(index: str, size: str, key: str) -> Column:
    """Swap-or-not shuffle (Hoang, Morris and Rogaway): a keyed permutation of 0 .. size - 1, whatever the size."""
    partner = f"pmod(pmod(xxhash64({key}, r), {size}) - x, {size})"
    return F.expr(f"""aggregate(sequence(1, {ROUNDS}), CAST({index} AS long), (x, r) ->
        IF(getbit(xxhash64({key}, r, greatest(x, {partner})), 0) = 1, {partner}, x))""")


def placed_documents(docs: DataFrame, sources: DataFrame, with_text: bool) -> DataFrame:
    """Each document with its place in its source's packs: pack, place, start (in words) and size."""
    text = F.coalesce(F.col("text"), F.lit(""))
    packs = F.greatest(F.ceil(F.col("source_size") / PACK_WORDS), F.lit(1))
    order = Window.partitionBy("source_no", "pack").orderBy(F.xxhash64("doc_id"), "doc_id", "size")
    return (docs.select("doc_id", F.col("source").alias("__source"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
                        *([text.alias("text")] if with_text else []))
            .join(broadcast_if_small(sources), F.expr("__source <=> source")).drop("__source")
            .withColumn("pack", F.pmod(F.xxhash64("doc_id", "size"), packs))
            .withColumn("place", F.row_number().over(order))
            .withColumn("start", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")))


def block_slots(placed: DataFrame) -> DataFrame:
    """The slots of the mix: source_no, pack, block, shard and position in the shard.

    Every pack gives floor(target / size) whole passes over its blocks and a
    part of one more pass, taken in permuted order.
    """
    packs = (placed.groupBy("source_no", "pack").agg(
        F.sum("size").alias("words"), F.first("shards").alias("shards"), F.first(F.col("target") / F.greatest("source_size", F.lit(1))).alias("passes"))
        .where("words > 0").withColumn("blocks", F.ceil(F.col("words") / BLOCK_WORDS))
        .withColumn("slots", F.round(F.col("passes") * F.col("blocks")).cast("long")).where("slots > 0"))
    # A few rows here become all slots of the mix: keep them spread out, and their result out of broadcasts. By the
    # grouping's own keys they would count as spread already, and their few partitions be joined into one.
    tasks = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (packs.repartition(tasks, "source_no", "pack", "words").select("source_no", "pack", "blocks", "shards", F.explode(F.expr("sequence(0L, slots - 1)")).alias("slot"))
            .withColumn("draw", F.xxhash64("source_no", "pack", "slot"))
            .select("source_no", "pack", _permuted("slot % blocks", "blocks", "source_no, pack, slot DIV blocks").alias("block"),
                    F.pmod(F.col("draw"), F.greatest("shards", F.lit(1))).alias("shard"), F.col("draw").alias("position")).hint("merge"))


def _pieces(placed: DataFrame, with_text: bool) -> DataFrame:
    """Each document cut at the block edges: block, first_word and words, and the piece's text with the white space before its words."""
    low, high = f"greatest(b * {BLOCK_WORDS} - start, 0L)", f"least((b + 1) * {BLOCK_WORDS} - start, size)"
    text = f", array_join(slice(tokens, int({low}) + 1, int({high} - {low})), '') AS text" if with_text else ""
    if with_text:
        placed = placed.withColumn("tokens", F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))).drop("text")
    blocks = f"IF(size = 0, array(), sequence(start DIV {BLOCK_WORDS}, (start + size - 1) DIV {BLOCK_WORDS}))"
    cut = placed.withColumn("piece", F.explode_outer(F.expr(f"transform({blocks}, b -> struct(b AS block, {low} AS first_word, {high} - {low} AS words{text}))")))
    return cut.select("source_no", "pack", "place", "doc_id", "size", "source_size", "target", "piece.*")


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mixed corpus in pieces: shard, position, part, doc_id, first_word, words, text.

    Pieces with one shard and position form a block of BLOCK_WORDS words (the
    last of a pack may be shorter), in the order of `part`; blocks are read by
    position. Documents without words, NULL texts included, have no piece. A
    NULL source is a source. Reruns give the same mix.
    """
    placed = placed_documents(docs, source_targets(docs).checkpoint(), with_text=True)
    counted = placed_documents(docs, source_targets(docs).checkpoint(), with_text=False)
    return (_pieces(placed, with_text=True).join(block_slots(counted), ["source_no", "pack", "block"])
            .select("shard", "position", F.col("place").alias("part"), "doc_id", "first_word", "words", "text"))


def mixed_words_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document, repeats counted, beside its size and its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    placed = placed_documents(docs, source_targets(docs).checkpoint(), with_text=False).checkpoint()
    uses = block_slots(placed).groupBy("source_no", "pack", "block").agg(F.count("*").alias("uses")).hint("merge")
    return (_pieces(placed, with_text=False).join(uses, ["source_no", "pack", "block"], "left")
            .groupBy("source_no", "pack", "place", "doc_id", "size", "source_size", "target")
            .agg(F.coalesce(F.sum(F.col("words") * F.col("uses")), F.lit(0)).cast("long").alias("taken"))
            .select("doc_id", "size", "source_size", "target", "taken"))
