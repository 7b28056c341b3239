"""Drawing documents that look like a target collection, by importance resampling.

Features are words, and pairs of neighbouring words if asked for. CRC-32 deals
them over a fixed number of buckets. A bucket gains by how much more often the
target's features fall into it than the corpus's do, a document weighs the
mean gain of its features, and random noise added to the weights turns the
highest scores into a draw without replacement.

A few words and pairs make up most of any text. The CRC states of frequent
words and the buckets of frequent pairs are worked out once and broadcast; a
word outside this vocabulary gets its CRC directly, and a pair goes on from
the state of its first word. Either way a feature has exactly one bucket, so
the vocabulary changes how fast buckets are counted and never what they hold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxlens.llm.texts import chunks, read_table

BUCKETS = 10_000
SEED = 2024
LEAST_WORDS = 20
PERCENT = 10
# Words and pairs that make up this share of all features are frequent, so there are at most 1 / FREQUENT of them.
FREQUENT = 1e-4
LONGEST_FREQUENT = 64
# Bytes of one text whose words are listed at a time.
PIECE = 1 << 20

# A-Z become lower case, digits and all bytes beyond ASCII stay, and the rest separates words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


class WordStates(dict):
    """CRC-32 of frequent words. Others are computed whenever asked for and not kept."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class PairBuckets(dict):
    """Buckets of frequent pairs of words. Others are computed from the state of their first word and not kept."""

    def __init__(self, states: WordStates, pairs: list[tuple[bytes, bytes]]) -> None:
        super().__init__()
        self.states = states
        self.update({pair: self[pair] for pair in pairs})

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(b" " + pair[1], self.states[pair[0]]) % BUCKETS

    def __reduce__(self) -> tuple:
        return PairBuckets, (self.states, list(self))


def _words(column: pa.Array) -> Iterator[tuple[int, list[bytes], bool]]:
    """Each text's place and words, and whether they begin it. A long text comes in pieces, each starting with the last word of the one before."""
    for part in chunks(column, lower=False):
        data = part.data.translate(_WORD_BYTES)
        for i, (low, end) in enumerate(zip(part.starts, part.ends), part.first):
            last: list[bytes] = []
            while True:
                high = data.find(b" ", low + PIECE, end) if low + PIECE < end else end
                high = end if high < 0 else high
                words = data[low:high].split()
                yield i, last + words, not last
                if high == end:
                    break
                low, last = high, words[-1:] or last


def _frequent(longest: int) -> Callable:
    """Features that are frequent in a batch, with their counts; an empty feature stands for all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for _, words, begins in _words(batch.column("text")):
                found.update(words if begins else words[1:])
                if longest > 1:
                    found.update(map(b" ".join, zip(words, words[1:])))
                if len(found) > PIECE:
                    yield _common(found)
                    found = Counter()
            yield _common(found)
    return run


def _common(found: Counter) -> pa.RecordBatch:
    # A feature that is frequent in the corpus is so in some batch at least.
    total = found.total()
    kept = {f: n for f, n in found.items() if n > 1 and n >= FREQUENT * total and len(f) <= LONGEST_FREQUENT} | {b"": total}
    return pa.RecordBatch.from_arrays([pa.array(list(kept), pa.binary()), pa.array(list(kept.values()), pa.int64())], names=["feature", "n"])


def frequent_features(docs: DataFrame, longest: int = 1) -> tuple[WordStates, PairBuckets]:
    """The vocabulary: states of frequent words and buckets of frequent pairs in the texts of `docs`."""
    counts = docs.select("text").mapInArrow(_frequent(longest), "feature binary, n long").groupBy("feature").agg(F.sum("n").alias("n")).checkpoint()
    every = counts.where(F.octet_length("feature") == 0).first()
    least = FREQUENT * every.n if every else 0
    features = [bytes(r.feature) for r in counts.where((F.col("n") >= least) & (F.octet_length("feature") > 0)).select("feature").collect()]
    states = WordStates({f: crc32(f) for f in features if b" " not in f})
    return states, PairBuckets(states, [tuple(f.split(b" ")) for f in features if b" " in f])


def _buckets(column: pa.Array, held: Broadcast, longest: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Each text's place, number of words and features' buckets; those of a long text in several pieces."""
    states, pairs = held.value
    for i, words, begins in _words(column):
        own = words if begins else words[1:]
        found = np.fromiter(map(states.__getitem__, own), np.int64, len(own)) % BUCKETS
        if longest > 1 and len(words) > 1:
            found = np.concatenate([found, np.fromiter(map(pairs.__getitem__, zip(words, words[1:])), np.int64, len(words) - 1)])
        yield i, len(own), found


def bucket_totals(docs: DataFrame, held: Broadcast, longest: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, found in _buckets(batch.column("text"), held, longest):
                np.add.at(total, found, 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    sums = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS, np.int64)
    out[sums.column("bucket").to_numpy()] = sums.column("n").to_numpy()
    return out


def importance_weights(docs: DataFrame, target: DataFrame, longest: int = 1) -> DataFrame:
    """doc_id, n_words, n_features and weight of each row of `docs` (doc_id, text), by its likeness to the texts of `target`.

    Features are runs of 1 to `longest` (1 or 2) words. The weight is the
    mean gain of the features in thousandths, rounded down; NULL texts and
    texts without words weigh 0.
    """
    if longest not in (1, 2):
        raise ValueError("features are runs of one word, or of one and two words")
    context = docs.sparkSession.sparkContext
    held = context.broadcast(frequent_features(docs, longest))
    ours, theirs = (bucket_totals(df, held, longest) for df in (docs, target))
    gains = np.floor(1000 * np.log((theirs + 1) * float(ours.sum() + BUCKETS) / ((ours + 1) * float(theirs.sum() + BUCKETS)))).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n, gained = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            for i, words, found in _buckets(batch.column("text"), held, longest):
                n_words[i] += words
                n[i] += len(found)
                gained[i] += gains[found].sum()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (n_words, n, gained // np.maximum(n, 1)))],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def draw_documents(weighted: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """`weighted` with score (weight and noise) and rank: 1, 2, 3 and so on for those drawn, NULL for the others.

    `percent` of the documents with at least `least_words` words are drawn,
    by highest score, ties to the smaller doc_id. The noise depends on the
    seed and the doc_id alone, so repeated rows share it and reruns agree; a
    NULL doc_id counts as an empty one and comes last among ties.
    """
    number = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296)))
    # Scores depend on the texts' order nowhere, but they are used twice: write them once.
    scored = weighted.withColumns({"score": F.col("weight") + noise, "enough": F.col("n_words") >= least_words}).checkpoint()
    # Scores are whole numbers in a range of some ten thousand, so this is a small table whatever the corpus.
    counts = scored.where("enough").groupBy(F.col("score").alias("of_score")).agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("of_score")).rowsBetween(Window.unboundedPreceding, -1)
    places = counts.select("of_score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("above"),
                           F.floor(F.sum("n").over(Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) * percent / 100).alias("drawn"))
    # The noise spreads even equal weights: no score is that of more than one document in 2,700.
    own = F.row_number().over(Window.partitionBy("score", "enough").orderBy(F.col("doc_id").asc_nulls_last()))
    return (scored.join(places.where("above < drawn"), F.expr("enough AND score = of_score"), "left").withColumn("rank", F.col("above") + own)
            .withColumn("rank", F.when(F.col("rank") <= F.col("drawn"), F.col("rank"))).drop("enough", "of_score", "above", "drawn"))


def resample(docs: DataFrame, target: DataFrame, longest: int = 1, percent: int = PERCENT) -> DataFrame:
    """The rows of `docs` that are drawn to look like `target`."""
    drawn = draw_documents(importance_weights(docs, target, longest), percent).where("rank IS NOT NULL").select(F.col("doc_id").alias("__drawn")).distinct()
    return docs.join(drawn, F.expr("doc_id <=> __drawn"), "left_semi")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document in a draw that imitates the benchmark's texts."""
    drawn = draw_documents(importance_weights(*(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
