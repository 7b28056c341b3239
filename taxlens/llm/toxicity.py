"""Toxicity scores from two class-conditional Kneser-Ney language models.

One model is estimated on toxic and one on ordinary texts, over sequences of
five UTF-8 bytes of the lower-cased text, so that inflected and compounded
insults are recognised in any language. Both models back off to the same
continuation counts: an expression that neither class has seen has the same
probability in both and does not move the score. Every expression seen is
kept, however rare, so the table of expressions grows with the corpus: it is
broadcast while it is small, and joined by key with the texts beyond. A text is judged by its worst passage: the highest difference of the
two log-likelihoods over a window, divided by the window's length. Averaging
over the whole text would let a long harmless text hide an insult.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxlens.llm.texts import chunks, read_table, with_column

ORDER = 5
WINDOW = 10
DISCOUNT = 0.75
# Bytes that any context may be followed by, all alike, where nothing better is known.
ALPHABET = 64
# A table of at most this many expressions, of 12 bytes each, is broadcast.
SHORT_ROWS = 8_000_000
CALIBRATION_SHARE = 5
THRESHOLD = 0.7


@dataclass
class ToxicityModel:
    """Log-likelihood differences (key, gain) by expression, and the line that turns a passage's difference into a probability.

    `held` has the keys in order and their gains, if they are few enough to be broadcast.
    """

    table: DataFrame
    held: Broadcast | None
    slope: float = 1.0
    offset: float = 0.0


def _expressions(data: bytes) -> np.ndarray:
    """The ORDER bytes from each position on, as a number whose lowest byte comes first."""
    n = len(data) - 7
    return np.ndarray((n,), "<u8", data, 0, (1,)) & np.uint64((1 << 8 * ORDER) - 1)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = np.asarray(batch.column("toxic").to_pylist(), dtype=bool)
        for part in chunks(batch.column("text")):
            found = _expressions(part.data)
            bounds = np.zeros(len(found) + 1, np.int32)
            np.add.at(bounds, part.starts - ORDER + 1, 1)
            np.add.at(bounds, part.ends, -1)
            inside = np.cumsum(bounds[:-1]) > 0
            owner = np.repeat(toxic[part.first:part.first + len(part)], np.diff(np.append(part.starts - ORDER + 1, len(found))))
            owner = np.concatenate([np.zeros(len(found) - len(owner), bool), owner])
            keys, place = np.unique(found[inside], return_inverse=True)
            total = np.bincount(place, minlength=len(keys))
            in_toxic = np.bincount(place[owner[inside]], minlength=len(keys))
            yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array((total - in_toxic).astype(np.int64)), pa.array(in_toxic.astype(np.int64))], names=["key", "ordinary", "toxic"])


def _kneser_ney(counts: DataFrame) -> DataFrame:
    """`counts` with gain: log P(last byte | bytes before, toxic) - log P(last byte | bytes before, ordinary) for each expression.

    All that an expression is compared with has the same bytes between its
    first and its last, so one shuffle by these serves every window.
    """
    first, last = F.col("key").bitwiseAND(0xFF), F.shiftrightunsigned("key", 8 * (ORDER - 1))
    middle = F.shiftrightunsigned("key", 8).bitwiseAND((1 << 8 * (ORDER - 2)) - 1)
    same, context = Window.partitionBy("middle"), Window.partitionBy("middle", "first")
    counts = (counts.withColumns({"first": first, "middle": middle, "last": last}).repartition("middle")
              .withColumn("continuations", F.count("*").over(Window.partitionBy("middle", "last"))))
    # Each last byte stands in as many rows as it has continuations, so the inverses add up to the number of last bytes.
    seen, kinds = F.count("*").over(same), F.round(F.sum(1 / F.col("continuations")).over(same))
    counts = counts.withColumn("shared", F.greatest(F.col("continuations") - DISCOUNT, F.lit(0)) / seen + DISCOUNT * kinds / seen / ALPHABET)

    def log_likelihood(count: str) -> Column:
        total, kinds = F.sum(count).over(context), F.sum((F.col(count) > 0).cast("int")).over(context)
        rest = F.when(total > 0, DISCOUNT * kinds / total).otherwise(1.0)
        return F.log(F.greatest(F.col(count) - DISCOUNT, F.lit(0)) / F.greatest(total, F.lit(1)) + rest * F.col("shared"))

    return counts.select("key", "ordinary", "toxic", (log_likelihood("toxic") - log_likelihood("ordinary")).cast("float").alias("gain"))


def _worst_passages(column: pa.Array, keys: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """Highest mean difference over WINDOW bytes in each text; 0 for an empty text or without known expressions."""
    out = np.zeros(len(column))
    if not len(keys):
        return out
    for part in chunks(column):
        found = _expressions(part.data)
        place = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
        gain = np.where(keys[place] == found, gains[place], 0).astype(np.float64)
        run = np.concatenate([[0.0], np.cumsum(gain)])
        windows = (run[WINDOW:] - run[:-WINDOW]) / WINDOW
        # Windows lie within a text and the gap before it, never in two texts.
        edges = np.empty(2 * len(part), np.int64)
        edges[0::2] = part.starts - ORDER + 1
        edges[1::2] = np.maximum(part.ends - ORDER + 1, edges[0::2] + 1)
        best = np.maximum.reduceat(windows, np.minimum(edges, len(windows) - 1))[0::2]
        out[part.first:part.first + len(part)] = np.where(part.ends > part.starts, best, 0)
    return out


def _in_order(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Keys and gains, sorted by key."""
    keys = table.column("key").to_numpy().astype(np.uint64)
    order = np.argsort(keys)
    return keys[order], table.column("gain").to_numpy()[order]


def _with_passage(docs: DataFrame, model: ToxicityModel, text_col: str, out: str) -> DataFrame:
    """`docs` with the difference of each text's worst passage in a last column."""
    docs, held = docs.drop(out), model.held
    schema = T.StructType([*docs.schema.fields, T.StructField(out, T.DoubleType())])
    if held is None:
        return _with_joined_passage(docs, model.table, text_col, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield with_column(batch, out, pa.array(_worst_passages(batch.column(text_col), *held.value)))

    return docs.mapInArrow(run, schema)


def _with_joined_passage(docs: DataFrame, table: DataFrame, text_col: str, schema: T.StructType) -> DataFrame:
    """The same for a table of any size: texts are dealt into chunks, and each chunk meets only the expressions that it holds."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in chunks(batch.column(text_col)):
                yield with_column(batch.slice(part.first, len(part)), "__chunk", pa.array(np.full(len(part), chunk)))
                chunk += 1

    def expressions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner = batch.column("__chunk").to_numpy()
            edges = np.flatnonzero(np.diff(owner, prepend=-1, append=-1))
            for low, high in zip(edges, edges[1:]):
                for part in chunks(batch.column(text_col).slice(low, high - low)):
                    keys = np.unique(_expressions(part.data)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), owner[low])), pa.array(keys)], names=["__chunk", "key"])

    def judge(texts: pa.Table, known: pa.Table) -> pa.Table:
        worst = _worst_passages(texts.column(text_col).combine_chunks(), *_in_order(known))
        return texts.drop_columns("__chunk").append_column(schema.names[-1], pa.array(worst))

    # Chunks depend on the order of rows, so they are written before they are used twice.
    dealt = docs.mapInArrow(deal, T.StructType([*docs.schema.fields, T.StructField("__chunk", T.LongType())])).checkpoint()
    known = dealt.select("__chunk", text_col).mapInArrow(expressions, "__chunk long, key long").join(table, "key").select("__chunk", "key", "gain")
    return dealt.groupBy("__chunk").cogroup(known.groupBy("__chunk")).applyInArrow(judge, schema)


def _fit_line(x: np.ndarray, bad: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one input with counts of both classes at each value, lightly regularised."""
    centre, spread = np.average(x, weights=bad + good), max(float(np.ptp(x)), 1e-9)
    z, w = (x - centre) / spread, np.zeros(2)
    design = np.stack([z, np.ones_like(z)], 1)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -500, 500)))
        slope = design.T @ (bad - (bad + good) * p) - np.array([1e-3, 0]) * w
        bend = (design * ((bad + good) * p * (1 - p))[:, None]).T @ design + np.diag([1e-3, 1e-6])
        step = np.linalg.solve(bend, slope)
        w += step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0] / spread), float(w[1] - w[0] * centre / spread)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Estimate both models and the calibration from `labels` (doc_id, toxic).

    All labelled texts count: four fifths for the language models, the rest
    to turn differences into probabilities. Rows without a label, and
    labels without a document, are ignored; a document labelled both ways
    counts as toxic. Without examples of both classes every score is the
    share of toxic examples.
    """
    # Labels grow with the corpus: joined by shuffle at every size, never broadcast.
    marks = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))).hint("merge")
    texts = docs.select("doc_id", "text")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_SHARE))
    counts = (texts.where(part > 0).join(marks.where(part > 0), "doc_id").select("text", "toxic")
              .mapInArrow(_count_batches, "key long, ordinary long, toxic long")
              .groupBy("key").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")))
    table = _kneser_ney(counts).checkpoint()
    *sums, n = table.agg(F.coalesce(F.sum("ordinary"), F.lit(0)), F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    table = table.select("key", "gain") if min(sums) > 0 else table.select("key", "gain").limit(0)
    model = ToxicityModel(table, docs.sparkSession.sparkContext.broadcast(_in_order(table.toArrow())) if n <= SHORT_ROWS else None)
    seen = (_with_passage(texts.where(part == 0).join(marks.where(part == 0), "doc_id").select("text", "toxic"), model, "text", "x")
            .groupBy(F.round("x", 2).alias("x")).agg(F.sum(F.col("toxic").cast("int")).alias("bad"), F.sum((~F.col("toxic")).cast("int")).alias("good"))
            .orderBy("x").toArrow())
    x, bad, good = (seen.column(c).to_numpy().astype(float) for c in ("x", "bad", "good"))
    if bad.sum() and good.sum():
        model.slope, model.offset = _fit_line(x, bad, good)
    elif min(sums) > 0:
        model.slope, model.offset = 4.0, -4.0
    else:
        share = (sums[1] + 1) / (sums[0] + sums[1] + 2)
        model.slope, model.offset = 0.0, float(np.log(share / (1 - share)))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", out: str = "score") -> DataFrame:
    """All columns of `docs` and the probability (0 to 1) that the text is toxic.

    NULL and empty texts get the score of a text without any known
    expression. An existing column named `out` is replaced.
    """
    # The passage's difference gives way to the score in the same column.
    return _with_passage(docs, model, text_col, out).withColumn(out, 1 / (1 + F.exp(-(model.slope * F.col(out) + model.offset))))


def is_held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for evaluation and never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel:
    return fit_toxicity(docs.where(~is_held_out()), read_table(spark, data_dir, "labels"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document, learned from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (score_toxicity(docs, toxicity_model(spark, docs, data_dir))
            .select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
