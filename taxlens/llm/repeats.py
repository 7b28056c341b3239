"""Removal of passages that occur in several places of a corpus.

From every sentence on, the shortest run of at least two sentences and
MIN_WORDS words is hashed. The first place of each run, by doc_id and
position, stays. Sentences covered by any other place of a run are removed,
so of a long repeated passage nothing remains but its first occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxlens.llm.shingles import mixed, powers, word_hashes
from taxlens.llm.texts import Chunk, broadcast_if_small, chunks, read_table

MIN_WORDS = 20
LONG_SENTENCE, CUT_EVERY = 40, 4
# Tables of at most this many runs or spans, of some 50 bytes each, are broadcast.
SHORT_ROWS = 200_000

_ENDS = np.zeros(256, bool)
_ENDS[[*b".!?\n"]] = True
_BASE = 0x2545F4914F6CDD1D
_BACK = pow(_BASE, -1, 1 << 64)


def _runs(part: Chunk) -> tuple[np.ndarray, ...]:
    """Every run: hash, place of its text in `part`, and first and last byte (exclusive) in that text."""
    starts, _, word, owner = word_hashes(part)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 4
    stops = np.concatenate([[0], np.cumsum(_ENDS[np.frombuffer(part.data, np.uint8)])])
    # A sentence starts at the first word of a text and at a word with an end mark and white space before it.
    space = np.frombuffer(part.data, np.uint8)[starts - 1] <= 32
    new = np.diff(owner, prepend=-1) != 0
    new[1:] |= (stops[starts[1:]] > stops[starts[:-1]]) & space[1:]
    # Text without end marks is cut at words picked by their hash, and where a word stops repeating, so that copies are cut alike.
    length = np.diff(np.append(np.flatnonzero(new), len(starts)))
    same = np.diff(word, prepend=word[:1] + np.uint64(1)) == 0
    stops_repeating = ~same & np.concatenate([[False], same[:-1]])
    new |= (np.repeat(length, length) > LONG_SENTENCE) & ((word % np.uint64(CUT_EVERY) == 0) | stops_repeating)
    first = np.flatnonzero(new)
    after = np.append(first[1:], len(starts))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(word * powers(_BASE, len(word)), dtype=np.uint64)])
    # The last sentence of the run: the second, or the one that completes MIN_WORDS.
    last = np.maximum(np.arange(len(first)) + 1, np.searchsorted(after, first + MIN_WORDS))
    whole = np.flatnonzero(last < len(first))
    whole = whole[owner[first[whole]] == owner[first[last[whole]]]]
    begin, end = first[whole], after[last[whole]]
    value = mixed((total[end] - total[begin]) * powers(_BACK, len(word))[begin] + (end - begin).astype(np.uint64))
    text = owner[begin]
    limit = np.where(end < len(starts), starts[np.minimum(end, len(starts) - 1)], part.ends[text])
    return value.view(np.int64), text, starts[begin] - part.starts[text], np.minimum(limit, part.ends[text]) - part.starts[text]


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch.column("text"), lower=False):
            run, text, start, end = _runs(part)
            yield pa.RecordBatch.from_arrays([pa.array(run), batch.column("doc_id").take(pa.array(part.first + text)), pa.array(start), pa.array(end)],
                                             names=["run", "doc_id", "start", "end"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the spans of each document that touch or overlap."""
    for batch in batches:
        lists = batch.column("removed")
        sizes, flat = pc.list_value_length(lists).to_numpy(zero_copy_only=False), lists.flatten()
        start, end = (flat.field(name).to_numpy(zero_copy_only=False) for name in ("start", "end"))
        # Each document gets a number range of its own, so that one running maximum serves all.
        base = np.repeat(np.arange(len(sizes)), sizes) * (end.max(initial=0) + 1)
        order = np.argsort(start + base)
        start, reach = (start + base)[order], np.maximum.accumulate((end + base)[order])
        first = np.flatnonzero(start > np.concatenate([[-1], reach[:-1]]))
        last = np.append(first[1:], len(start)) - 1
        spans = pa.StructArray.from_arrays([pa.array((start - base)[first]), pa.array((reach - base)[last])], names=["start", "end"])
        offsets = np.searchsorted(first, np.concatenate([[0], np.cumsum(sizes)])).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), spans)], names=["doc_id", "removed"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.get_field_index("text")
        texts, removed = batch.column("text").to_pylist(), batch.column("removed").to_pylist()
        for i, spans in enumerate(removed):
            if spans and texts[i] is not None:
                data, pieces, done = texts[i].encode(), [], 0
                for span in spans:
                    pieces.append(data[done:span["start"]])
                    done = span["end"]
                texts[i] = b"".join([*pieces, data[done:]]).decode()
        columns = [*batch.columns]
        columns[at], columns[-1] = pa.array(texts, pa.string()), pa.array([spans or [] for spans in removed], batch.schema.field("removed").type)
        yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)


def without_repeats(docs: DataFrame) -> DataFrame:
    """All columns of `docs` with the repeated passages cut from `text`, and `removed`: their (start, end) in bytes of UTF-8.

    NULL and empty texts stay as they are. Rows with the same doc_id count as
    one document, and rows without one are left alone. An existing column
    named `removed` is replaced.
    """
    docs = docs.drop("removed")
    runs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text").mapInArrow(
        _find_runs, T.StructType([T.StructField("run", T.LongType()), docs.schema["doc_id"], T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    place = F.struct("doc_id", "start")
    repeated = runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").select("run", "first").checkpoint()
    spans = (runs.join(broadcast_if_small(repeated, SHORT_ROWS), "run").where(place != F.col("first"))
             .groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("removed")))
    spans = spans.mapInArrow(_merge, spans.schema).checkpoint()
    # Its rows differ in length, so the spans are counted and not the documents.
    n = spans.agg(F.sum(F.size("removed"))).first()[0] or 0
    marked = docs.join(F.broadcast(spans) if n <= SHORT_ROWS else spans, "doc_id", "left")
    marked = marked.select(*docs.columns, "removed")
    return marked.mapInArrow(_cut, marked.schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages that an earlier place already holds."""
    return without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
