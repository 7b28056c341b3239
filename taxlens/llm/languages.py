"""The language of a text, by how few phrases of each language's text rebuild it.

For each language a suffix automaton accepts every substring of a sample of
labelled text. A text is parsed from left to right into phrases, each the
longest that the automaton still accepts. Naming a phrase takes as many bits as
naming a place in the sample, so phrases times that length is what the text
costs in the language, also if the samples differ in size. The language with
the lowest cost wins (Ziv and Merhav's cross-parsing estimate of entropy).

Texts are parsed in lower case, with each run of characters other than letters
as one space. Long texts are cut into pieces that are parsed side by side, so a
phrase never crosses a cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxlens.llm.texts import broadcast_if_small, chunks, read_table

# The automata are fitted on at most so many characters of labelled text a language, and so many in all.
SAMPLE, ALL_SAMPLES = 50_000, 200_000
# Symbols in a piece, and pieces parsed side by side.
PIECE, LANES = 256, 8_192
UNKNOWN = "und"
LETTER = r"\p{L}"

# Every byte beyond ASCII counts as part of a letter.
_LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


@dataclass
class LanguageModel:
    """Languages in order, and for the tasks: symbols of bytes, moves of all automata, each one's first moves, bits a phrase."""

    languages: list[str]
    held: Broadcast


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Moves of each state of the smallest automaton that accepts all substrings of `text`; state 0 is where it starts.

    Built online (Blumer et al.): `link` leads to the state of the longest
    suffix that also occurs elsewhere, `length` is that of the longest
    substring that leads to a state.
    """
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        new, state = len(moves), last
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = moves[state][symbol]
            if length[target] != length[state] + 1:
                # Shorter substrings part from the longer ones that led to the same state so far.
                short = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = short
                    state = link[state]
                link[target] = short
                target = short
            link[new] = target
        last = new
    return moves


def _squeezed(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Letters with single spaces between them, and for each byte of `data` its place there."""
    found = np.frombuffer(data.translate(_LETTERS), np.uint8)
    kept = (found != 32) | (np.roll(found, 1) != 32)
    return found[kept], np.concatenate([[0], np.cumsum(kept)])


def _tables(samples: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The automata as arrays. Symbol 0 is any byte that no sample has, and state 0 the one where nothing is matched."""
    seen = sorted(set().union(*samples))
    symbols = np.zeros(256, np.int64)
    symbols[seen] = np.arange(1, len(seen) + 1)
    width, at, moves, firsts = len(seen) + 1, 1, [np.zeros((1, len(seen) + 1), np.int32)], []
    for sample in samples:
        automaton = suffix_automaton(sample)
        table = np.zeros((len(automaton), width), np.int32)
        for state, row in enumerate(automaton):
            table[state, symbols[list(row)]] = np.fromiter(row.values(), np.int32, len(row)) + at
        moves.append(table)
        firsts.append(table[0])
        at += len(automaton)
    bits = np.log2([len(s) + 1 for s in samples])
    return symbols, np.concatenate(moves), np.array(firsts, np.int32).reshape(len(samples), width), bits


def _phrases(data: np.ndarray, moves: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Phrases that each column of `data` (symbols, from top to bottom) parses into, for each language."""
    width = moves.shape[1]
    state, out = np.zeros((len(firsts), data.shape[1]), np.int64), np.zeros((len(firsts), data.shape[1]), np.int64)
    moves = moves.ravel()
    for symbols in data:
        following = moves[state * width + symbols]
        ended = following == 0
        out += ended
        state = np.where(ended, firsts[:, symbols], following)
    return out


def _costs(column: pa.Array, symbols: np.ndarray, moves: np.ndarray, firsts: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Bits that each text costs in each language."""
    out = np.zeros((len(column), len(bits)))
    for part in chunks(column):
        data, place = _squeezed(part.data)
        starts, ends = place[part.starts], place[part.ends]
        pieces = -(-(ends - starts) // PIECE)
        owner = np.repeat(np.arange(len(part)), pieces)
        if not len(owner):
            continue
        first = starts[owner] + PIECE * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        for low in range(0, len(owner), LANES):
            own = owner[low:low + LANES]
            at = first[low:low + LANES] + np.arange(PIECE)[:, None]
            beyond = at >= ends[own]
            # What lies beyond a text is a symbol that no language knows: one phrase each, taken off again.
            found = _phrases(np.where(beyond, 0, symbols[data[np.minimum(at, len(data) - 1)]]), moves, firsts) - beyond.sum(0)
            for language, n in enumerate(found):
                out[part.first:part.first + len(part), language] += np.bincount(own, n, len(part)) * bits[language]
    return out


def language_samples(docs: DataFrame, sample: int = SAMPLE, all_samples: int = ALL_SAMPLES) -> DataFrame:
    """(lang, text): distinct labelled texts of `docs`, drawn by a hash of the text until a language has `sample` characters.

    Texts longer than a tenth of that only come in where the others do not
    suffice, and the last one is cut. With many languages each gets its part
    of `all_samples`.
    """
    size = F.char_length("text")
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(LETTER)).select("lang", "text", F.xxhash64("text").alias("draw"))
    sizes = known.groupBy("lang").agg(F.sum(size).alias("size")).checkpoint()
    sample = min(sample, all_samples // max(sizes.count(), 1))
    # Draws are spread over all 64-bit numbers: this keeps about three times what is needed, and all of a rare language.
    few = F.col("draw") / 2.0 ** 64 + 0.5 < 3 * sample / F.col("size")
    drawn = known.join(broadcast_if_small(sizes), "lang").where(few).select("lang", "text", "draw").distinct()
    order = Window.partitionBy("lang").orderBy(size > sample // 10, "draw", "text").rowsBetween(Window.unboundedPreceding, -1)
    return (drawn.withColumn("before", F.coalesce(F.sum(size).over(order), F.lit(0))).where(F.col("before") < sample)
            .select("lang", F.left("text", sample - F.col("before")).alias("text")))


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Automata of the languages named in `docs` (lang, text). Rows without a language or without letters teach nothing."""
    texts: dict[str, list[str]] = {}
    for row in language_samples(docs).orderBy("lang", "text").collect():
        texts.setdefault(row.lang, []).append(row.text.lower())
    samples = [_squeezed(f" {' '.join(own)} ".encode())[0].tobytes() for own in texts.values()]
    return LanguageModel(list(texts), docs.sparkSession.sparkContext.broadcast(_tables(samples)))


def detect_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All columns of `docs`, lang_pred and score, the probability of that language by the costs of all.

    NULL texts, texts without letters, and all texts if no language was
    learned, are UNKNOWN with score 0. Languages that cost the same tie to the
    first in order. Existing columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    names, held = model.languages, model.held
    if not names:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = pa.array(names)
        for batch in batches:
            cost = _costs(batch.column(text_col), *held.value)
            best = cost.argmin(1)
            score = 1 / np.exp2(np.maximum(cost.min(1, keepdims=True) - cost, -1000)).sum(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, languages.take(pa.array(best)), pa.array(score)], names=schema.names)

    has_letters = F.coalesce(F.col(text_col).rlike(LETTER), F.lit(False))
    return docs.mapInArrow(run, schema).withColumns({
        "lang_pred": F.when(has_letters, F.col("lang_pred")).otherwise(UNKNOWN), "score": F.when(has_letters, F.col("score")).otherwise(0.0)})


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's language is kept for evaluation and never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = detect_language(docs.select("doc_id", "text"), fit_languages(docs.where(~is_held_out()).select("lang", "text")))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
