"""Importance resampling, compared with a plain computation over small made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pyarrow as pa
import pytest

from taxlens.llm import resampling
from taxlens.llm.resampling import documents_like_benchmark, draw_documents, importance_weights, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None, longest: int) -> tuple[int, list[int]]:
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    found = words + ([f"{a} {b}" for a, b in zip(words, words[1:])] if longest > 1 else [])
    return len(words), [crc32(f.encode()) % 10_000 for f in found]


def plain_draw(docs, target, longest=1, percent=10, least=20):
    ours, theirs = (Counter(b for t in texts for b in features(t, longest)[1]) for texts in ([t for _, t in docs], target))
    gain = {b: math.floor(1000 * math.log((theirs[b] + 1) * (ours.total() + 10_000) / ((n + 1) * (theirs.total() + 10_000)))) for b, n in ours.items()}
    rows = []
    for i, text in docs:
        n_words, found = features(text, longest)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    enough = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    for rank, row in enumerate(enough[:percent * len(enough) // 100], 1):
        row[5] = rank
    return sorted(map(tuple, rows), key=str)


def texts(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    words = ["".join(r.choices("abcdeé", k=r.randint(1, 4))) for _ in range(60)]
    return [" ".join(r.choices(words, weights=range(60), k=r.randint(5, 60))) for _ in range(n)]


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_matches_a_plain_computation(spark, longest):
    docs = [*enumerate(texts(1, 300)), (900, None), (901, ""), (902, " ,; "), (903, "Ünder-Score_1 ЖУК 12"), (None, texts(2, 1)[0] * 3), (905, "same " * 500)]
    target = texts(7, 40) + [None, ""]
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, rank int, weight string").repartition(5)
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    got = draw_documents(importance_weights(df, benchmark, longest))
    assert sorted(map(tuple, got.collect()), key=str) == plain_draw(docs, target, longest)
    drawn = resample(df, benchmark, longest)
    assert drawn.columns == df.columns and drawn.count() == got.where("rank IS NOT NULL").count() > 0


def test_empty_tables(spark):
    df = spark.createDataFrame([(1, "a b " * 30)], "doc_id long, text string")
    assert resample(df.limit(0), df).count() == 0
    assert [tuple(r) for r in draw_documents(importance_weights(df, df.limit(0)), percent=100).select("doc_id", "n_features", "rank").collect()] == [(1, 60, 1)]


def test_long_texts_come_in_pieces(monkeypatch):
    monkeypatch.setattr(resampling, "PIECE", 40)
    text = " ".join(texts(3, 9)) + "z" * 200 + "  end"
    words, pairs = [], []
    for i, found, begins in resampling._words(pa.array(["first", text])):
        if i == 1:
            words += found if begins else found[1:]
            pairs += zip(found, found[1:])
    assert words == text.encode().split() and pairs == list(zip(words, words[1:]))


def test_every_document_has_a_row(spark, sf0001):
    out = documents_like_benchmark(spark, sf0001)
    assert out.columns == ["doc_id", "n_features", "weight", "score", "rank"] and {t for _, t in out.dtypes} == {"bigint"}
    assert out.count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()
