"""Language identification: the automaton and the parse against brute force, and accuracy on held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from taxlens.llm import languages
from taxlens.llm.languages import detect_language, document_languages, fit_languages, suffix_automaton


def accepts(moves: list[dict[int, int]], word: bytes) -> bool:
    state = 0
    for symbol in word:
        if symbol not in moves[state]:
            return False
        state = moves[state][symbol]
    return True


def test_automaton_accepts_exactly_the_substrings():
    r = random.Random(1)
    for text in [b"", b"a", b"aaaa", b"abcbc", *(bytes(r.choices(b"ab ", k=30)) for _ in range(20))]:
        moves = suffix_automaton(text)
        words = {text[i:j] for i in range(len(text) + 1) for j in range(i, len(text) + 1)}
        assert len(moves) <= max(2 * len(text), 2) and all(accepts(moves, w) for w in words)
        assert not any(accepts(moves, w + bytes([c])) for w in words for c in b"abc " if w + bytes([c]) not in text)


def greedy_phrases(text: str, sample: str) -> int:
    n, at = 0, 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at:at + size + 1] in sample:
            size += 1
        n, at = n + 1, at + size
    return n


def test_phrases_match_a_greedy_parse():
    r = random.Random(2)
    samples = ["".join(r.choices("abc ", k=400)), "".join(r.choices("abd ", weights=[5, 1, 1, 1], k=300))]
    samples = [" ".join(s.split()) for s in samples]
    texts = [" ".join("".join(r.choices("abcde ", k=n)).split()) for n in (0, 1, 7, 200, 256)]
    costs = languages._costs(pa.array(texts), *languages._tables([s.encode() for s in samples]))
    want = [[greedy_phrases(t, s) * np.log2(len(s) + 1) for s in samples] for t in texts]
    assert np.allclose(costs, want)
    # Long texts are cut into pieces; NULL costs nothing.
    long = "ab" * 5000
    cut = [long[i:i + languages.PIECE] for i in range(0, len(long), languages.PIECE)]
    costs = languages._costs(pa.array([None, long]), *languages._tables([samples[0].encode()]))
    assert np.allclose(costs[:, 0], [0, sum(greedy_phrases(p, samples[0]) for p in cut) * np.log2(len(samples[0]) + 1)])


def test_odd_texts_and_empty_tables(spark):
    # Made-up languages: one of open syllables, one of closed ones; some labels are wrong.
    r = random.Random(3)
    speak = {"open": lambda: "".join(r.choice("ptk") + r.choice("aeo") for _ in range(3)), "shut": lambda: "".join(r.choice("uie") + r.choice("rst") for _ in range(2))}
    rows = [(i, " ".join(speak[lang]() for _ in range(40)), lang if i % 10 else "open", "x") for i, lang in enumerate(["open", "shut"] * 100)]
    docs = spark.createDataFrame(rows + [(500, "lone", None, "x"), (501, None, "shut", "x"), (502, "1 2 3", "none", "x")], "doc_id long, text string, lang string, score string")
    model = fit_languages(docs)
    assert model.languages == ["open", "shut"]
    tests = [(1, " ".join(speak["open"]() for _ in range(8))), (2, " ".join(speak["shut"]() for _ in range(8))), (3, None), (4, ""), (5, "12 - 34"), (6, "ЖЖ 語"), (None, "PATO, KEPA! " * 40_000)]
    found = detect_language(spark.createDataFrame([(*t, "x") for t in tests], "doc_id long, text string, lang_pred string"), model)
    got = {r.doc_id: r for r in found.collect()}
    assert got.pop(6).lang_pred in model.languages
    assert {i: r.lang_pred for i, r in got.items()} == {1: "open", 2: "shut", 3: "und", 4: "und", 5: "und", None: "open"}
    assert all(0 <= r.score <= 1 for r in got.values()) and got[3].score == 0 and got[1].score > 0.5
    nothing = detect_language(docs, fit_languages(docs.limit(0)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"} and detect_language(docs.limit(0), model).count() == 0


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, sf001).where("held_out").join(labels, "doc_id").where("lang IS NOT NULL").collect()
    assert len(found) > 100 and np.mean([r.lang == r.lang_pred for r in found]) > 0.97
