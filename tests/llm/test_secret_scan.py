"""The entropy scan against brute force, and on one very long string. All strings are made up for the tests."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter

from taxlens.llm import secret_scan
from taxlens.llm.secret_scan import KINDS, with_secrets

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
SYMBOLS = LETTERS + "0123456789+/_=-"


def entropy(string: str) -> float:
    windows = (Counter(string[i:i + secret_scan.WINDOW]) for i in range(len(string) - secret_scan.WINDOW + 1))
    return max(-sum(n / secret_scan.WINDOW * math.log2(n / secret_scan.WINDOW) for n in w.values()) for w in windows)


def plain_spans(text: str) -> list[tuple[int, int]]:
    out = []
    for m in re.finditer(r"[A-Za-z0-9+/_=-]{20,}", text):
        s = m.group()
        named = re.fullmatch(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}", s) or re.fullmatch(r"[/_=+-]*([A-Za-z]+[/_=+-]+|[0-9]+[/_=+-]+)*([A-Za-z]*[0-9]*)[/_=+-]*", s)
        limit = next(most for pattern, most in secret_scan.LIMITS if re.search(pattern, s))
        if re.search("[0-9]", s) and re.search("[A-Za-z]", s) and not named and entropy(s) > limit:
            out.append(m.span())
    return out


def test_entropy_spans_match_brute_force(spark):
    r, texts = random.Random(8), []
    for i in range(400):
        few = r.sample(SYMBOLS, r.choice([4, 12, 16, 24, len(SYMBOLS)]))
        words = ["".join(r.choices(few, k=r.randint(15, 60))), "-".join("".join(r.choices(LETTERS[26:], k=5)) for _ in range(6)) + str(i)]
        texts.append(" é ".join(words))
    texts += ["a/1/b/22/ccc333/" * 3, "path/to/some/file-name/part12345/", "x" * 19 + "1", "A1" * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.secrets for r in with_secrets(docs).collect()}
    got = {i: [(s.start, s.end) for s in spans if KINDS[s.kind] == "entropy"] for i, spans in found.items()}
    other = {i: [(s.start, s.end) for s in spans if KINDS[s.kind] != "entropy"] for i, spans in found.items()}
    want = {i: [(a, b) for a, b in plain_spans(t) if not any(x < b and a < y for x, y in other[i])] for i, t in enumerate(texts)}
    assert got == want and sum(map(len, want.values())) > 50


def test_long_strings_take_time_in_proportion(spark):
    # An image written into a text, and a path of very many parts.
    r = random.Random(9)
    image, path = "".join(r.choices(SYMBOLS[:-5], k=1_000_000)), "part/12/" * 50_000
    docs = spark.createDataFrame([(1, f"see {image} there"), (2, path), (3, ("0123456789abcdef" * 2 + " ") * 12_000)], "doc_id long, text string")
    begin = time.monotonic()
    got = {r.doc_id: [(KINDS[s.kind], s.start, s.end) for s in r.secrets] for r in with_secrets(docs).collect()}
    assert len(got.pop(3)) == 12_000 and got == {1: [("entropy", 4, 1_000_004)], 2: []} and time.monotonic() - begin < 60
