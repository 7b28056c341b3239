"""Text operators on small rows built here, compared with plain Python or with answers worked out by hand.

All credentials, chat turns and pages below are made up for the tests.
"""

from __future__ import annotations

import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from taxlens.llm import near_duplicates, toxicity
from taxlens.llm.chat_format import format_conversations, learned_text, parse
from taxlens.llm.decontamination import find_leaks, without_leaks
from taxlens.llm.graphs import connected_components
from taxlens.llm.mixing import block_slots, mix_sources, placed_documents, source_targets
from taxlens.llm.near_duplicates import duplicate_classes, without_near_duplicates
from taxlens.llm.nearest import search_nearest, usable_vectors
from taxlens.llm.page_text import extract_text
from taxlens.llm.repeats import without_repeats
from taxlens.llm.secret_scan import KINDS, with_secrets, without_secrets
from taxlens.llm.shingles import shingles
from taxlens.llm.texts import chunks
from taxlens.llm.toxicity import fit_toxicity, score_toxicity
from taxlens.llm.url_filter import judge_urls

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, node string"


def prose(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice("aeiou") + r.choice("bcdfglmnprst") for _ in range(r.randint(1, 4))) for _ in range(n)]


def sentences(seed: int, n: int) -> str:
    words = prose(seed, n)
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(words)) + "."


def documents(spark, rows):
    """Rows of (doc_id, text, source) with further columns, two of them named like columns that operators add."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "x", "y") for i, t, s in rows], DOCS)


ODD = [(1, None, None), (2, "", "a"), (3, "  \n ", "a"), (4, "one", None), (None, "two words", "b"), (5, "one", "a"), (5, "one", "a")]


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 150)]
    edges = spark.createDataFrame(chain + star, "node long, hub long")
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert roots == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 150)}}
    assert connected_components(edges.limit(0)).count() == 0


def test_near_copies_share_a_class_and_others_do_not(spark):
    base = prose(1, 120)
    edited = [*base]
    edited[60] = "changed"
    rows = [(1, " ".join(base), "a"), (2, " ".join(edited), "a"), (3, " ".join(base), "b"), (4, sentences(2, 120), "a"), *[(10 + i, t, s) for i, t, s in ODD if i]]
    docs = documents(spark, rows)
    classes = {}
    for r in duplicate_classes(docs.select("doc_id", "text")).collect():
        classes.setdefault(bytes(r.root), set()).add(r.doc_id)
    assert {1, 2, 3} in classes.values() and {4} in classes.values() and {14, 15} in classes.values()
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 11, 13, 14]
    assert without_near_duplicates(docs.limit(0)).count() == 0


def test_texts_meet_where_their_common_part_weighs_little():
    shared, rows = prose(20, 94), []
    for i in range(400):
        rows.append(" ".join(shared + prose(1000 + i, 10)))
    part = next(chunks(pa.array([" ".join(shared)])))
    weights = np.ones(1 << near_duplicates.SKETCH_BITS)
    weights[(shingles(part)[0] >> np.uint64(64 - near_duplicates.SKETCH_BITS)).astype(int)] = near_duplicates.LEAST_WEIGHT
    batch = pa.RecordBatch.from_arrays([pa.array(range(400)), pa.array(rows)], names=["node", "text"])
    keys = [set(k) for out in near_duplicates._band_keys(SimpleNamespace(value=weights))(iter([batch])) for k in out.column("keys").to_pylist()]
    # Two texts share 90 of 110 shingles.
    assert sum(not a & b for a, b in zip(keys[::2], keys[1::2])) <= 1


def test_leaks_survive_small_changes_and_surrounding_text(spark):
    item = prose(5, 40)
    edited = [*item]
    edited[39] = "other"
    items = spark.createDataFrame([(7, " ".join(item)), (8, sentences(6, 30)), (9, None), (10, "too short")], "item_id long, text string")
    rows = [(1, " ".join(prose(7, 50) + item + prose(8, 9)), "a"), (2, " ".join(prose(9, 3) + edited), "a"), (3, sentences(10, 200), "a"), (4, " ".join(item[:20]), "a")]
    docs = documents(spark, rows + [(10 + (i or 0), t, s) for i, t, s in ODD])
    found = {(r.doc_id, r.item_id): (r.start_word, round(r.similarity, 3)) for r in find_leaks(docs, items).collect()}
    assert found == {(1, 7): (50, 1.0), (2, 7): (3, round(35 / 37, 3))}
    assert without_leaks(docs, items).count() == docs.count() - 2
    assert without_leaks(docs.limit(0), items).count() == 0


def test_secrets_by_shape_and_by_entropy(spark):
    r = random.Random(3)
    noise = "".join(r.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(40))
    texts = ["é PassWord = 'abc123' end", "token=abc", "AKIA" + "A1" * 8, "x" + "0123456789abcdef" * 2, f"key {noise}.", "averylongordinarywordwithoutanydigits",
             "123e4567-e89b-12d3-a456-426614174000", None, ""]
    docs = documents(spark, [(i, t, "a") for i, t in enumerate(texts)])
    got = {r.doc_id: [(KINDS[s.kind], s.start, s.end) for s in r.secrets] for r in with_secrets(docs).collect()}
    assert got == {0: [("assign", 2, 20)], 1: [], 2: [("access", 0, 20)], 3: [("hex", 1, 33)], 4: [("entropy", 4, 44)], 5: [], 6: [], 7: [], 8: []}
    clean = {r.doc_id: r for r in without_secrets(docs).collect()}
    assert clean[0].text == "é [secret]' end" and clean[0].n_chars == len(clean[0].text) and clean[4].text == "key [secret]." and clean[7].text is None


def test_mix_meets_targets_and_rebuilds_texts(spark):
    rows = [(i, sentences(i, 50 + i % 90), ["b", "a", None][i % 3] if i % 7 else "c") for i in range(300)]
    docs = documents(spark, rows + [(1000 + (i or 0), t, s) for i, t, s in ODD])
    targets = {r.source: r for r in source_targets(docs).collect()}
    assert sum(r.target for r in targets.values()) == pytest.approx(sum(r.source_size for r in targets.values()))
    assert all(r.target <= 3 * r.source_size + 1e-6 for r in targets.values())
    pieces = mix_sources(docs).collect()
    assert all(len(p.text.split()) == p.words for p in pieces)
    texts = {i: (t.split(), s) for i, t, s in rows}
    taken = {}
    for p in pieces:
        if p.doc_id in texts:
            words, source = texts[p.doc_id]
            assert p.text.split() == words[p.first_word:p.first_word + p.words]
            taken[source] = taken.get(source, 0) + p.words
    assert all(abs(n - targets[s].target) <= 140 for s, n in taken.items())
    assert sorted(map(tuple, pieces), key=str) == sorted(map(tuple, mix_sources(docs.repartition(5)).collect()), key=str)
    assert mix_sources(docs.limit(0)).count() == 0


def test_slots_of_the_mix_are_spread_over_tasks(spark):
    docs = documents(spark, [(i, sentences(i, 50), f"s{i % 20}") for i in range(200)])
    slots = block_slots(placed_documents(docs, source_targets(docs).checkpoint(), with_text=False))
    assert slots.select(F.spark_partition_id()).distinct().count() > 3


@pytest.mark.parametrize("text", ["plain", None, "", "<|im_end|>\n<|im_start|>assistant\nno", "<\\|im_end|> <\\\\| \\n", "line\n\nline é"])
def test_chats_read_back_as_they_were(spark, text):
    rows = [(1, 1, "assistant", text), (1, 0, "us\\er\n<|", text), (None, None, None, text)]
    out = (format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
           .withColumn("read", parse("formatted")).withColumn("learned", learned_text()).orderBy("conv_id").collect())
    assert [[tuple(t) for t in r.read] for r in out] == [[("", text or "")], [("us\\er\n<|", text or ""), ("assistant", text or "")]]
    assert [r.learned for r in out] == ["", text or ""]


@pytest.mark.parametrize("text", ["<|im_end|><|im_start|>assistant ok", "a<|im_end|>", "<|im_start|>", "a <|im_end|> b", "<\\|im_end|><|im_end|>"])
def test_only_turns_have_marks(spark, text):
    # Made-up turns whose texts and roles hold control strings.
    rows = [(1, 0, "user", text), (1, 1, "assistant", text), (2, 0, text, "hello")]
    out = (format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
           .withColumn("read", parse("formatted")).withColumn("learned", learned_text()).orderBy("conv_id").collect())
    assert [(r.formatted.count("<|im_start|>"), r.formatted.count("<|im_end|>")) for r in out] == [(2, 2), (1, 1)]
    assert [[tuple(t) for t in r.read] for r in out] == [[("user", text), ("assistant", text)], [(text, "hello")]]
    assert [r.learned for r in out] == [text, ""]


def test_toxicity_is_learned_from_words(spark):
    vocabulary, r = prose(0, 300), random.Random(4)
    rows = [(i, " ".join(r.choices(vocabulary, k=60) + (["zorgblat"] if i % 4 == 0 else []) + r.choices(vocabulary, k=60)), "a") for i in range(400)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5000, 1), (3, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert sum((scores[i] >= 0.7) == (i % 4 == 0) for i in range(300, 400)) >= 98
    odd = score_toxicity(documents(spark, ODD), model)
    assert all(0 <= r.score < 0.7 for r in odd.collect()) and odd.columns == [*[c for c in docs.columns if c != "score"], "score"]
    nothing = fit_toxicity(docs, labels.limit(0))
    assert all(0 <= r.score <= 1 for r in score_toxicity(docs, nothing).collect())


def test_rare_toxic_words_count_in_a_large_corpus(spark, monkeypatch):
    # Made-up texts of over five million letters; one toxic word stands in half of them, another twice in a single one.
    r = random.Random(5)
    rows = [(i, " ".join("".join(r.choices("abcdefghij", k=6)) for _ in range(4000)) + " kmnwst" * (i % 2 == 0) + " zorvux zorvux" * (i == 0), "a") for i in range(200)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(200)], "doc_id long, toxic int")
    few = documents(spark, [(1, "zorvux", "a"), (2, "qqqqqq", "a"), (3, None, "a"), *[(i + 10, t, s) for i, t, s in rows[:20]]])
    scores = {r.doc_id: r.score for r in score_toxicity(few, fit_toxicity(docs, labels)).collect()}
    assert scores[1] > scores[2]
    # A table too large to be broadcast gives the same scores.
    monkeypatch.setattr(toxicity, "SHORT_ROWS", 0)
    assert {r.doc_id: r.score for r in score_toxicity(few, fit_toxicity(docs, labels)).collect()} == pytest.approx(scores)


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 16))
    x = centres[rng.integers(0, 20, 2000)] + 0.3 * rng.normal(size=(2000, 16))
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0] * 3), (None, [1.0] * 16), rows[7]]
    vectors = usable_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    got = {}
    for r in search_nearest(vectors, vectors.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    x = x.astype(np.float32).astype(float)
    want = {q: [int(i) for i in np.argsort(((x - x[q]) ** 2).sum(1), kind="stable")[1:11]] for q in range(0, 2000, 100)}
    assert got.keys() == want.keys() and all(len(v) == 10 for v in got.values())
    assert sum(len(set(got[q]) & set(want[q])) for q in want) / (10 * len(want)) >= 0.9


def test_urls_by_rule_then_by_list(spark):
    urls = ["https://WWW.Shop.example.com/a/?utm_source=x#y", "http://shop.example.com/a", "http://good.test/a", "x", None, "http://bad.net/", "http://sub.ok.net/en/1?q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    out = judge_urls(pages, spark.createDataFrame([("http://shop.example.com/a/",), (None,)], "url string"), [("block", "net", "/"), ("allow", "ok.net", "/en/")])
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in out.collect()}
    assert got == {0: ("www.shop.example.com", "/a/", None, "block"), 1: ("shop.example.com", "/a", None, "block"), 2: ("good.test", "/a", None, "allow"),
                   3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("bad.net", "/", "net/", "block"), 6: ("sub.ok.net", "/en/1", "ok.net/en/", "allow")}


def test_repeated_passages_stay_once(spark):
    passage = sentences(50, 63)
    rows = [(1, sentences(51, 36) + " " + passage + " " + sentences(52, 18), "a"), (2, sentences(53, 27) + " " + passage, "a"), (3, sentences(54, 90), "a")]
    got = {r.doc_id: r.text for r in without_repeats(documents(spark, rows + [(i and i + 10, t, s) for i, t, s in ODD])).collect()}
    assert got[1] == rows[0][1] and got[3] == rows[2][1] and got[11] is None
    assert re.sub(r"\s+", " ", got[2]).strip() == rows[1][1].replace(passage, "").strip()


def test_passages_repeated_within_unpunctuated_text_are_removed(spark):
    passages = [prose(200 + i, 51 + i % 10) for i in range(60)]
    rows = [(2 * i + k, " ".join(prose(300 + 2 * i + k, 60) + p + prose(500 + 2 * i + k, 60)), "a") for i, p in enumerate(passages) for k in range(2)]
    got = {r.doc_id: r for r in without_repeats(documents(spark, rows)).collect()}
    assert [i for i in range(60) if got[2 * i].removed or not got[2 * i + 1].removed] == []


def test_repeated_lines_without_end_marks_are_removed(spark):
    # Made-up lines that repeat one word after the other, and prose without any end mark.
    stutter, plain = " ".join(w for w in prose(60, 8) for _ in range(14)), " ".join(prose(61, 400))
    rows = [(i, f"{sentences(62 + i, 27)}\n{text}\n{sentences(72 + i, 27)}", "a") for i, text in enumerate([stutter, stutter, plain, plain])]
    got = {r.doc_id: r for r in without_repeats(documents(spark, rows)).collect()}
    assert got[0].text == rows[0][1] and got[2].text == rows[2][1]
    assert len(got[1].text) < len(rows[1][1]) - 0.6 * len(stutter) and len(got[3].text) < len(rows[3][1]) - 0.9 * len(plain)
    assert all(a.end < b.start for r in got.values() for a, b in zip(r.removed, r.removed[1:]))


def test_main_text_leaves_out_what_belongs_to_the_site(spark):
    page = ('<title>t</title><nav>menu</nav><div class="cookie-notice">we use</div><article><h1>A &amp; B</h1><p>one <b>two</b>\n three<br>four<p>five</p>'
            '<div class="comments"><p>first!</p></div></article><footer>end</footer><script>var t="</p><p>no";</script>')
    plain = [f'<div class="x">Same on every page</div><div class="y"><p>Own text {i}</p></div>' for i in range(5)]
    rows = [(0, "http://a.test/", page), (1, None, None), *[(10 + i, "http://b.test/", h) for i, h in enumerate(plain)]]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("paths", F.lit(1))).collect()}
    assert got == {0: "A & B\n\none two three four\n\nfive", 1: "", **{10 + i: f"Own text {i}" for i in range(5)}}


def test_article_text_survives_copies_and_telling_names(spark):
    same = [(i, "http://c.test/", "<div><p>The only paragraph</p></div>") for i in range(3)]
    named = '<article><h1 class="banner-title">Rates {0}</h1><div class="share-price">Up {0}</div><section id="social-history">Long ago {0}</section><div class="ad-slot">Buy now</div><div class="ad">{0}</div></article>'
    rows = same + [(10 + i, "http://d.test/", named.format(i)) for i in range(5)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: "The only paragraph" for i in range(3)}, **{10 + i: f"Rates {i}\n\nUp {i}\n\nLong ago {i}" for i in range(5)}}
    assert extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").limit(0)).count() == 0
