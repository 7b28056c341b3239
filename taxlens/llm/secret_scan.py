"""Credentials in texts: known shapes, and strings too random to be words.

Known shapes are found by pattern. Beyond them, every long string that mixes
letters and digits is a candidate: a window slides over it, the counts of the
characters in it are updated as one enters and one leaves, and the string is
reported if the window's Shannon entropy ever exceeds the limit of the
string's character class. Strings on the allow list are suppressed.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.llm.texts import read_table

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

WINDOW = 20
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"
# Most bits a character in a window of ordinary text, by the characters that the whole string consists of.
LIMITS = ((r"^[0-9A-Fa-f-]+$", 3.3), (r"^[A-Za-z0-9]+$", 3.75), (r".", 3.9))
# Identifiers that are no secrets: UUIDs, and words or numbers with separators between them, the last word with a number after it.
UUID = r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$"
SEPARATORS, PLAIN, LAST = r"[/_=+-]+", r"^([A-Za-z]+|[0-9]+)$", r"^[A-Za-z]*[0-9]*$"

# How often each character stands in a window: BITS bits a character, PACKED characters a number, from the first one that candidates may hold.
BITS, PACKED, FIRST = 5, 12, ord("+")
NUMBERS = (ord("z") - FIRST) // PACKED + 1


def _quoted(pattern: str) -> str:
    return "r'" + pattern.replace("'", r"\x27") + "'"


def _matches(pattern: str) -> str:
    """Leftmost non-overlapping matches in __text as (m, start, end), placed by the lengths of what lies between them.

    What a fold has gathered is copied at every step, so starts are gathered
    as four bytes each: a text may hold very many matches.
    """
    found, between = f"regexp_extract_all(__text, {_quoted(pattern)}, 0)", f"split(__text, {_quoted(pattern)}, -1)"
    starts = f"""aggregate(zip_with({found}, {between}, (m, gap) -> struct(char_length(gap) AS gap, char_length(m) AS size)),
        named_struct('at', 0, 'starts', X''),
        (acc, x) -> IF(x.size IS NULL, acc, named_struct('at', acc.at + x.gap + x.size, 'starts', concat(acc.starts, unhex(lpad(hex(acc.at + x.gap), 8, '0'))))),
        acc -> acc.starts)"""
    start = "CAST(conv(hex(substr(s.starts, 4 * i + 1, 4)), 16, 10) AS int)"
    return f"""flatten(transform(array(named_struct('starts', {starts}, 'found', {found})), s ->
        transform(s.found, (m, i) -> named_struct('m', m, 'start', {start}, 'end', {start} + char_length(m)))))"""


def _entropy(string: str) -> str:
    """Highest entropy, in bits a character, of any window of the string, which is at least as long as one.

    As one character enters the window and another leaves, two counts change;
    `sum` is that of n log n over all counts n.
    """
    def count(code: str) -> str:
        return f"(shiftrightunsigned(get(acc.counts, {code} DIV {PACKED}), {BITS} * ({code} % {PACKED})) & {(1 << BITS) - 1}L)"

    def one(code: str) -> str:
        return f"IF(at = {code} DIV {PACKED}, shiftleft(1L, {BITS} * ({code} % {PACKED})), 0L)"

    def grows(n: str) -> str:
        # What n log n gains as n becomes n + 1.
        gains = [(n + 1) * log2(n + 1) - n * log2(max(n, 1)) for n in range(WINDOW)]
        return f"get(array({', '.join(f'{gain!r}D' for gain in gains)}), CAST({n} AS int))"

    codes, entropy = f"transform(split({string}, ''), c -> CAST(ascii(c) - {FIRST} AS int))", f"log2({WINDOW}) - acc.sum / {WINDOW}"
    leaving = f"concat(array_repeat(CAST(NULL AS int), {WINDOW}), slice({codes}, 1, char_length({string}) - {WINDOW}))"
    return f"""aggregate(zip_with({codes}, {leaving}, (entered, left) -> struct(entered, left)),
        named_struct('counts', array_repeat(0L, {NUMBERS}), 'sum', 0D, 'best', 0D),
        (acc, x) -> named_struct(
            'counts', IF(x.entered <=> x.left, acc.counts, transform(acc.counts, (n, at) -> n + {one("x.entered")} - {one("x.left")})),
            'sum', IF(x.entered <=> x.left, acc.sum, acc.sum + {grows(count("x.entered"))} - coalesce({grows(count("x.left") + " - 1")}, 0D)),
            'best', IF(x.left IS NULL, 0D, greatest(acc.best, {entropy}))),
        acc -> greatest(acc.best, {entropy}))"""


def _is_random(string: str) -> str:
    limit = "CASE " + " ".join(f"WHEN {string} RLIKE {_quoted(p)} THEN {most}D" for p, most in LIMITS) + " END"
    parts = f"array_remove(split({string}, {_quoted(SEPARATORS)}), '')"
    words = f"(forall(slice({parts}, 1, size({parts}) - 1), p -> p RLIKE {_quoted(PLAIN)}) AND element_at({parts}, -1) RLIKE {_quoted(LAST)})"
    # A known shape of these kinds lies within one candidate or in none.
    known = f"({string} RLIKE {_quoted(HEX)} OR {string} RLIKE {_quoted(ACCESS)} OR {string} RLIKE {_quoted(UUID)})"
    return f"({string} RLIKE '[0-9]' AND {string} RLIKE '[A-Za-z]' AND NOT ({known} OR {words}) AND {_entropy(string)} > {limit})"


def with_secrets(docs: DataFrame, text_col: str = "text", out: str = "secrets") -> DataFrame:
    """All columns of `docs`, and `out`: the spans (start, kind, end) of its secrets.

    Positions count code points from 0, the end is exclusive, and spans are
    ordered by start, then kind (its place in KINDS). An entropy span never
    overlaps another kind's. NULL and empty texts have none. An existing
    column named `out` is replaced.
    """
    found = docs.drop(out).withColumn("__text", F.coalesce(F.col(text_col), F.lit("")))
    keep = {"assign": f"char_length(regexp_extract(x.m, {_quoted(ASSIGN)}, 1)) >= 6", "access": "true", "hex": "true", "entropy": _is_random("x.m")}
    for order, (kind, pattern) in enumerate(zip(KINDS, (ASSIGN, ACCESS, HEX, CANDIDATE))):
        found = found.withColumn(f"__{kind}", F.expr(f"""IF(__text RLIKE {_quoted(pattern)},
            transform(filter({_matches(pattern)}, x -> {keep[kind]}), x -> named_struct('start', x.start, 'kind', {order}, 'end', x.end)),
            CAST(array() AS array<struct<start: int, kind: int, end: int>>))"""))
    base = "concat(__assign, __access, __hex)"
    new = "filter(__entropy, e -> NOT exists(__assign, b -> b.start < e.end AND e.start < b.end))"
    return found.withColumn(out, F.expr(f"array_sort(concat({base}, {new}))")).drop("__text", *[f"__{k}" for k in KINDS])


def spans_text(spans: str) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = "array(" + ", ".join(f"'{k}'" for k in KINDS) + ")"
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', get({names}, s.kind), s.start, s.end)), ',')")


def without_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """`docs` with each secret in `text` replaced by `mask`, and n_chars to match where that column exists."""
    clean = F.expr(f"""aggregate(__secrets, named_struct('at', 0, 'out', ''), (acc, s) -> named_struct(
        'at', greatest(acc.at, s.end),
        'out', IF(s.start < acc.at, acc.out, concat(acc.out, substr(text, acc.at + 1, s.start - acc.at), '{mask}'))),
        acc -> concat(acc.out, substr(text, acc.at + 1)))""")
    out = with_secrets(docs, out="__secrets").withColumn("text", F.when(F.size("__secrets") > 0, clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(F.size("__secrets") > 0, length).otherwise(F.col("n_chars")))
    return out.select(docs.columns)


def secrets_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers and spans of the secrets in each document, with a digest of those of known shape."""
    found = with_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [F.expr(f"CAST(size(filter(secrets, s -> s.kind = {i})) AS long)").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return (found.withColumn("base", F.expr("filter(secrets, s -> s.kind < 3)"))
            .select("doc_id", *counts, F.sha2(spans_text("base"), 256).alias("base_sha256"), spans_text("secrets").alias("spans")))
