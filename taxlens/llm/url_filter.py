"""Allow or block URLs by rules for hosts and paths, and by a list of blocked URLs.

The list can be long, so its canonical URLs go into a blocked Bloom filter
first: a table of 256-bit blocks in which each URL sets four bits of a single
block. Most URLs end there. Possible hits go on to an exact join with the
list, which removes the false positives.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxlens.llm.texts import broadcast_if_small

URLS_PER_BLOCK = 16
LANES = 4


def host_of(url: str = "url") -> Column:
    """What follows the first ``://`` up to the path, A-Z in lower case; empty without ``://`` or for NULL."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: str = "url") -> Column:
    """What follows the host up to the query or fragment."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical_url(url: str = "url") -> Column:
    """Spellings of one address in one form: no scheme, ``www.``, default port, closing slash, fragment or tracking parameter, parameters sorted."""
    host = F.regexp_replace(F.regexp_replace(host_of(url), r"^www\.", ""), r":(80|443)$", "")
    query = F.split(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1), "&")
    kept = F.array_sort(F.filter(query, lambda p: ~p.rlike(r"^(utm_[a-z]+|ref|fbclid|gclid)=|^$")))
    return F.concat(host, F.regexp_replace(path_of(url), r"/+$", ""), F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _bits(hash_col: str) -> list[Column]:
    return [F.expr(f"shiftleft(1L, CAST(shiftrightunsigned({hash_col}, {6 * lane}) & 63 AS int))").alias(f"lane{lane}") for lane in range(LANES)]


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """All columns of `pages` but clashing ones, and host, path, rule and verdict (allow or block).

    `rules` holds (verdict, host, path). A rule fits its host and all
    subdomains if the URL's path starts with the rule's, and the longest
    rule wins. Without a rule, URLs in `listed` (column url) are blocked. A
    NULL or malformed URL has an empty host and path and is allowed.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for judged, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, judged).otherwise(verdict)

    known = listed.select(canonical_url().alias("__key")).where("__key != ''").distinct().checkpoint()
    blocks = max(1, known.count() // URLS_PER_BLOCK)
    block = F.pmod(F.xxhash64("__key", F.lit(1)), F.lit(blocks))
    bloom = (known.withColumn("__hash", F.xxhash64("__key")).select(block.alias("__block"), *_bits("__hash"))
             .groupBy("__block").agg(*[F.bit_or(f"lane{i}").alias(f"__lane{i}") for i in range(LANES)]))
    judged = (pages.drop("host", "path", "rule", "verdict").withColumn("host", host_of()).withColumn("path", path_of())
              .withColumn("rule", rule).withColumn("verdict", verdict)
              .withColumn("__key", canonical_url()).withColumn("__hash", F.xxhash64("__key")).withColumn("__block", block)
              .join(broadcast_if_small(bloom), "__block", "left"))
    for lane, bit in enumerate(_bits("__hash")):
        judged = judged.withColumn(f"__hit{lane}", F.coalesce(F.col(f"__lane{lane}").bitwiseAND(bit) != 0, F.lit(False)))
    possible = F.expr(" AND ".join(f"__hit{i}" for i in range(LANES)))
    # What the filter has ruled out joins nothing, and keeps its own key so that it stays spread out.
    judged = judged.withColumn("__key", F.when(possible & F.col("rule").isNull(), F.col("__key")).otherwise(F.concat(F.lit("\n"), F.col("__key"))))
    found = judged.join(broadcast_if_small(known.withColumn("__listed", F.lit(True))), "__key", "left")
    return (found.withColumn("verdict", F.coalesce("verdict", F.when(F.col("__listed"), "block").otherwise("allow")))
            .select(*[c for c in found.columns if not c.startswith("__")]))
