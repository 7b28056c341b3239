"""Near-duplicate texts by consistent weighted sampling of their word shingles.

A text is the weighted set of its five-word shingles. A shingle weighs its
number of occurrences times its inverse document frequency, so passages that
very many documents share count less. Improved consistent weighted sampling
draws shingles so that two texts draw the same one as often as their weighted
sets overlap. Texts that agree on all draws of a band become candidates, and
the weighted Jaccard similarity of the whole texts decides. Each band is also
drawn by the numbers of occurrences alone and with equal weights, as texts may
be alike by these where the part they share is common in the corpus.

Only distinct texts take part. Within a band each text first meets two hubs of
its bucket. One hub is the most central member, whose draws agree with most
other texts: in a group of edited copies that is the text closest to the
original, which is nearer to each copy than the copies are to each other. This
links most of a large group with work that grows with the number of texts.
Members of a bucket that are still unlinked then meet all others, many at once,
so no pair that shares a bucket and is alike enough stays apart. The classes are
the connected components of the confirmed pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.llm.graphs import connected_components
from taxlens.llm.shingles import mixed, shingles
from taxlens.llm.texts import chunks, read_table

SIMILARITY = 0.8
BANDS, ROWS = 12, 3
FREQUENT = 1e-3
LEAST_WEIGHT = 0.25
SKETCH_BITS = 18
# Members of a bucket that are compared with as many others at once.
BLOCK = 200

_rng = np.random.default_rng(20240229)
_R = _rng.gamma(2, 1, 1 << 16)
_LOG_C = np.log(_rng.gamma(2, 1, 1 << 16))
_BETA = _rng.random(1 << 16)


def _ordered(x: np.ndarray) -> np.ndarray:
    """32-bit floats as unsigned numbers in the same order, in the upper half of 64 bits."""
    bits = x.astype(np.float32).view(np.int32).astype(np.int64)
    return np.where(bits < 0, ~bits & 0xFFFFFFFF, bits | 0x80000000).astype(np.uint64) << np.uint64(32)


_AT_ONE = _ordered(_LOG_C + _R * _BETA - _R)


def _weights(hashes: np.ndarray, counts: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    return counts * frequent[(hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]


def _weighings(hashes: np.ndarray, counts: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """The weights by which texts may be alike: with document frequencies, by occurrences alone, and all equal."""
    return _weights(hashes, counts, frequent), counts, np.sign(counts)


def _draws(hashes: np.ndarray, odd: list[tuple[np.ndarray, np.ndarray]], firsts: np.ndarray, k: int) -> np.ndarray:
    """The k-th draw of each text by each weighing: the shingle whose ICWS value is smallest, with the value itself.

    `odd` has the places and logarithms of each weighing's weights other than
    1. All weighings use the same random numbers, so where they agree, so do
    their draws.
    """
    x = mixed(hashes + np.uint64((k + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
    slot = (x >> np.uint64(48)).astype(np.int64)
    low = x & np.uint64(0xFFFFFFFF)
    even = _AT_ONE[slot] | low
    out = np.empty((len(odd), len(firsts)), np.uint64)
    for i, (at, logs) in enumerate(odd):
        value = even
        if len(at):
            s, r = slot[at], _R[slot[at]]
            t = np.floor(logs / r + _BETA[s])
            value = even.copy()
            value[at] = _ordered(_LOG_C[s] - r * (t - _BETA[s]) - r) | low[at]
        out[i] = np.minimum.reduceat(value, firsts)
    return out


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << SKETCH_BITS, np.int64)
    for batch in batches:
        for part in chunks(batch.column("text")):
            hashes, _, _ = shingles(part)
            total += np.bincount((hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=len(total))
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["slot", "n"])


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency by hash slot, over all texts.

    The sketch has a fixed size. What a slot holds beyond twice the mean
    estimates the documents that share its most common shingle. Shingles in
    fewer than FREQUENT of all texts weigh 1, others less, down to
    LEAST_WEIGHT.
    """
    n = docs.count()
    counts = docs.select("text").mapInArrow(_frequencies, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).checkpoint()
    mean = (counts.agg(F.sum("n")).first()[0] or 0) / (1 << SKETCH_BITS)
    common = counts.where(F.col("n") > 2 * mean + max(FREQUENT * n, 2)).toArrow()
    out = np.ones(1 << SKETCH_BITS)
    share = (common.column("n").to_numpy() - 2 * mean) / max(n, 1)
    out[common.column("slot").to_numpy()] = np.clip(np.log(np.minimum(share, 1)) / np.log(FREQUENT), LEAST_WEIGHT, 1)
    return out


def _band_keys(held) -> object:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = held.value
        for batch in batches:
            for part in chunks(batch.column("text")):
                hashes, counts, owners = shingles(part)
                firsts = np.flatnonzero(np.diff(owners, prepend=-1))
                if not len(firsts):
                    continue
                odd = [(at := np.flatnonzero(w != 1), np.log(w[at])) for w in _weighings(hashes, counts, frequent)]
                keys = np.empty((len(firsts), len(odd), BANDS), np.uint64)
                for band in range(BANDS):
                    key = np.full((len(odd), len(firsts)), band + 1, np.uint64)
                    for row in range(ROWS):
                        key = mixed(key ^ _draws(hashes, odd, firsts, band * ROWS + row))
                    keys[:, :, band] = key.T
                rows = pa.array(part.first + owners[firsts])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").take(rows), pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel().view(np.int64)), len(odd) * BANDS).cast(pa.list_(pa.int64()))],
                    names=["node", "keys"])
    return run


def _shingle_sets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes, ascending, and numbers of occurrences of each text's shingles."""
    for part in chunks(texts):
        hashes, counts, owners = shingles(part)
        ends = np.searchsorted(owners, np.arange(len(part) + 1))
        for first, last in zip(ends, ends[1:]):
            yield hashes[first:last], counts[first:last]


def _similarities(held) -> object:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = held.value
        for batch in batches:
            same = np.zeros(batch.num_rows)
            for i, ((h, n), (h2, n2)) in enumerate(zip(_shingle_sets(batch.column("text")), _shingle_sets(batch.column("hub_text")))):
                _, a, b = np.intersect1d(h, h2, assume_unique=True, return_indices=True)
                for x, y in zip(_weighings(h, n, frequent), _weighings(h2, n2, frequent)):
                    both = np.minimum(x[a], y[b]).sum()
                    same[i] = max(same[i], both / max(x.sum() + y.sum() - both, 1e-12))
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("hub"), pa.array(same)], names=["node", "hub", "similarity"])
    return run


def text_key(text: str = "text") -> Column:
    """16 bytes that identify a text. NULL counts as an empty text."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))


def _occurrences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every occurrence of a shingle: a hash of shingle and occurrence, the shingle's own hash, whether it is the first, and the text's place."""
    parts = [(hashes, counts.astype(np.int64), owners + part.first) for part in chunks(texts) for hashes, counts, owners in [shingles(part)]]
    hashes, counts, owners = (np.concatenate(x) for x in zip(*parts))
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    own = np.repeat(hashes, counts)
    return mixed(own + nth.astype(np.uint64)), own, nth == 0, np.repeat(owners, counts)


def _similarities_across(left: pa.Array, right: pa.Array, frequent: np.ndarray) -> np.ndarray:
    """The similarity of each text of `left` with each of `right`, as a matrix.

    What two texts share is a product of matrices that tell which text has
    which occurrences, a slice of them at a time.
    """
    sides = [_occurrences(texts) for texts in (left, right)]
    shared, a, _ = np.intersect1d(sides[0][0], sides[1][0], return_indices=True)
    weights = [frequent[(sides[0][1][a] >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)], np.ones(len(a)), sides[0][2][a].astype(float)]
    both = np.zeros((3, len(left), len(right)))
    for first in range(0, len(shared), 4096):
        part, has = shared[first:first + 4096], []
        for (found, _, _, owners), texts in zip(sides, (left, right)):
            at = np.minimum(np.searchsorted(part, found), len(part) - 1)
            inside = part[at] == found
            has.append(np.zeros((len(texts), len(part))))
            has[-1][owners[inside], at[inside]] = 1
        for i, w in enumerate(weights):
            both[i] += (has[0] * w[first:first + 4096]) @ has[1].T
    sizes = [[np.bincount(owners, w, len(texts)) for w in (frequent[(own >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)], np.ones(len(own)), new.astype(float))]
             for (_, own, new, owners), texts in zip(sides, (left, right))]
    return np.max([x / np.maximum(m[:, None] + n[None] - x, 1e-12) for x, m, n in zip(both, *sizes)], axis=0)


def _similar_across(held, threshold: float) -> object:
    """Pairs across two lists of texts (node, root, text) that differ in root and meet the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                apart, others = (batch.column(name).slice(i, 1).flatten() for name in ("apart", "others"))
                same = _similarities_across(apart.field("text"), others.field("text"), held.value)
                a, b = np.nonzero((same >= threshold) & (apart.field("root").to_numpy()[:, None] != others.field("root").to_numpy()[None]))
                yield pa.RecordBatch.from_arrays([apart.field("node").take(pa.array(a)), others.field("node").take(pa.array(b)), pa.array(same[a, b])], names=["a", "b", "similarity"])
    return run


def _unlinked_pairs(members: DataFrame, links: DataFrame, texts: DataFrame, held, threshold: float) -> DataFrame:
    """Confirmed pairs (node, hub, similarity) that share a bucket but no component of `links`.

    `members` (key, node) has the buckets without their hubs. All members
    outside a bucket's largest component meet all others, in blocks of bounded
    size, so a group that is linked already costs nothing.
    """
    roots = connected_components(links)
    members = members.join(roots, "node", "left").withColumn("root", F.xxhash64(F.coalesce("root", "node"))).checkpoint()
    parts = members.groupBy("key", "root").agg(F.count("*").alias("n"))
    split = (parts.groupBy("key").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.sum("n").alias("size"), F.count("*").alias("parts"))
             .where("parts > 1").select("key", "main", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")))
    still = members.join(split, "key").withColumn("block", F.pmod(F.hash("node"), "blocks")).join(texts, "node")
    held_texts = F.collect_list(F.struct("node", "root", "text"))
    apart = still.where("root != main").groupBy("key", "block").agg(held_texts.alias("apart"))
    others = still.groupBy("key", F.col("block").alias("other_block")).agg(held_texts.alias("others"))
    return (apart.join(others, "key").select("apart", "others")
            .mapInArrow(_similar_across(held, threshold), "a binary, b binary, similarity double")
            .groupBy(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("hub")).agg(F.max("similarity").alias("similarity")))


def similar_texts(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Confirmed pairs (node, hub, similarity) of different texts of `docs`, enough to connect all texts that similar ones link.

    The similarity is the weighted Jaccard similarity, with the shingles'
    document frequencies, with the numbers of occurrences alone or with
    neither, whichever is highest: the copies of one text can be so many
    that its own shingles count as common.
    """
    texts = docs.select(text_key().alias("node"), "text")
    held = docs.sparkSession.sparkContext.broadcast(shingle_weights(docs))
    keys = (texts.mapInArrow(_band_keys(held), "node binary, keys array<long>")
            .select("node", F.array_distinct("keys").alias("keys"))
            .groupBy("node").agg(F.first("keys").alias("keys"))
            .select("node", F.explode("keys").alias("key"))).checkpoint()
    sizes = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    keys = keys.join(sizes, "key").checkpoint()
    central = keys.groupBy("node").agg(F.sum("size").alias("central"))
    hubs = keys.join(central, "node").groupBy("key").agg(F.max(F.struct("central", "node"))["node"].alias("hub"), F.min("node").alias("low"))
    members = keys.join(hubs, "key").select("key", "node", "hub", "low").checkpoint()
    pairs = (members.select("node", F.explode(F.array("hub", "low")).alias("hub")).where("node != hub")
             .select(F.greatest("node", "hub").alias("node"), F.least("node", "hub").alias("hub")).distinct()).checkpoint()
    needed = pairs.select(F.explode(F.array("node", "hub")).alias("node")).distinct()
    own = texts.join(needed, "node", "left_semi").groupBy("node").agg(F.first("text").alias("text")).checkpoint()
    links = (pairs.join(own, "node").join(own.select(F.col("node").alias("hub"), F.col("text").alias("hub_text")), "hub")
             .select("node", "hub", "text", "hub_text")
             .mapInArrow(_similarities(held), "node binary, hub binary, similarity double")
             .where(F.col("similarity") >= threshold)).checkpoint()
    rest = members.where("node != hub AND node != low").select("key", "node")
    return links.unionByName(_unlinked_pairs(rest, links.select("node", "hub"), own, held, threshold))


def duplicate_classes(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Class of every row of `docs` (doc_id, text): doc_id, node, root.

    Rows have the same `root` if their texts are equal or linked by similar
    texts. Texts without any word, NULL included, are only alike if equal.
    """
    roots = connected_components(similar_texts(docs, threshold).select("node", "hub"))
    return (docs.select("doc_id", text_key().alias("node")).join(roots, "node", "left")
            .select("doc_id", "node", F.coalesce("root", "node").alias("root")))


def _row_key(node: Column) -> Column:
    return F.unhex(F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit("\n"), F.hex(node))))


def without_near_duplicates(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """`docs` with one row of each class, that of the smallest doc_id (NULL last)."""
    kept = (duplicate_classes(docs.select("doc_id", "text"), threshold)
            .groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("kept"))
            .select("kept.doc_id", "kept.node").select(_row_key(F.col("node")).alias("__row")))
    keyed = docs.withColumn("__row", _row_key(text_key()))
    return keyed.join(kept, "__row", "left_semi").dropDuplicates(["__row"]).select(docs.columns)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its class: doc_id, class_id (the smallest doc_id in it) and class_size."""
    found = duplicate_classes(read_table(spark, data_dir, "documents").select("doc_id", "text")).checkpoint()
    classes = found.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return found.join(classes, "root").select("doc_id", "class_id", "class_size")
