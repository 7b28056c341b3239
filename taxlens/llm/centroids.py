"""Clustering of vectors around centroids, in exact integer arithmetic.

Components become small integers, so short runs of them, the subvectors, keep
coming back. Vectors are put into packs, and each pack holds every distinct
subvector once, in a dictionary for its place in the vector, beside the codes
that rebuild the vectors without loss. In each round the squared distances
between subvectors and centroids are computed once per dictionary entry, and a
vector's distance is the sum of what its codes point at. A pack has its own
dictionaries, so none of them grows with the table, and a lost pack is read
again without the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.llm.texts import read_table

LENGTH = 64
SCALE = 64
CENTROIDS = 16
ROUNDS = 3
SEED = 1
SUBVECTOR = 2
# Larger integers could make a squared distance exceed 64 bits.
LARGEST = 1 << 27

PACKS = "ids array<long>, codes array<int>, sizes array<int>, entries array<long>"
TOTALS = "cluster int, n long, distance long, sums array<long>"
ASSIGNED = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def integer_vectors(embeddings: DataFrame, length: int = LENGTH, scale: int = SCALE) -> DataFrame:
    """vec_id and vector: floor(scale * x) for each component x of the rows that can be clustered.

    Vectors of another length, and those with a NULL, non-finite or very
    large (LARGEST) component, take no part.
    """
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    usable = f"size(embedding) = {length} AND forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < {LARGEST // scale})"
    return embeddings.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        x = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
        x = np.pad(x, ((0, 0), (0, -x.shape[1] % SUBVECTOR)))
        codes, entries = [], []
        for at in range(0, x.shape[1], SUBVECTOR):
            part = x[:, at:at + SUBVECTOR]
            _, first, code = np.unique(part[:, 0] * (1 << 32) + part[:, 1], return_index=True, return_inverse=True)
            codes.append(code.astype(np.int32))
            entries.append(part[first])
        lists = batch.column("vec_id"), np.concatenate(codes), np.array([len(e) for e in entries], np.int32), np.concatenate(entries).ravel()
        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(v)], pa.array(v) if isinstance(v, np.ndarray) else v) for v in lists],
                                         names=["ids", "codes", "sizes", "entries"])


def _dictionaries(pack: dict) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each place of a subvector: the vectors' codes, and the dictionary they point into."""
    n, low = len(pack["ids"]), 0
    for place, size in enumerate(pack["sizes"]):
        yield pack["codes"][place * n:(place + 1) * n], pack["entries"][low:low + size]
        low += size


def _nearest(pack: dict, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector (the first of equally near ones) and the squared distance to it."""
    total = np.zeros((len(pack["ids"]), len(centroids)), np.int64)
    for place, (codes, entries) in enumerate(_dictionaries(pack)):
        part = centroids[:, place * SUBVECTOR:(place + 1) * SUBVECTOR]
        total += ((entries[:, None, :] - part) ** 2).sum(2)[codes]
    cluster = total.argmin(1)
    return cluster, total[np.arange(len(total)), cluster]


def _packs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            pack = {name: batch.column(name)[i].values for name in ("codes", "sizes", "entries")}
            pack = {name: values.to_numpy() for name, values in pack.items()} | {"ids": batch.column("ids")[i].values}
            yield pack | {"entries": pack["entries"].reshape(-1, SUBVECTOR)}


def _totals(centroids: np.ndarray):
    """Size, summed distance and component sums of each cluster, over all packs of a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(centroids)
        n, distances, sums = np.zeros(k, np.int64), np.zeros(k, np.int64), np.zeros(centroids.shape, np.int64)
        for pack in _packs(batches):
            cluster, distance = _nearest(pack, centroids)
            n += np.bincount(cluster, minlength=k)
            np.add.at(distances, cluster, distance)
            for place, (codes, entries) in enumerate(_dictionaries(pack)):
                uses = np.bincount(cluster * len(entries) + codes, minlength=k * len(entries)).reshape(k, -1)
                sums[:, place * SUBVECTOR:(place + 1) * SUBVECTOR] += uses @ entries
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array(n[used]), pa.array(distances[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
            names=["cluster", "n", "distance", "sums"])
    return run


def _cluster_totals(packs: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int | None, list[int]]]:
    """Number of vectors, summed distance and component sums of each cluster that has vectors. One row a cluster reaches the driver."""
    found = packs.mapInArrow(_totals(centroids), TOTALS)
    sums = [F.sum(F.get("sums", F.lit(i))) for i in range(centroids.shape[1])]
    rows = found.groupBy("cluster").agg(F.sum("n").alias("n"), F.try_sum("distance").alias("distance"), F.array(*sums).alias("sums")).collect()
    return {r.cluster: (r.n, r.distance, r.sums) for r in rows}


def first_centroids(vectors: DataFrame, k: int = CENTROIDS, seed: int = SEED) -> np.ndarray:
    """The `k` vectors whose ids have the smallest hashes, in the order of these; fewer if there are fewer."""
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.where("vec_id IS NOT NULL").orderBy(hashed, "vector").limit(k).select("vector").collect()
    return np.array([r.vector for r in rows], np.int64)


def cluster_vectors(vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """Cluster `vectors` (vec_id, vector of integers, all of one length) by `rounds` of assigning and averaging.

    Returns for each row vec_id, cluster, distance (squared, to its final
    centroid), cluster_inertia and inertia (distances summed over the cluster
    and over all rows; NULL beyond 64 bits) and centroid_sha256, a digest of
    the centroid's components. Averages are rounded down, and a centroid
    without vectors stays where it is. Repeated rows count each time. Rows
    without an id are clustered, but none of them is a first centroid; if no
    row has an id, or there are no rows, the result is empty.
    """
    centroids = first_centroids(vectors, k, seed)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], ASSIGNED)
    length = centroids.shape[1]
    centroids = np.pad(centroids, ((0, 0), (0, -length % SUBVECTOR)))
    packs = vectors.mapInArrow(_encode, PACKS).checkpoint()
    for _ in range(rounds):
        for cluster, (n, _, sums) in _cluster_totals(packs, centroids).items():
            centroids[cluster] = [total // n for total in sums]
    totals = _cluster_totals(packs, centroids)
    inertias = [totals[c][1] if c in totals else 0 for c in range(len(centroids))]
    inertia = None if None in inertias or sum(inertias) >= 1 << 63 else sum(inertias)
    digests = [hashlib.sha256(",".join(map(str, c[:length])).encode()).hexdigest() for c in centroids]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_cluster = pa.array(inertias, pa.int64()), pa.array([inertia] * len(centroids), pa.int64()), pa.array(digests)
        for pack in _packs(batches):
            cluster, distance = _nearest(pack, centroids)
            cluster = pa.array(cluster.astype(np.int32))
            yield pa.RecordBatch.from_arrays([pack["ids"], cluster, pa.array(distance), *[values.take(cluster) for values in of_cluster]],
                                             names=["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return packs.mapInArrow(assign, ASSIGNED)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector, with the distances summed over its cluster and over all vectors."""
    return cluster_vectors(integer_vectors(read_table(spark, data_dir, "embeddings")))
