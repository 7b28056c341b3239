"""Approximate nearest neighbours in learned partitions.

On a sample, the neighbour graph is cut into partitions of equal size that
keep neighbours together, and a small neural network learns to tell a
vector's partition. It then puts every vector into its most probable
partition and sends each query to the several most probable ones, where exact
distances decide. Partitions are searched in blocks of bounded size, so a
partition that holds a large share of all vectors is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxlens.llm.texts import read_table

# The index is fitted on at most this many vectors, picked by a hash of their id.
SAMPLE = 8_000
NEIGHBOURS = 10
PARTITION_SHARE = 24
PROBES = 21
HIDDEN = 128
BLOCK = 4_096


def _neighbour_graph(x: np.ndarray) -> np.ndarray:
    norms, out = (x * x).sum(1), np.empty((len(x), NEIGHBOURS), np.int64)
    for at in range(0, len(x), 512):
        d = norms - 2 * x[at:at + 512] @ x.T
        d[np.arange(len(d)), at + np.arange(len(d))] = np.inf
        out[at:at + 512] = np.argpartition(d, NEIGHBOURS, axis=1)[:, :NEIGHBOURS]
    return out


def _balanced_parts(graph: np.ndarray, parts: int) -> np.ndarray:
    """Grow parts of equal size along the graph, then let nodes move to where most neighbours are while there is room."""
    n, room = len(graph), -(-len(graph) // parts)
    part, found, sizes = np.full(n, -1), 0, np.zeros(parts, int)
    for p in range(parts):
        queue = []
        while sizes[p] < room and found < n:
            if not queue:
                queue.append(int(np.argmax(part < 0)))
            node = queue.pop(0)
            if part[node] < 0:
                part[node], sizes[p], found = p, sizes[p] + 1, found + 1
                queue.extend(int(v) for v in graph[node] if part[v] < 0)
    most = int(room * 1.1) + 1
    for _ in range(15):
        moved = 0
        for node in range(n):
            votes = np.bincount(part[graph[node]], minlength=parts)
            best = int(np.argmax(votes))
            if votes[best] > votes[part[node]] and sizes[best] < most:
                sizes[part[node]] -= 1
                sizes[best] += 1
                part[node], moved = best, moved + 1
        if moved < n // 200:
            break
    return part


def _hidden(x: np.ndarray, w: list[np.ndarray]) -> np.ndarray:
    return np.maximum(x @ w[0] + w[1], 0)


def _train(x: np.ndarray, part: np.ndarray, parts: int) -> list[np.ndarray]:
    """One hidden layer and a softmax, by Adam on small batches."""
    rng = np.random.default_rng(11)
    w = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, (HIDDEN, parts)), np.zeros(parts)]
    first, second = [np.zeros_like(v) for v in w], [np.zeros_like(v) for v in w]
    for step in range(1, 1501):
        rows = rng.integers(0, len(x), 256)
        h = _hidden(x[rows], w)
        p = np.exp(_scores(h, w))
        p /= p.sum(1, keepdims=True)
        p[np.arange(len(rows)), part[rows]] -= 1
        p /= len(rows)
        back = (p @ w[2].T) * (h > 0)
        for i, g in enumerate((x[rows].T @ back, back.sum(0), h.T @ p, p.sum(0))):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            w[i] -= 3e-3 * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return w


def _scores(h: np.ndarray, w: list[np.ndarray]) -> np.ndarray:
    s = h @ w[2] + w[3]
    return s - s.max(1, keepdims=True)


def fit_router(vectors: DataFrame) -> dict[int, tuple]:
    """For each vector length in a sample: mean, scale and weights of the network."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow().column("vector").to_pylist()
    by_length: dict[int, list] = {}
    for row in rows:
        by_length.setdefault(len(row), []).append(row)
    routers = {}
    for length, own in by_length.items():
        if len(own) >= 50 * NEIGHBOURS:
            x = np.array(own)
            mean, scale = x.mean(0), max(float(x.std()), 1e-300)
            x = (x - mean) / scale
            parts = min(PARTITION_SHARE, len(own) // (5 * NEIGHBOURS))
            routers[length] = (mean, scale, _train(x, _balanced_parts(_neighbour_graph(x), parts), parts))
    return routers


def _route(held, probes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: list[list[str]] = []
            vectors = batch.column("vector").to_pylist()
            for length in {len(v) for v in vectors} & held.value.keys():
                mean, scale, w = held.value[length]
                own = [i for i, v in enumerate(vectors) if len(v) == length]
                scores = _scores(_hidden((np.array([vectors[i] for i in own]) - mean) / scale, w), w)
                best = np.argsort(-scores, axis=1)[:, :probes]
                parts = parts or [[] for _ in vectors]
                for i, row in zip(own, best):
                    parts[i] = [f"{length}:{p}" for p in row]
            parts = [p or [f"{len(v)}:"] for p, v in zip(parts or [[]] * len(vectors), vectors)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(parts, pa.list_(pa.string()))], names=[*batch.schema.names, "parts"])
    return run


def _nearest(k: int):
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(rows):
            rows = rows.sort_values("vec_id")
            ids, x = rows.vec_id.to_numpy(), np.stack(rows.vector.to_numpy()).astype(float)
            q_ids, q = queries.vec_id.to_numpy(), np.stack(queries.vector.to_numpy()).astype(float)
            norms = (x * x).sum(1)
            for i in range(len(q)):
                rough = norms - 2 * x @ q[i]
                other = ids != q_ids[i]
                if k < other.sum():
                    edge = np.partition(rough[other], k - 1)[k - 1]
                    other &= rough <= edge + 1e-9 * (norms.max() + q[i] @ q[i])
                near = np.flatnonzero(other)
                distance = np.sqrt(((x[near] - q[i]) ** 2).sum(1))
                order = np.lexsort((ids[near], distance))[:k]
                out.append(pd.DataFrame({"query_id": q_ids[i], "vec_id": ids[near][order], "score": distance[order]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return search


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and vector (doubles) of the rows that can be compared: no NULL, zero or non-finite vector, and an id."""
    vector = F.col("embedding").cast("array<double>")
    return (embeddings.select("vec_id", vector.alias("vector"))
            .where("vec_id IS NOT NULL AND vector IS NOT NULL AND exists(vector, v -> v != 0)")
            .where("forall(vector, v -> v IS NOT NULL AND NOT isnan(v) AND abs(v) < double('infinity'))"))


def search_nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, probes: int = PROBES) -> DataFrame:
    """The `k` nearest vectors found for each query: query_id, rank, vec_id, score (Euclidean distance).

    A query never finds rows with its own id. Ties go to the smaller vec_id.
    Vectors are only compared with those of equal length. Repeated rows
    count once.
    """
    spark = vectors.sparkSession
    vectors, queries = vectors.dropDuplicates(["vec_id"]), queries.dropDuplicates(["vec_id"])
    held = spark.sparkContext.broadcast(fit_router(vectors))
    placed = vectors.mapInArrow(_route(held, 1), "vec_id long, vector array<double>, parts array<string>").withColumn("part", F.col("parts")[0]).drop("parts").checkpoint()
    asked = queries.mapInArrow(_route(held, probes), "vec_id long, vector array<double>, parts array<string>").withColumn("part", F.explode("parts")).drop("parts").checkpoint()
    # Each partition is a grid of blocks of vectors and blocks of queries; every cell is one small task.
    grid = (placed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("across"))
            .join(asked.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("down")), "part").checkpoint())
    cell = "vec_id", "vector", "part"
    rows = placed.join(grid, "part").select(*cell, F.expr("CAST(pmod(xxhash64(vec_id), across) AS int) AS a"), F.explode(F.expr("sequence(0, down - 1)")).alias("b"))
    asks = asked.join(grid, "part").select(*cell, F.explode(F.expr("sequence(0, across - 1)")).alias("a"), F.expr("CAST(pmod(xxhash64(vec_id), down) AS int) AS b"))
    found = (asks.groupBy("part", "a", "b").cogroup(rows.groupBy("part", "a", "b"))
             .applyInPandas(_nearest(k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all vectors."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"))
    return search_nearest(vectors, vectors.where("vec_id % 100 = 0"))
