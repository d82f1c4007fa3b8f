"""Approximate nearest neighbours with robust-pruned graphs.

Distinct vectors are dealt into shards.  Each shard gets a directed graph: a
greedy search from a central vector proposes neighbours for every vector, and
relaxed pruning keeps those that no kept neighbour covers, so that edges point
in many directions.  A query runs a beam search in every shard; what the beams
find is ranked by the exact inner product of the original vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webweave.session import new_work_dir, write_table
from webweave.sources.tables import table_path

SHARD_VECTORS = 4000
QUERY_BLOCK = 20_000
DEGREE = 24
BUILD_BEAM = 48
SEARCH_BEAM = 96
RELAXATION = 1.2
BATCH = 512


def _lifted(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more component that makes them equally long.

    The nearest of these to a query is the vector with the largest product."""
    squares = (vectors**2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))]).astype(np.float32)


def beam_search(points: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, beam: int) -> np.ndarray:
    """Up to ``beam`` points near each query, nearest first, or -1; all queries advance together."""
    count = len(queries)
    length = (points**2).sum(axis=1)
    found = np.full((count, beam), -1)
    distance = np.full((count, beam), np.inf, dtype=np.float32)
    visited = np.ones((count, beam), dtype=bool)
    found[:, 0], distance[:, 0], visited[:, 0] = start, length[start] - 2 * queries @ points[start], False
    active = np.arange(count)
    while len(active):
        at = np.argmin(np.where(visited[active], np.inf, distance[active]), axis=1)
        visited[active, at] = True
        near = graph[found[active, at]]
        away = length[near] - 2 * np.einsum("qnd,qd->qn", points[near], queries[active])
        known = (near[:, :, None] == found[active][:, None, :]).any(axis=2)
        away[known | (near < 0)] = np.inf
        all_found = np.concatenate([found[active], near], axis=1)
        all_distance = np.concatenate([distance[active], away], axis=1)
        all_visited = np.concatenate([visited[active], np.isinf(away)], axis=1)
        order = np.argsort(all_distance, axis=1, kind="stable")[:, :beam]
        found[active] = np.take_along_axis(all_found, order, axis=1)
        distance[active] = np.take_along_axis(all_distance, order, axis=1)
        visited[active] = np.take_along_axis(all_visited, order, axis=1)
        active = active[~visited[active].all(axis=1)]
    return np.where(np.isinf(distance), -1, found)


def _prune(points: np.ndarray, of: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """``DEGREE`` diverse neighbours for each point in ``of``.

    The nearest candidate stays and removes every other one that lies nearer to
    it, by the relaxation factor, than to the point itself; and so on."""
    vectors = points[candidates]
    away = ((vectors - points[of][:, None]) ** 2).sum(axis=2)
    repeated = np.zeros(candidates.shape, dtype=bool)
    order = np.argsort(candidates, axis=1, kind="stable")
    ordered = np.take_along_axis(candidates, order, axis=1)
    np.put_along_axis(repeated[:, :], order[:, 1:], ordered[:, 1:] == ordered[:, :-1], axis=1)
    left = np.where((candidates < 0) | (candidates == of[:, None]) | repeated, np.inf, away)
    kept = np.full((len(of), DEGREE), -1)
    rows = np.arange(len(of))
    for k in range(DEGREE):
        best = np.argmin(left, axis=1)
        some = np.isfinite(left[rows, best])
        if not some.any():
            break
        kept[some, k] = candidates[rows[some], best[some]]
        between = ((vectors - vectors[rows, best][:, None]) ** 2).sum(axis=2)
        left[RELAXATION**2 * between <= away] = np.inf
        left[rows, best] = np.inf
    return kept


def build_graph(points: np.ndarray) -> tuple[np.ndarray, int]:
    """Neighbours of every point (-1 for none) and the point where searches start."""
    count = len(points)
    chance = np.random.default_rng(7)
    graph = chance.integers(0, count, (count, DEGREE))
    start = int(np.argmin(((points - points.mean(axis=0)) ** 2).sum(axis=1)))
    for batch in np.array_split(chance.permutation(count), -(-count // BATCH)):
        near = beam_search(points, graph, start, points[batch], BUILD_BEAM)
        graph[batch] = _prune(points, batch, np.concatenate([near, graph[batch]], axis=1))
        # Each new neighbour gets an edge back; its list is pruned again.
        source, target = np.repeat(batch, DEGREE), graph[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        touched, first = np.unique(target, return_index=True)
        rank = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        back = np.full((len(touched), DEGREE), -1)
        fits = rank < DEGREE
        back[np.searchsorted(touched, target[fits]), rank[fits]] = source[fits]
        for part in np.array_split(np.arange(len(touched)), -(-len(touched) // BATCH)):
            graph[touched[part]] = _prune(
                points, touched[part], np.concatenate([graph[touched[part]], back[part]], axis=1)
            )
    return graph, start


def _index_shard(rows: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(rows["vector"]).astype(np.float64)
    graph, start = build_graph(_lifted(vectors))
    return pd.DataFrame(
        {
            "shard": [rows["shard"].iloc[0]], "size": [vectors.shape[1]], "start": [start],
            "vectors": [vectors.tobytes()], "graph": [graph.astype(np.int32).tobytes()],
            "ids": [np.concatenate(rows["ids"]).astype(np.int64).tobytes()],
            "counts": [np.array([len(i) for i in rows["ids"]], dtype=np.int64).tobytes()],
        }
    )


def _search_shard(index: pd.DataFrame, queries: pd.DataFrame, nearest: int) -> pd.DataFrame:
    out = []
    if len(index) and len(queries):
        row = index.iloc[0]
        vectors = np.frombuffer(row["vectors"]).reshape(-1, row["size"])
        graph = np.frombuffer(row["graph"], np.int32).reshape(len(vectors), DEGREE)
        ids, counts = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["counts"], np.int64)
        first = np.cumsum(counts) - counts
        points = _lifted(vectors)
        for at in range(0, len(queries), BATCH):
            part = queries.iloc[at : at + BATCH]
            wanted = np.stack(part["vector"]).astype(np.float64)
            lifted = np.column_stack([wanted, np.zeros(len(wanted))]).astype(np.float32)
            found = beam_search(points, graph, int(row["start"]), lifted, max(SEARCH_BEAM, 2 * nearest))
            for query_id, vector, near in zip(part["query_id"], wanted, found):
                near = near[near >= 0]
                scores = (vectors[near] * vector).sum(axis=1)
                members = np.concatenate([ids[first[n] : first[n] + counts[n]] for n in near])
                scores = np.repeat(scores, counts[near])
                own = members != query_id
                members, scores = members[own], scores[own]
                best = np.lexsort((members, -scores))[:nearest]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": members[best], "score": scores[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, nearest: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``nearest`` rows found for each query row.

    Nearness is the inner product in double precision, ties go to the smaller
    id, and a row is no neighbour of itself.  Rows without an id and vectors that
    are null, zero or hold a null or non-finite component take no part; vectors
    of different lengths never meet.  Equal vectors are one point of a graph
    with their ``nearest + 1`` smallest ids, all that an answer can need.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "neighbours")

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        # Adding zero turns -0.0 into 0.0, so that equal vectors are equal keys.
        df = df.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
        return df.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))

    same = Window.partitionBy("vector").orderBy("id")
    points = usable(vectors).withColumn("place", F.row_number().over(same)).where(F.col("place") <= nearest + 1)
    points = write_table(points.groupBy("vector").agg(F.collect_list("id").alias("ids")), f"{folder}/points")
    sizes = points.groupBy(F.size("vector").alias("size")).count().collect()
    shards = {r["size"]: -(-r["count"] // SHARD_VECTORS) for r in sizes}
    if not shards:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    parts = spark.createDataFrame(list(shards.items()), "size int, shards long")
    dealt = points.withColumn("size", F.size("vector")).join(F.broadcast(parts), "size")
    dealt = dealt.withColumn("shard", F.concat_ws("-", "size", F.pmod(F.xxhash64("vector"), "shards")))
    index = dealt.select("shard", "vector", "ids").groupBy("shard").applyInPandas(
        _index_shard,
        "shard string, size int, start int, vectors binary, graph binary, ids binary, counts binary",
    )
    index = write_table(index, f"{folder}/index")

    asked = usable(queries).select(F.col("id").alias("query_id"), "vector", F.size("vector").alias("size"))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
    asked = asked.join(F.broadcast(parts), "size").withColumn("part", F.explode(F.expr("sequence(0L, shards - 1)")))
    asked = asked.select("query_id", "vector", "block", F.concat_ws("-", "size", "part").alias("shard"))
    index = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = index.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(
        lambda i, q: _search_shard(i, q, nearest), "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth row of the folder's table."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_vectors(embeddings, embeddings.where("vec_id % 20 = 0"))
