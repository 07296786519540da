"""Approximate nearest neighbour search using random projection forests.

Vectors are hash-partitioned into shards of a fixed target size, each with its own forest. As a result, every row is
indexed, each index fits in one task, duplicate vectors are spread across shards, and recall is independent of table
size.
"""

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lapledger.llm.arrays import Lists
from lapledger.llm.columns import configure_workers
from lapledger.operators.ordering import top_k


@dataclass(frozen=True)
class ForestSettings:
    """Search settings. Increase `trees` or `candidates` (distinct rows reranked per query and shard) to raise recall."""

    trees: int = 32
    leaf_size: int = 40
    candidates: int = 4_000
    shard_size: int = 8_192
    block_size: int = 8_192
    seed: int = 0


class RandomProjectionForest:
    """Forest over matrix rows. Leaves hold row indices; split nodes hold a unit normal, an offset and two children."""

    def __init__(self, vectors: np.ndarray, settings: ForestSettings):
        self.vectors, self.settings = vectors, settings
        self._random = np.random.default_rng(settings.seed)
        self.nodes: list[np.ndarray | tuple[np.ndarray, float, int, int]] = []
        self.roots = [
            self._grow(np.arange(len(vectors))) for _ in range(settings.trees)
        ]

    def candidates(self, query: np.ndarray, min_candidates: int) -> np.ndarray:
        """Collect row indices from the best leaves across all trees until `min_candidates` distinct rows are found.

        All trees share one priority queue. A node's priority is the sum of squared margins over the ancestor
        hyperplanes where the query lies on the opposite side, so the search backtracks to the closest split in any tree.
        """
        seen = np.zeros(len(self.vectors), bool)
        num_seen = 0
        queue = [(0.0, root) for root in self.roots]
        while num_seen < min(min_candidates, len(seen)):
            penalty, node_idx = heapq.heappop(queue)
            while isinstance(node := self.nodes[node_idx], tuple):
                normal, offset, left, right = node
                margin = float(normal.dot(query)) - offset
                node_idx, far_child = (right, left) if margin > 0 else (left, right)
                heapq.heappush(queue, (penalty + margin * margin, far_child))
            num_seen += len(node) - np.count_nonzero(seen[node])
            seen[node] = True
        return np.flatnonzero(seen)

    def _grow(self, rows: np.ndarray) -> int:
        """Build a subtree by median split along the line through two random rows. Duplicates split lower ids left."""
        if len(rows) <= self.settings.leaf_size:
            self.nodes.append(rows)
            return len(self.nodes) - 1
        points = self.vectors[rows]
        first, second = self._random.integers(len(rows), size=2)
        normal = points[first] - points[second]
        if not 0 < normal.dot(normal) < math.inf:
            normal = self._random.standard_normal(len(normal))
        normal /= math.sqrt(normal.dot(normal))
        projections = np.einsum("ij,j->i", points, normal)
        order = np.argsort(projections, kind="stable")
        mid = len(rows) // 2
        offset = float(projections[order[mid - 1]] + projections[order[mid]]) / 2
        children = self._grow(rows[order[:mid]]), self._grow(rows[order[mid:]])
        self.nodes.append((normal, offset, *children))
        return len(self.nodes) - 1


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours: `query_id`, 1-based `rank`, `vec_id`, Euclidean `score`.

    Both inputs need an integer `key` column and a `vector` column. Each task processes one shard and one block of
    queries: it searches the shard's forest, then reranks the candidates by exact distance in double precision.

    A query never matches its own key, and ties are broken by the smaller key. Rows with a null key or a null, zero or
    non-finite vector are dropped. Rows are deduplicated by key, keeping the minimum vector. Only vectors of the same
    dimension are compared. Other columns are ignored, and an empty input produces an empty result.
    """
    index_df = _clean_vectors(vectors, key, vector)
    query_df = _clean_vectors(queries, key, vector)
    num_shards = max(math.ceil(vectors.count() / settings.shard_size), 1)
    num_blocks = max(math.ceil(queries.count() / settings.block_size), 1)

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        tile_exprs = (
            f"int(pmod(xxhash64(key), {num_buckets})) AS {bucket_col}",
            f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
        )
        tiled_df = df.selectExpr(
            "key", "vector", "size(vector) AS dimension", *tile_exprs
        )
        return tiled_df.repartition(
            num_shards * num_blocks, "shard", "block", "dimension"
        ).groupBy("shard", "block", "dimension")

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_tile(shard.sort_by("key"), block, k, settings)

    configure_workers(vectors.sparkSession)
    tiles = group_by_tile(index_df, "shard", num_shards, "block", num_blocks).cogroup(
        group_by_tile(query_df, "block", num_blocks, "shard", num_shards)
    )
    candidates_df = tiles.applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    top_k_df = top_k(candidates_df, ["query_id"], ["score", "vec_id"], k, "rank")
    return top_k_df.select("query_id", col("rank").cast("int"), "vec_id", "score")


def _clean_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    df = df.select(col(key).cast("long").alias("key"), col(vector).alias("vector"))
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = df.where(
        f"key IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )
    return valid_df.groupBy("key").agg(F.min("vector").alias("vector"))


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def _search_tile(
    shard: pa.Table, block: pa.Table, k: int, settings: ForestSettings
) -> pa.Table:
    keys = shard["key"].to_numpy()
    query_keys = block["key"].to_numpy()
    neighbours, scores = [], []
    if len(shard) and len(block):
        forest = RandomProjectionForest(_to_matrix(shard), settings)
        for query_key, query in zip(query_keys, _to_matrix(block)):
            candidates = forest.candidates(query, max(settings.candidates, k + 1))
            candidates = candidates[keys[candidates] != query_key]
            differences = forest.vectors[candidates]
            differences -= query
            distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
            nearest = np.argsort(distances, kind="stable")[:k]
            neighbours.append(keys[candidates[nearest]])
            scores.append(distances[nearest])
    matches = Lists.of(neighbours, np.int64)
    return pa.table(
        {
            "query_id": query_keys[matches.owners],
            "vec_id": matches.values,
            "score": Lists.of(scores, np.float64).values,
        }
    )
