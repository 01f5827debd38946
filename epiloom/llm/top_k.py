"""Exact top-k inner-product search by no-random-access aggregation (Fagin, Lotem and Naor, 2003).

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of a query
block and a candidate block (a tile) is searched in one task. The task builds one candidate list per
dimension, sorted by descending magnitude, and scans the lists in lockstep. The values scanned so
far give each candidate a partial score, and the next value in each list bounds the remainder. A
query stops early once no other candidate can enter its top k. Only those k are scored in full and
emitted by the task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from epiloom.llm.tasks import expand_group_indices
from epiloom.operators.ranking import top_per_group

CANDIDATES_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 16_384

_QUERY_BATCH_SIZE = 128

# Integers below this limit are exact as doubles, which allow much faster matrix multiplication.
_MAX_EXACT_DOUBLE_INT = 2**53


def quantize_vectors(
    vectors: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Return `(id, vector)` with each component x quantized to floor(scale * x), stored as a double.

    Rows are dropped if the id or the vector is null, or if any component is null or not finite.
    """
    scaled = transform(vector_column, lambda x: x.cast("double") * scale)
    scaled_df = vectors.select(
        col(id_column).cast("long").alias("id"), scaled.alias("vector")
    )
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    floored = transform(
        "vector",
        lambda x: when(F.abs(x) < _MAX_EXACT_DOUBLE_INT, floor(x)).otherwise(x),
    )
    return scaled_df.filter(col("id").isNotNull() & is_finite).withColumn(
        "vector", floored
    )


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return `(query_id, rank, id, score)` for each query's top k candidates, excluding its own id.

    Both inputs must come from `quantize_vectors`; extra columns are ignored. Ties go to the smaller
    id. Duplicate ids keep the lexicographically greatest vector, and shorter vectors are
    zero-padded. The result is empty if either input is. A score that overflows 64 bits raises an
    error. Block sizes do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    block_counts = {
        "query_block": queries.count() // queries_per_block + 1,
        "candidate_block": candidates.count() // candidates_per_block + 1,
    }

    def group_by_tile(df: DataFrame, partition_column: str):
        def assign_block(name: str) -> Column:
            if name == partition_column:
                return pmod(xxhash64("id"), lit(block_counts[name]))
            return explode(sequence(lit(0).cast("long"), lit(block_counts[name] - 1)))

        deduped = df.groupBy("id").agg(F.max("vector").alias("vector"))
        return deduped.select(
            "*", *(assign_block(name).alias(name) for name in block_counts)
        ).groupBy(*block_counts)

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, candidate_table, k)

    tiles = group_by_tile(queries, "query_block").cogroup(
        group_by_tile(candidates, "candidate_block")
    )
    tile_results = tiles.applyInArrow(search, "query_id long, id long, score long")
    top_matches = top_per_group(
        tile_results, ["query_id"], [desc("score"), "id"], k, "rank"
    )
    return top_matches.select("query_id", "rank", "id", "score")


class SortedLists:
    """A candidate block stored as one list per dimension, sorted by descending magnitude."""

    def __init__(self, vectors: np.ndarray):
        self.length, self._dimensions = vectors.shape
        self._candidates = np.argsort(-np.abs(vectors), axis=0, kind="stable")
        self._values = np.take_along_axis(vectors, self._candidates, axis=0)

    def leaders(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top-k candidate indices and scan depth. Ties go to the lower index.

        Each iteration scans half of the remaining entries, then checks the score bounds.
        """
        shape = (self._dimensions, self.length)
        size = self.length
        seen_values = np.zeros(shape, queries.dtype)
        unseen_mask = np.ones(shape, queries.dtype)
        # Scale scores by the block size to leave room for the tie-breaker in the lowest digits.
        weights = queries * size
        tie_break = np.arange(size)[::-1]
        top_indices = np.empty((len(queries), k), int)
        depths = np.empty(len(queries), int)
        active = np.arange(len(queries))
        depth = 0
        dimensions = np.arange(self._dimensions)
        while len(active):
            step = slice(depth, depth := depth + (size - depth + 1) // 2)
            seen_values[dimensions, self._candidates[step]] = self._values[step]
            unseen_mask[dimensions, self._candidates[step]] = 0
            frontier = np.abs(self._values[depth]) if depth < size else 0

            partial_scores = weights[active] @ seen_values + tie_break
            error_bounds = (np.abs(weights[active]) * frontier) @ unseen_mask
            threshold = np.partition(partial_scores - error_bounds, size - k, axis=1)[
                :, [size - k]
            ]
            may_qualify = partial_scores + error_bounds >= threshold
            done = np.count_nonzero(may_qualify, axis=1) == k
            top_indices[active[done]] = np.nonzero(may_qualify[done])[1].reshape(-1, k)
            depths[active[done]] = depth
            active = active[~done]
        return top_indices, depths


def _search_tile(query_table: pa.Table, candidate_table: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if query_table.num_rows and candidate_table.num_rows:
        candidate_table = candidate_table.sort_by("id")
        query_ids = query_table["id"].to_numpy()
        candidate_ids = candidate_table["id"].to_numpy()
        queries, candidates = _to_matrices(query_table, candidate_table)
        sorted_lists = SortedLists(candidates)
        # Fetch one extra candidate in case the query matches itself.
        limit = min(k + 1, sorted_lists.length)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            top_indices, _ = sorted_lists.leaders(queries[batch], limit)
            scores = (
                (candidates[top_indices] * queries[batch, None, :])
                .sum(axis=2)
                .astype(np.int64)
            )
            matches = np.stack(
                [
                    query_ids[batch].repeat(limit),
                    candidate_ids[top_indices].ravel(),
                    scores.ravel(),
                ]
            )
            results.append(matches[:, matches[0] != matches[1]])
    return pa.table(
        list(np.ascontiguousarray(np.hstack(results))), ["query_id", "id", "score"]
    )


def _to_matrices(query_table: pa.Table, candidate_table: pa.Table) -> list[np.ndarray]:
    """Return query and candidate matrices, as doubles if all bounds stay exact, else Python ints."""
    vectors = pa.concat_arrays(
        [*query_table["vector"].chunks, *candidate_table["vector"].chunks]
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)))
    matrix[expand_group_indices(lengths)] = vectors.flatten().to_numpy()
    max_magnitude = int(np.abs(matrix).max())
    if (
        max_magnitude**2 * matrix.shape[1] + 1
    ) * candidate_table.num_rows >= _MAX_EXACT_DOUBLE_INT:
        matrix = np.frompyfunc(int, 1, 1)(matrix)
    return np.split(matrix, [query_table.num_rows])
