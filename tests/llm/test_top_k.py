import math

import duckdb
import numpy as np
import pyarrow as pa

from epiloom.expectations import build_expected_sql
from epiloom.llm import queries
from epiloom.llm.top_k import SortedLists, quantize_vectors, top_k_inner_products
from tests.comparing import assert_tables_equal, collect_tuples
from tests.llm.corpus import make_arrow_table

VECTORS_SCHEMA = pa.schema(
    {"n": pa.int64(), "v": pa.list_(pa.float64()), "id": pa.string()}
)


def search(spark, rows, k, **block_sizes):
    vectors = quantize_vectors(
        spark.createDataFrame(make_arrow_table(rows, VECTORS_SCHEMA)), "n", "v", scale=2
    )
    return sorted(
        collect_tuples(top_k_inner_products(vectors, vectors, k, **block_sizes))
    )


def brute_force_top_k(vectors: dict[int, list[float]], k: int) -> list[tuple]:
    def score(a: int, b: int) -> int:
        return sum(
            math.floor(2 * x) * math.floor(2 * y)
            for x, y in zip(vectors[a], vectors[b])
        )

    return [
        (query, rank, candidate, -negated_score)
        for query in sorted(vectors)
        for rank, (negated_score, candidate) in enumerate(
            sorted(
                (-score(query, candidate), candidate)
                for candidate in vectors
                if candidate != query
            )[:k],
            1,
        )
    ]


def test_blockwise_search_matches_brute_force_on_ties_and_edge_cases(spark):
    values = np.random.default_rng(1).uniform(-1.2, 1.2, (120, 5)).tolist()
    values += [values[0]] * 30 + [
        [],
        [0.0] * 5,
        [3.0],
        [2.0**29 + 0.5, -7.0],
        [2.0**29 + 1.5, 1.0],
    ]
    vectors = dict(enumerate(values, -20))
    invalid_rows = [
        *enumerate([None, [1.0, None], [math.nan], [-math.inf]], 900),
        (None, [9.0]),
    ]
    duplicate_id_rows = [(0, [-9.0] * 5), (1, vectors[1])]
    rows = [*vectors.items(), *invalid_rows, *duplicate_id_rows]
    actual = search(spark, rows, 4, candidates_per_block=40, queries_per_block=70)
    assert actual == brute_force_top_k(vectors, 4)


def test_handles_fewer_than_k_candidates(spark):
    assert search(spark, [(1, [1.0]), (2, [-1.0])], 5) == [(1, 1, 2, -4), (2, 1, 1, -4)]
    assert search(spark, [], 5) == []


def test_scan_terminates_early_once_top_k_is_determined():
    vectors = np.random.default_rng(2).integers(-5, 6, (1000, 8)).astype(float)
    vectors[[17, 400]] = 100
    top_indices, scan_depths = SortedLists(vectors).leaders(np.ones((1, 8)), k=2)
    assert top_indices.tolist() == [[17, 400]] and scan_depths[0] <= 500


def test_job_matches_expected_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = pa.table(connection.sql(build_expected_sql(queries.best_matches)))
    assert_tables_equal(queries.best_matches(spark, corpus_dir).toArrow(), expected)
