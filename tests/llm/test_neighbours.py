import math

import numpy as np
import pytest

from chronatlas.llm import queries
from chronatlas.llm.neighbours import build_index, find_nearest_neighbours
from tests.helpers import load_table_rows, collect_rows
from tests.llm.corpus import with_conflicting_columns


def table(spark, pairs):
    return spark.createDataFrame(list(pairs), "vec_id long, embedding array<double>")


def recall(results, vectors, query_ids):
    """Return recall@5 against exact cosine search, also asserting scores and rank order."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        neighbours = sorted(
            (row for row in results if row["query_id"] == query_id),
            key=lambda r: r["rank"],
        )
        cosines = unit_vectors @ unit_vectors[query_id]
        cosines[query_id] = -np.inf
        assert [row["rank"] for row in neighbours] == [1, 2, 3, 4, 5]
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row["score"], row["vec_id"])
        )
        assert all(
            abs(row["score"] - cosines[row["vec_id"]]) < 1e-14 for row in neighbours
        )
        hits += sum(row["score"] > np.sort(cosines)[-5] - 1e-14 for row in neighbours)
    assert len(results) == 5 * len(query_ids)
    return hits / len(results)


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 20_000}])
def test_recall_with_one_third_of_vectors_in_dense_cluster(spark, sizes):
    vectors = np.random.default_rng(0).normal(0.3, 1, (3000, 40))
    vectors[::3] = vectors[0] + 0.05 * vectors[::3]
    df = table(spark, enumerate(vectors.tolist()))
    results = collect_rows(
        find_nearest_neighbours(build_index(df), df.filter("vec_id % 20 = 0"), **sizes)
    )
    assert recall(results, vectors, range(0, 3000, 20)) >= 0.98


def test_quantization_error_bound_holds_and_is_tight(spark):
    vectors = np.random.default_rng(1).normal(size=(500, 64))
    index = build_index(table(spark, enumerate(vectors.tolist())))
    codes = index.codes.toArrow().sort_by("vec_id").to_pydict()
    bits = np.unpackbits(np.frombuffer(b"".join(codes["code"]), np.uint8)).reshape(
        500, 256
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    residuals = unit_vectors - index.centre
    estimates = (
        residuals @ index.rotation @ (2.0 * bits - 1).T * codes["gain"] + codes["shift"]
    )
    errors = (
        estimates
        + (unit_vectors @ index.centre)[:, None]
        - unit_vectors @ unit_vectors.T
    )
    bounds = 3 * np.outer(np.linalg.norm(residuals, axis=1), codes["spread"])
    assert (np.abs(errors) <= bounds).mean() > 0.99
    assert bounds.max() < 0.2


def test_handles_edge_case_vectors_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [
        (3, [2.0, 0.0]),
        (1, [1e300, 0.0]),
        (2, [1e-300, 0.0]),
        *[(4, [0.0, 1.0])] * 2,
    ]
    df = table(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    df = with_conflicting_columns(df, "code", "score", "rank")
    results = sorted(find_nearest_neighbours(build_index(df), df).collect())
    assert {row.query_id for row in results} == {1, 2, 3, 4}
    assert results[6:] == [
        *[(3, 1, 1, 1.0), (3, 2, 2, 1.0), (3, 3, 4, 0.0)],
        *[(4, 1, 1, 0.0), (4, 2, 2, 0.0), (4, 3, 3, 0.0)],
    ]


@pytest.mark.parametrize("pairs", [[], [(0, [1.0, 2.0])]])
def test_empty_or_single_vector_input_has_no_neighbours(spark, pairs):
    df = table(spark, pairs)
    assert find_nearest_neighbours(build_index(df), df).collect() == []


def test_nearest_embeddings_query_recall(spark, data_dir):
    rows = sorted(
        load_table_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    results = collect_rows(queries.nearest_embeddings(spark, data_dir))
    vectors = np.array([row["embedding"] for row in rows])
    assert recall(results, vectors, range(0, len(rows), 50)) >= 0.95
