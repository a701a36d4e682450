"""Cosine nearest-neighbour search using randomly rotated one-bit codes (Gao and Long, 2024).

Each vector is L2-normalized, mean-centred, randomly rotated and quantized to the signs of its
components. Three correction factors turn the inner product with those signs into an unbiased
estimate with a known error bound. Only vectors whose upper bound reaches a query's k-th best cosine
similarity are reranked exactly.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chronatlas.llm import arrays
from chronatlas.plans.grouping import summarize
from chronatlas.plans.tasks import across_cluster, get_task_slots

CODE_BITS = 256
BLOCK_BYTES = 32 << 20
_ESTIMATES_PER_BATCH = 1 << 20
_IS_VALID_VECTOR = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> abs(x) < double('infinity'))"""


class BitIndex(NamedTuple):
    """Valid vectors with their binary codes, correction factors and shared transformation."""

    codes: DataFrame
    n_vectors: int
    centre: np.ndarray
    rotation: np.ndarray


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` (as doubles) for finite, non-zero vectors with an id."""
    return vectors.selectExpr(
        "CAST(vec_id AS long) AS vec_id",
        "CAST(embedding AS array<double>) AS embedding",
    ).filter(_IS_VALID_VECTOR)


def build_index(
    vectors: DataFrame, code_bits: int = CODE_BITS, seed: int = 0
) -> BitIndex:
    """Quantize each vector to ``code_bits`` bits, with a minimum of one bit per dimension.

    Vectors are dropped if they are null, empty or zero, have a null or non-finite component, lack
    an id, or do not have the most common dimension. Other columns are ignored.
    """
    vectors = filter_valid_vectors(vectors)
    dim_counts = summarize(vectors, ["size(embedding) AS length"], "count(*) AS n")
    dim, n_vectors = dim_counts.orderBy(["n", "length"], ascending=False).first() or (
        1,
        0,
    )
    vectors = vectors.filter(f"size(embedding) = {dim}")
    centroid = _mean_direction(vectors, dim, n_vectors)
    n_bits = 8 * -(-max(code_bits, dim) // 8)
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(n_bits, dim)))[0].T

    def encode(batches):
        for batch in batches:
            residuals = (
                _normalize_rows(_to_scaled_matrix(batch["embedding"], dim)) - centroid
            )
            rotated = residuals @ rotation
            norms = np.linalg.norm(residuals, axis=1)
            scale = np.square(norms) / np.maximum(np.abs(rotated).sum(axis=1), 1e-300)
            std_error = np.sqrt(
                np.maximum(n_bits * scale**2 - norms**2, 0) / (n_bits - 1)
            )
            packed = np.packbits(rotated > 0, axis=1)
            code = arrays.to_binary_array(
                packed.ravel(), np.arange(len(batch) + 1) * packed.shape[1]
            )
            code_columns = {
                "code": code,
                "gain": scale,
                "shift": residuals @ centroid,
                "spread": std_error,
            }
            yield pa.record_batch(
                dict(zip(batch.schema.names, batch.columns)) | code_columns
            )

    schema = "vec_id long, embedding array<double>, code binary, "
    codes = vectors.mapInArrow(
        encode, schema + "gain double, shift double, spread double"
    )
    return BitIndex(codes, n_vectors, centroid, rotation)


def find_nearest_neighbours(
    index: BitIndex,
    queries: DataFrame,
    k: int = 5,
    z_score: float = 3.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the top ``k`` neighbours per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Scores are exact. Self-matches are excluded, ties go to the smaller id, and duplicate ids keep
    only their best score. Queries that fail the index's validation return no rows, as do all
    queries against an empty index. The error bound is ``z_score`` standard deviations wide.

    Each pair of query and code blocks is searched in its own task, which emits at most ``k`` rows
    per query. Blocks are assigned by id hash, so duplicate embeddings do not cause skew.
    """
    centroid, rotation = index.centre, index.rotation
    queries = filter_valid_vectors(queries).filter(f"size(embedding) = {len(centroid)}")
    block_rows = max(
        block_bytes // (8 * len(centroid) + rotation.shape[1] // 8 + 32), 1
    )
    n_query_blocks = queries.count() // block_rows + 1
    n_code_blocks = max(
        index.n_vectors // block_rows + 1,
        min(
            2 * get_task_slots(queries.sparkSession) // n_query_blocks,
            index.n_vectors // 1024,
        ),
    )

    def group_by_tile(
        df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
    ):
        replicated = df.selectExpr(
            "*",
            f"pmod(xxhash64(vec_id), {n_blocks}) AS {block_col}",
            f"explode(sequence(0L, {n_replicas - 1})) AS {replica_col}",
        )
        tile_keys = "query_block", "code_block"
        return across_cluster(replicated, *tile_keys).groupBy(*tile_keys)

    def search(query_block: pa.Table, code_block: pa.Table) -> pa.Table:
        return _search_tile(query_block, code_block, centroid, rotation, k, z_score)

    candidates = (
        group_by_tile(
            queries, "query_block", n_query_blocks, "code_block", n_code_blocks
        )
        .cogroup(
            group_by_tile(
                index.codes, "code_block", n_code_blocks, "query_block", n_query_blocks
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return candidates.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _to_scaled_matrix(column: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors as rows, scaled by powers of two to avoid overflow while preserving cosines."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    matrix = column.flatten().to_numpy().reshape(-1, dim)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _mean_direction(vectors: DataFrame, dim: int, n_vectors: int) -> np.ndarray:
    """Average the unit vectors in fixed point (1e-6), so summation order has no effect."""

    def sum_partition(batches):
        total = np.zeros(dim, np.int64)
        for batch in batches:
            unit_vectors = _normalize_rows(_to_scaled_matrix(batch["embedding"], dim))
            total += np.rint(1e6 * unit_vectors).astype(np.int64).sum(axis=0)
        yield pa.record_batch({"axis": np.arange(dim), "total": total})

    totals = summarize(
        vectors.mapInArrow(sum_partition, "axis long, total long"),
        ["axis"],
        "sum(total)",
    )
    vector_sum = np.array([total for _, total in sorted(totals.collect())] or [0])
    return vector_sum / (1e6 * max(n_vectors, 1))


def _search_tile(
    queries: pa.Table,
    codes: pa.Table,
    centroid: np.ndarray,
    rotation: np.ndarray,
    k: int,
    z_score: float,
) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = codes["vec_id"].to_numpy()
    query_matrix, index_matrix = (
        _to_scaled_matrix(table["embedding"], len(centroid))
        for table in (queries, codes)
    )
    query_norms, index_norms = (
        np.sqrt(np.square(rows).sum(axis=1)) for rows in (query_matrix, index_matrix)
    )
    residuals = _normalize_rows(query_matrix) - centroid
    rotated = (residuals @ rotation).astype(np.float32)
    bound_width = z_score * np.linalg.norm(residuals, axis=1)
    centroid_dot = _normalize_rows(query_matrix) @ centroid
    packed = arrays.from_binary_array(codes["code"], np.uint8)[0].reshape(
        -1, rotation.shape[1] // 8
    )
    scale, shift, std_error = (
        codes[name].to_numpy().astype(np.float32)
        for name in ("gain", "shift", "spread")
    )

    def rerank(top_k: tuple, query_idx: np.ndarray, row_idx: np.ndarray) -> tuple:
        dot_products = [
            (query_matrix[query_idx[chunk]] * index_matrix[row_idx[chunk]]).sum(axis=1)
            for chunk in _parts(len(query_idx), _ESTIMATES_PER_BATCH // len(centroid))
        ]
        score = np.concatenate([np.empty(0), *dot_products]) / (
            query_norms[query_idx] * index_norms[row_idx]
        )
        return _top(
            *map(np.concatenate, zip(top_k, (query_idx, vec_ids[row_idx], score))), k
        )

    empty_result = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    results = [empty_result]
    for query_batch in _parts(len(query_ids), 512):
        top_k = empty_result
        for rows in _parts(len(vec_ids), _ESTIMATES_PER_BATCH // 512):
            signs = np.unpackbits(packed[rows], axis=1).astype(np.float32) * 2 - 1
            upper_bound = (rotated[query_batch] @ signs.T) * scale[rows] + shift[rows]
            upper_bound += np.outer(
                bound_width[query_batch].astype(np.float32), std_error[rows]
            )
            upper_bound[query_ids[query_batch, None] == vec_ids[rows]] = -np.inf
            if top_k is empty_result:
                candidates = np.argsort(-upper_bound, axis=1)[:, : 2 * k]
                query_idx, rank = np.nonzero(
                    np.take_along_axis(upper_bound, candidates, 1) > -np.inf
                )
                top_k = rerank(
                    top_k, query_batch[query_idx], rows[candidates[query_idx, rank]]
                )
            threshold = (
                _kth_scores(top_k, query_batch, k) - centroid_dot[query_batch] - 1e-5
            )
            query_idx, row_idx = np.nonzero(upper_bound > threshold[:, None])
            top_k = rerank(top_k, query_batch[query_idx], rows[row_idx])
        results.append(top_k)
    query_idx, vec_id, score = map(np.concatenate, zip(*results))
    return pa.table(
        list(_top(query_ids[query_idx], vec_id, score, k)),
        ["query_id", "vec_id", "score"],
    )


def _parts(count: int, chunk_size: int) -> list[np.ndarray]:
    return [
        np.arange(start, min(start + chunk_size, count))
        for start in range(0, count, max(chunk_size, 1))
    ]


def _top(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> tuple:
    """Return the top ``k`` distinct ids per query, ordered by query and rank."""
    order = np.lexsort((-score, vec_id, query))
    order = order[arrays.run_bounds(query[order], vec_id[order])[:-1]]
    order = order[np.lexsort((-score[order], query[order]))]
    order = order[arrays.ranges(0, np.diff(arrays.run_bounds(query[order]))) < k]
    return query[order], vec_id[order], score[order]


def _kth_scores(top_k: tuple, queries: np.ndarray, k: int) -> np.ndarray:
    query_idx, _, score = top_k
    kth_idx = np.searchsorted(query_idx, queries) + k - 1
    has_k_results = kth_idx < np.searchsorted(query_idx, queries, "right")
    scores = np.full(len(queries), -np.inf)
    scores[has_k_results] = score[kth_idx[has_k_results]]
    return scores
