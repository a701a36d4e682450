import random
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pytest

from chronatlas.llm.documents import map_texts, cache_per_worker
from chronatlas.llm.word_cache import WordCache


def byte_sums(words):
    return np.array([sum(word) for word in words.to_pylist()], float)


@pytest.mark.parametrize("slots", [1, 7, 1 << 16])
def test_results_are_independent_of_cache_state(slots):
    rng = random.Random(3)
    cache = WordCache(byte_sums, slots)
    vocabulary = [rng.randbytes(rng.randrange(33)) for _ in range(200)]
    for size in (50, 0, 300, 1, 300):
        words = pa.array(rng.choices(vocabulary, k=size), pa.binary())
        assert cache(words).tolist() == byte_sums(words).tolist()


def test_cached_word_is_not_recomputed():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words.to_pylist()) or byte_sums(words)
    )
    cache(pa.array([b"one", b"two"]))
    cache(pa.array([b"two", b"three", b"one"]))
    assert cache_misses == [b"one", b"two", b"three"]


def test_worker_reuses_kernel_across_tasks(spark):
    def create_kernel():
        kernel_id = uuid4().hex
        return lambda texts: [[kernel_id] * len(texts)]

    n_tasks = 8 * spark.sparkContext.defaultParallelism
    docs = spark.range(n_tasks, numPartitions=n_tasks).selectExpr(
        "id AS doc_id", "'' AS text"
    )
    rows = map_texts(
        docs, cache_per_worker(spark, create_kernel), "kernel string"
    ).collect()
    assert len({row.kernel for row in rows}) < len(rows) == n_tasks
