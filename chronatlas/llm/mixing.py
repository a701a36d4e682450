"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded order, once per allowed epoch, and split into
blocks. The highest-quotient rule sets each source's block count, overall and per shard, so that
every shard has the same source proportions. Only counts are shuffled, never text.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, broadcast, col, explode, lit

from chronatlas.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from chronatlas.llm.documents import (
    materialize_for_join,
    map_texts,
    deduplicate_by_id,
    quoted,
    unique_column_name,
)
from chronatlas.llm.words import split_words
from chronatlas.plans.grouping import summarize
from chronatlas.plans.joins import join_on, lookup
from chronatlas.plans.scratch import store

MAX_SOURCES = 100_000
_DOCS_PER_RUN = 1 << 16
_MIN_RUNS = 1024
_BLOCKS_PER_SOURCE = 1000

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


class Mix(NamedTuple):
    """A sampling plan for a data mix.

    ``documents`` has ``doc_id``, ``size``, the ``source_size`` and ``target`` of its source, and
    ``taken``, the sampled word count including repeats. ``quotas`` has ``n_blocks`` per ``shard``
    and ``source``. ``pieces`` lists the word spans in each block: ``shard``, ``source``,
    ``block``, ``doc_id``, ``epoch``, ``first_word`` and ``n_words``.
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame
    block_words: int


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    percent: float = 100,
    max_epochs: int = 3,
    block_words: int = 1024,
    blocks_per_shard: int = 1 << 14,
    seed: int = 0,
) -> Mix:
    """Allocate ``percent`` of all words across sources by weight, and select the spans to sample.

    ``weights`` is a mapping from source to weight (default 0), or a callable that receives the
    sources in code point order, null last. No source or document is sampled more than
    ``max_epochs`` times; the excess is redistributed to other sources. Blocks are smaller than
    ``block_words`` if the average source would get fewer than 1,000 blocks. Each source's
    allocation is within one block of its target.

    Words are split on ASCII whitespace; null or blank text has no words and is never sampled. Null
    is a valid source. Rows are deduplicated by ``doc_id``, rows with a null id are dropped, other
    columns are ignored, and empty input gives empty results. The plan is deterministic for the same
    rows and ``seed``. Raises ``ValueError`` if there are more than ``MAX_SOURCES`` sources.
    """
    spark = docs.sparkSession
    doc_sizes = store(
        map_texts(
            deduplicate_by_id(docs.select("doc_id", "text", "source")),
            lambda texts: [np.diff(split_words(texts).bounds)],
            "size long",
            ["doc_id", "source"],
        )
    )
    totals = (
        summarize(doc_sizes, ["source"], "sum(size)", "count(*)")
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources; group them first")
    totals.sort(key=lambda row: (row.source is None, row.source))
    names, source_sizes, doc_counts = ([row[n] for row in totals] for n in range(3))
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    if min(source_weights, default=0) < 0:
        raise ValueError("weights must not be negative")

    caps = [max_epochs * size for size in source_sizes]
    budget = Fraction(percent) / 100 * sum(source_sizes)
    targets = allocate_capped_shares(budget, list(map(Fraction, source_weights)), caps)
    block_words = max(
        min(block_words, budget // (_BLOCKS_PER_SOURCE * len(names) or 1)), 1
    )
    n_blocks = _allocate_source_blocks(targets, caps, block_words)
    n_words = [min(count * block_words, cap) for count, cap in zip(n_blocks, caps)]
    source_columns = {
        "source": pa.array(names, pa.string()),
        "source_no": pa.array(range(len(names)), pa.int64()),
        "source_size": pa.array(source_sizes, pa.int64()),
        "target": pa.array(map(float, targets), pa.float64()),
        "quota": pa.array(n_words, pa.int64()),
    }
    sources = broadcast(spark.createDataFrame(pa.table(source_columns)))
    doc_offsets = lookup(
        _assign_word_offsets(doc_sizes, max(doc_counts, default=0), seed),
        sources,
        ["source"],
    )

    quotas = _compute_shard_quotas(spark, n_blocks, blocks_per_shard).join(
        sources, "source_no"
    )
    blocks = quotas.selectExpr(
        "shard",
        "source_no",
        "explode(sequence(first_block, first_block + n_blocks - 1)) AS block",
    )
    spans = join_on(
        _split_into_block_spans(doc_offsets, max_epochs, block_words),
        blocks,
        ["source_no", "block"],
    )
    sampled_counts = summarize(spans, ["doc_id"], "sum(n_words) AS taken")
    documents = lookup(
        join_on(doc_sizes, sampled_counts, ["doc_id"], "left"), sources, ["source"]
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "source",
    )
    return Mix(
        documents,
        quotas.select("shard", "source", "n_blocks"),
        spans.select(
            "shard", "source", "block", "doc_id", "epoch", "first_word", "n_words"
        ),
        block_words,
    )


def apply_mix(docs: DataFrame, mix: Mix) -> DataFrame:
    """Repeat each row of ``docs`` as often as ``mix`` samples it, keeping documents whole.

    At most one document per source is partially sampled; it is rounded to the nearest whole copy.
    """
    copies_col = unique_column_name(docs, "copies")
    copy_counts = mix.documents.filter("size > 0 AND 2 * taken >= size").selectExpr(
        "doc_id", f"int((2 * taken + size) DIV (2 * size)) AS {copies_col}"
    )
    sampled = deduplicate_by_id(docs).join(materialize_for_join(copy_counts), "doc_id")
    repeated = sampled.withColumn(
        copies_col, explode(array_repeat(lit(0), col(copies_col)))
    )
    return repeated.select(*map(quoted, docs.columns))


def _allocate_source_blocks(
    targets: list[Fraction], caps: list[int], block_words: int
) -> list[int]:
    """Allocate blocks per source. A capped source uses all its blocks; the last may be partial."""
    uncapped_targets = [
        target if target < cap else 0 for target, cap in zip(targets, caps)
    ]
    allocations = allocate_sainte_lague(
        uncapped_targets, round(sum(uncapped_targets) / block_words)
    )
    block_limits = [math.ceil(Fraction(cap, block_words)) for cap in caps]
    return [
        min(allocated, limit) if target < cap else limit
        for allocated, limit, target, cap in zip(
            allocations, block_limits, targets, caps
        )
    ]


def _assign_word_offsets(
    doc_sizes: DataFrame, max_source_docs: int, seed: int
) -> DataFrame:
    """Add ``offset``, the number of words preceding each document in its source's seeded order.

    Documents are bucketed into runs by their leading hash bits and each run is summed separately,
    so no task processes an entire source. The number of runs does not affect the order.
    """
    prefix_bits = max(_MIN_RUNS - 1, max_source_docs // _DOCS_PER_RUN).bit_length()
    hashed = doc_sizes.selectExpr("*", f"xxhash64({seed}, doc_id) AS lot")
    hashed = hashed.selectExpr("*", f"shiftright(lot, {64 - prefix_bits}) AS run")
    run_offsets = summarize(hashed, ["run", "source"], "sum(size) AS size").selectExpr(
        "run",
        "source",
        "sum(size) OVER (PARTITION BY source ORDER BY run) - size AS run_offset",
    )
    local_offset_expr = "sum(size) OVER (PARTITION BY run, source ORDER BY lot, doc_id) - size AS in_run"
    with_offsets = lookup(
        hashed.selectExpr("*", local_offset_expr), run_offsets, ["run", "source"]
    )
    return with_offsets.selectExpr(*doc_sizes.columns, "run_offset + in_run AS offset")


def _compute_shard_quotas(
    spark: SparkSession, n_blocks: list[int], blocks_per_shard: int
) -> DataFrame:
    """Compute quotas as deltas of cumulative allocations, so rounding errors do not accumulate."""
    total_blocks = sum(n_blocks)
    column_names = ["shard", "source_no", "first_block", "n_blocks"]

    def allocate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            starts, ends = (
                np.array(
                    allocate_sainte_lague(
                        n_blocks, min(n_shards * blocks_per_shard, total_blocks)
                    )
                )
                for n_shards in (shard, shard + 1)
            )
            source_ids = np.flatnonzero(ends > starts)
            quota_columns = [
                source_ids,
                starts[source_ids],
                (ends - starts)[source_ids],
            ]
            yield pa.record_batch(
                [np.full(len(source_ids), shard), *quota_columns], column_names
            )

    shards = spark.range(-(-total_blocks // blocks_per_shard))
    return shards.mapInArrow(
        allocate_blocks, ", ".join(f"{name} long" for name in column_names)
    )


def _split_into_block_spans(
    doc_offsets: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    spans = (
        doc_offsets.selectExpr("*", f"explode(sequence(0, {max_epochs - 1})) AS epoch")
        .selectExpr("*", "epoch * source_size + offset AS low")
        .selectExpr("*", "least(low + size, quota) AS high")
        .filter("low < high")
    )
    block_expr = f"explode(sequence(low DIV {block_words}, (high - 1) DIV {block_words})) AS block"
    start_expr = f"greatest(low, block * {block_words})"
    end_expr = f"least(high, (block + 1) * {block_words})"
    return spans.selectExpr("*", block_expr).selectExpr(
        "*",
        f"{start_expr} - low AS first_word",
        f"{end_expr} - {start_expr} AS n_words",
    )
