"""An exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

1. Deduplication: documents with identical shingle sets are represented by the smallest id.
2. Prefix filter: shingles are ordered rarest first. Similar sets must share a prefix shingle, so
   only documents that do are compared. Shingles are grouped by the first document containing them,
   their *anchor*, which gives a few blocking keys per document instead of one per shingle.
3. Length filter: each anchor is split into bands by set size, since only sets in the same or
   adjacent bands can be similar. Each (anchor, band) *cell* is split into tiles of bounded size.
4. Bitmap filter: within a tile, the popcount of two bitmaps' XOR gives an upper bound on the
   overlap. The remaining candidate pairs are verified by intersecting their sorted arrays.

``similarity_join`` returns every link (similar pair). ``find_near_duplicate_groups`` skips pairs
that are already connected, so its cost is roughly linear in a group's size rather than quadratic.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from chronatlas.llm import arrays
from chronatlas.llm.documents import (
    compact_partitions,
    materialize_for_join,
    map_texts,
    deduplicate_by_id,
    quoted,
)
from chronatlas.llm.postings import HOT_KEY_THRESHOLD, Postings, map_shared_postings
from chronatlas.llm.words import hash_shingles, split_words
from chronatlas.plans.components import connected_components
from chronatlas.plans.grouping import summarize
from chronatlas.plans.joins import join_on, lookup
from chronatlas.plans.scratch import persist_with_metric, store
from chronatlas.plans.tasks import across_cluster

# Documents per block: small for the first pass that connects hot cells, large for the second pass.
BLOCK_DOCS = (64, 1024)
_CELL_KEYS = ["anchor", "band"]
_ASSIGNMENT_COLUMNS = [
    "doc_id",
    "n_shingles",
    "reach",
    "probes",
    "answers",
    "component_id",
]
# When sizing blocks, a long document counts as several short ones.
_DOC_COST_EXPR = "1 + n_shingles / 1000"
_BITS_PER_SHINGLE = 4


class SimilarityJoin(NamedTuple):
    """All links in a corpus. One ``leader`` represents all documents with the same shingle set."""

    members: DataFrame  # doc_id, n_shingles, leader
    pairs: DataFrame  # leaders a < b, similarity


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    block_docs: tuple[int, int] = BLOCK_DOCS,
    crowded: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest id in its component.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least
    ``min_percent``. Words are split on ASCII whitespace, with A-Z lowercased. Text with fewer than
    ``shingle_words`` words forms one shingle; null or blank text has none and matches nothing.
    Text is never truncated. Rows are deduplicated by ``doc_id``, null ids are dropped, other
    columns are ignored, and empty input yields no rows. ``block_docs`` and ``crowded`` (the hot key
    threshold) control task size and do not affect the result.
    """
    members, assignments, max_blocks, shingle_sets = _generate_candidates(
        docs, shingle_words, min_percent, block_docs[0], crowded
    )
    links = store(
        _compute_links(_build_diagonal_tiles(assignments), shingle_sets, min_percent)
    )
    components = _assign_component_ids(links)
    if max_blocks > 1:
        tiles = _build_remaining_tiles(
            assignments.filter("n_blocks > 1"), components, block_docs[1]
        )
        new_links, n_new_links = persist_with_metric(
            store, _compute_links(tiles, shingle_sets, min_percent), "count(*)"
        )
        if n_new_links:
            components = _assign_component_ids(new_links.union(components))
    labelled = lookup(
        members, components.withColumnRenamed("doc_id", "leader"), ["leader"], "left"
    )
    return labelled.selectExpr(
        "doc_id", "n_shingles", "coalesce(component_id, leader) AS component_id"
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns."""
    docs = deduplicate_by_id(docs)
    duplicates = find_near_duplicate_groups(docs, **options).filter(
        "doc_id != component_id"
    )
    deduplicated = docs.join(
        materialize_for_join(duplicates.select("doc_id")), "doc_id", "anti"
    )
    return deduplicated.select(*map(quoted, docs.columns))


def similarity_join(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    block_docs: int = BLOCK_DOCS[1],
    crowded: int = HOT_KEY_THRESHOLD,
) -> SimilarityJoin:
    """Return each link between distinct shingle sets once, with its exact Jaccard ``similarity``.

    Matching and edge cases follow ``find_near_duplicate_groups``; a document with no words is the
    leader of a singleton group. Exact duplicates add no pairs, but m distinct near-duplicates
    produce up to m(m-1)/2, which are computed in tiles of ``block_docs`` by ``block_docs``.
    """
    members, assignments, _, shingle_sets = _generate_candidates(
        docs, shingle_words, min_percent, block_docs, crowded
    )
    # Deduplicate, since the same pair can be found under several anchors.
    pairs = _compute_links(
        _build_all_tiles(assignments), shingle_sets, min_percent, spanning=False
    ).distinct()
    return SimilarityJoin(members, store(pairs))


def count_links(join: SimilarityJoin) -> DataFrame:
    """Count the other documents similar to each one (``n_links``), including exact duplicates."""
    group_sizes = summarize(join.members, ["leader"], "count(*) AS n")
    directed_links = join.pairs.selectExpr("stack(2, a, b, b, a) AS (own, leader)")
    neighbour_counts = lookup(directed_links, group_sizes, ["leader"]).selectExpr(
        "own AS leader", "n"
    )
    duplicate_counts = group_sizes.selectExpr("leader", "n - 1")
    totals = summarize(
        neighbour_counts.union(duplicate_counts), ["leader"], "sum(n) AS n_links"
    )
    return lookup(join.members, totals, ["leader"]).select("doc_id", "n_links")


def _generate_candidates(
    docs: DataFrame, shingle_words: int, min_percent: int, block_docs: int, crowded: int
) -> tuple[DataFrame, DataFrame, int, DataFrame]:
    """Return the leader mapping, cell assignments, max blocks per cell and candidate shingles."""
    if not 0 < min_percent <= 100:
        raise ValueError(
            f"min_percent must be above 0 and at most 100, not {min_percent}"
        )
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    members, n_postings = _group_identical_sets(docs, shingle_words)
    leaders = members.filter("doc_id = leader AND n_shingles > 0").drop("leader")
    shared_counts = _count_shared_shingles(docs, shingle_words, n_postings, crowded)
    assignments, max_blocks = persist_with_metric(
        store,
        _assign_cells(shared_counts, leaders, min_percent, block_docs),
        "max(n_blocks)",
    )
    candidate_docs = docs.join(
        materialize_for_join(assignments.select("doc_id").distinct()), "doc_id", "semi"
    )
    shingle_sets = store(
        map_texts(
            candidate_docs,
            lambda texts: [
                arrays.to_binary_array(*_build_shingle_sets(texts, shingle_words))
            ],
            "shingles binary",
        )
    )
    return members, assignments, max_blocks, shingle_sets


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return arrays.distinct_in_rows(
        *hash_shingles(words.hashes(), words.bounds, shingle_words)
    )


def _group_identical_sets(docs: DataFrame, shingle_words: int) -> tuple[DataFrame, int]:
    """Return each document's ``n_shingles`` and ``leader``, and the total shingle count."""

    def compute_sizes_and_digests(texts: pa.Array) -> list:
        values, bounds = _build_shingle_sets(texts, shingle_words)
        shingle_sets = np.split(values, bounds[1:-1])
        return [np.diff(bounds), list(map(xxhash.xxh3_128_digest, shingle_sets))]

    digests = compact_partitions(
        map_texts(docs, compute_sizes_and_digests, "n_shingles long, digest binary")
    )
    digests, n_postings = persist_with_metric(store, digests, "sum(n_shingles)")
    leaders = summarize(
        digests.filter("n_shingles > 0"), ["digest"], "min(doc_id) AS leader"
    )
    members = lookup(digests, leaders, ["digest"], "left")
    return (
        members.selectExpr(
            "doc_id", "n_shingles", "coalesce(leader, doc_id) AS leader"
        ),
        n_postings,
    )


def _count_shared_shingles(
    docs: DataFrame, shingle_words: int, n_postings: int, crowded: int
) -> DataFrame:
    """Count each document's shared shingles by ``frequency`` bucket and ``anchor``."""

    def build_postings(batch: pa.RecordBatch) -> Postings:
        values, bounds = _build_shingle_sets(batch["text"], shingle_words)
        return {
            "key": values,
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), np.diff(bounds)),
        }

    def aggregate_postings(postings: Postings) -> pa.Table:
        frequency = np.frexp(postings["n_holders"])[1]
        group_keys = ["doc_id", "frequency", "anchor"]
        table = pa.table(
            [postings["doc_id"], frequency, postings["first_doc"]], group_keys
        )
        return table.group_by(group_keys, use_threads=False).aggregate(
            [([], "count_all")]
        )

    schema = "doc_id long, frequency int, anchor long, count_all long"
    return map_shared_postings(
        docs, build_postings, {}, aggregate_postings, schema, n_postings, crowded
    )


def _assign_cells(
    shared_counts: DataFrame, leaders: DataFrame, min_percent: int, block_docs: int
) -> DataFrame:
    """Assign each leader to the (anchor, size band) cells in which it must be compared.

    ``reach`` counts a document's shingles from the anchor's rarest one onward: an upper bound on
    its overlap with any candidate first matched at this anchor. ``probes`` is true if that bound
    allows a match with a larger document. Each document is also replicated to the band below, as a
    non-probing row, so that smaller documents can match it.
    """
    suffix_window = "PARTITION BY doc_id ORDER BY frequency DESC, anchor DESC"
    prefixes = (
        join_on(shared_counts, leaders, ["doc_id"])
        .selectExpr("*", f"sum(count_all) OVER ({suffix_window}) AS reach")
        .filter(f"100 * reach >= {min_percent} * n_shingles")
    )
    band_width = math.log(100.1 / min_percent)
    assignments = store(
        summarize(prefixes, ["doc_id", "n_shingles", "anchor"], "max(reach) AS reach")
    ).selectExpr("*", "explode(array(0, 1)) AS below")
    assignments = assignments.selectExpr(
        "* EXCEPT (below)",
        f"floor(ln(n_shingles) / {band_width}D) - below AS band",
        f"below = 0 AND {100 + min_percent} * reach >= {2 * min_percent} * n_shingles AS probes",
    )
    cells = summarize(
        assignments,
        _CELL_KEYS,
        "count(*) > 1 AND any(probes) AS has_pairs",
        f"ceil(sum(ceil({_DOC_COST_EXPR})) / {block_docs}) AS n_blocks",
    )
    return lookup(assignments, cells.filter("has_pairs").drop("has_pairs"), _CELL_KEYS)


def _build_diagonal_tiles(assignments: DataFrame) -> DataFrame:
    """Pair each block with itself. This covers small cells and connects most of a hot cell."""
    # Blocks overlap slightly so that their components merge.
    block_expr = "pmod(xxhash64(anchor, doc_id), n_blocks)"
    overlap_condition = "n_blocks > 1 AND pmod(xxhash64(doc_id, band), 8) = 0"
    blocks_expr = f"IF({overlap_condition}, array({block_expr}, pmod(xxhash64(doc_id), n_blocks)), array({block_expr}))"
    return assignments.selectExpr(
        "*",
        f"explode(array_distinct({blocks_expr})) AS probe_block",
        "0L AS partner_block",
        "true AS answers",
        "doc_id AS component_id",
    )


def _build_all_tiles(assignments: DataFrame) -> DataFrame:
    """Pair each block of a cell's probe documents with every block in that cell."""

    def replicate_to_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.selectExpr(
            "* EXCEPT (probes)",
            f"{side == 'probe'} AS probes",
            f"{side == 'partner'} AS answers",
            "doc_id AS component_id",
            f"pmod(xxhash64(anchor, doc_id), n_blocks) AS {side}_block",
            f"explode(sequence(0L, n_blocks - 1)) AS {other_side}_block",
        )

    probes = replicate_to_tiles(assignments.filter("probes"), "probe", "partner")
    return probes.unionByName(replicate_to_tiles(assignments, "partner", "probe"))


def _build_remaining_tiles(
    assignments: DataFrame, components: DataFrame, block_docs: int
) -> DataFrame:
    """Build all tiles for hot cells, except those entirely within a cell's largest component.

    That component is assigned its own blocks, which have negative ids.
    """
    assignments = lookup(assignments, components, ["doc_id"], "left")
    assignments = assignments.withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )
    component_costs = summarize(
        assignments,
        [*_CELL_KEYS, "component_id"],
        f"sum(IF(probes, ceil({_DOC_COST_EXPR}), 0)) AS probe",
        f"sum(ceil({_DOC_COST_EXPR})) AS partner",
    )
    block_count_exprs = []
    for side in ("probe", "partner"):
        largest_cost = f"max_by({side}, struct(partner, component_id))"
        block_count_exprs.append(
            f"ceil({largest_cost} / {block_docs}) AS {side}_inside"
        )
        block_count_exprs.append(
            f"ceil((sum({side}) - {largest_cost}) / {block_docs}) AS {side}_outside"
        )
    largest_component = "max(struct(partner, component_id)).component_id AS largest"
    cells = summarize(
        component_costs, _CELL_KEYS, largest_component, *block_count_exprs
    ).filter("partner_outside > 0")
    assignments = store(
        lookup(assignments, cells, _CELL_KEYS).selectExpr(
            "*", "component_id = largest AS inside"
        )
    )

    def replicate_to_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        hash_expr = "xxhash64(anchor, doc_id)"
        block_expr = f"IF(inside, -1 - pmod({hash_expr}, {side}_inside), pmod({hash_expr}, {side}_outside))"
        first_block = f"IF(inside, 0, -{other_side}_inside)"
        last_block = f"{other_side}_outside - 1"
        return df.filter(f"{first_block} <= {last_block}").selectExpr(
            "* EXCEPT (probes)",
            f"{side == 'probe'} AS probes",
            f"{side == 'partner'} AS answers",
            f"{block_expr} AS {side}_block",
            f"explode(sequence({first_block}, {last_block})) AS {other_side}_block",
        )

    probes = replicate_to_tiles(assignments.filter("probes"), "probe", "partner")
    return probes.unionByName(replicate_to_tiles(assignments, "partner", "probe"))


def _compute_links(
    tiles: DataFrame, shingle_sets: DataFrame, min_percent: int, spanning: bool = True
) -> DataFrame:
    keys = [*_CELL_KEYS, "probe_block", "partner_block"]
    tile_rows = across_cluster(
        lookup(tiles.select(*keys, *_ASSIGNMENT_COLUMNS), shingle_sets, ["doc_id"]),
        *keys,
    )
    links = tile_rows.groupBy(*keys).applyInArrow(
        lambda tile: _find_tile_links(tile, min_percent, spanning),
        "a long, b long, similarity double",
    )
    return compact_partitions(links.drop("similarity")) if spanning else links


def _build_bitmaps(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Build one bitmap of 64-bit words per set, setting the bit that each shingle hashes to."""
    width = 64 * (_BITS_PER_SHINGLE * int(np.diff(bounds).max()) // 64 + 1)
    bits = np.zeros((len(bounds) - 1, width), bool)
    bits[arrays.row_indices(bounds), (values % np.uint64(width)).view(np.int64)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _find_tile_links(tile: pa.Table, min_percent: int, spanning: bool) -> pa.Table:
    """Return all verified links in a tile, or only a spanning forest of them if ``spanning``."""
    tile = tile.sort_by([("n_shingles", "ascending"), ("doc_id", "ascending")])
    doc_ids, sizes, max_overlap, is_probe, is_partner, component = (
        tile[name].to_numpy().copy() for name in _ASSIGNMENT_COLUMNS
    )
    values, bounds = arrays.from_binary_array(tile["shingles"], np.uint64)
    bitmaps = _build_bitmaps(values, bounds)
    links = []
    n_components = len(np.unique(component))

    def meets_threshold(
        overlap: np.ndarray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        return (100 + min_percent) * overlap >= min_percent * (
            sizes[probe] + sizes[candidates]
        )

    for probe in np.flatnonzero(is_probe[:-1]).tolist():
        if spanning and len(links) == n_components - 1:
            break
        candidates = (
            probe
            + 1
            + np.flatnonzero(
                (is_partner & (component != component[probe]))[probe + 1 :]
            )
        )
        candidates = candidates[
            meets_threshold(
                np.minimum(max_overlap[probe], max_overlap[candidates]),
                probe,
                candidates,
            )
        ]
        if not len(candidates):
            continue
        hamming_dist = np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(
            axis=1, dtype=np.int64
        )
        passes_filter = meets_threshold(
            (sizes[probe] + sizes[candidates] - hamming_dist) // 2, probe, candidates
        )
        candidates, batch_size = (
            candidates[passes_filter][
                np.argsort(hamming_dist[passes_filter], kind="stable")
            ],
            4,
        )
        while len(candidates):
            batch, candidates = candidates[:batch_size], candidates[batch_size:]
            batch_shingles = values[arrays.ranges(bounds[batch], sizes[batch])]
            is_shared = (
                arrays.find_sorted(
                    values[bounds[probe] : bounds[probe + 1]], batch_shingles
                )
                >= 0
            )
            overlap = arrays.row_sums(
                is_shared, arrays.lengths_to_bounds(sizes[batch]), np.int64
            )
            is_similar = meets_threshold(overlap, probe, batch)
            for partner, n_shared in zip(
                batch[is_similar].tolist(), overlap[is_similar].tolist()
            ):
                if component[partner] != component[probe]:
                    links.append((probe, partner, n_shared))
                    if spanning:
                        component[component == component[partner]] = component[probe]
            candidates, batch_size = (
                candidates[component[candidates] != component[probe]],
                2 * batch_size,
            )
    a, b, overlap = np.array(links, np.int64).reshape(-1, 3).T
    similarity = overlap / (sizes[a] + sizes[b] - overlap)
    return pa.table(
        [*np.sort([doc_ids[a], doc_ids[b]], axis=0), similarity],
        ["a", "b", "similarity"],
    )


def _assign_component_ids(links: DataFrame) -> DataFrame:
    components = store(connected_components(links.selectExpr("a", "b", "0 AS island")))
    min_ids = summarize(components, ["component"], "min(node) AS component_id")
    return lookup(components, min_ids, ["component"]).selectExpr(
        "node AS doc_id", "component_id"
    )
