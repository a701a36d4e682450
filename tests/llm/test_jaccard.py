import random
from itertools import combinations

import pytest

from chronatlas.llm import queries
from chronatlas.llm.jaccard import (
    count_links,
    drop_near_duplicates,
    find_near_duplicate_groups,
    similarity_join,
)
from tests.helpers import assert_same_rows, load_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    make_shingles,
    with_conflicting_columns,
    extract_words,
)


def brute_force_components(texts, shingle_size=5, threshold_percent=75):
    shingle_sets = [make_shingles(extract_words(text), shingle_size) for text in texts]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = (
                [low if label == high else label for label in labels]
                if low < high
                else labels
            )
    return [
        {"doc_id": n, "n_shingles": len(s), "component_id": labels[n]}
        for n, s in enumerate(shingle_sets)
    ]


@pytest.fixture(scope="module")
def tangled():
    """Build a corpus of hard cases for near-duplicate detection.

    Includes exact and near duplicates, a transitive similarity chain, pairs at the
    Jaccard threshold, and texts that are mostly boilerplate.
    """
    rng = random.Random(1)
    original, chain, footer = (random_words(rng, n) for n in (120, 400, 60))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\twords",
        "two words more",
    ]
    texts += [apply_random_edits(rng, original, rng.randint(0, 5)) for _ in range(120)]
    texts += [chain[start : start + 100] for start in range(0, 300, 10)]
    texts += [random_words(rng, rng.randint(4, 25)) + footer for _ in range(60)]
    for size in (4, 8, 40, 400):
        for n_dropped in (size // 4, size // 4 + 1):
            words = random_words(rng, size + 4)
            texts += [words, words[n_dropped:]]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("sizes", [{}, {"block_docs": (3, 12), "crowded": 20}])
def test_groups_match_brute_force_regardless_of_partitioning(spark, tangled, sizes):
    docs = with_conflicting_columns(
        documents(spark, tangled), "n_shingles", "component_id", "anchor"
    )
    assert_same_rows(
        find_near_duplicate_groups(docs, **sizes), brute_force_components(tangled)
    )


def test_similarity_join_finds_and_counts_all_links(spark, tangled):
    shingle_sets = [make_shingles(extract_words(text), 5) for text in tangled]
    links = {
        (a, b): len(set_a & set_b) / len(set_a | set_b)
        for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2)
        if set_a and 100 * len(set_a & set_b) >= 75 * len(set_a | set_b)
    }
    leaders = [shingle_sets.index(s) if s else n for n, s in enumerate(shingle_sets)]
    docs = with_conflicting_columns(
        documents(spark, tangled), "a", "leader", "similarity"
    )

    result = similarity_join(docs, block_docs=16)
    assert_same_rows(
        result.members.drop("n_shingles"),
        [{"doc_id": n, "leader": m} for n, m in enumerate(leaders)],
    )
    leader_pairs = [pair for pair in links if set(pair) <= set(leaders)]
    assert_same_rows(
        result.pairs,
        [{"a": a, "b": b, "similarity": links[a, b]} for a, b in leader_pairs],
    )
    assert_same_rows(
        count_links(result),
        [
            {"doc_id": n, "n_links": sum(n in pair for pair in links)}
            for n in range(len(shingle_sets))
        ],
    )


def test_custom_threshold_with_small_vocabulary(spark):
    rng = random.Random(2)
    texts = [rng.choices("abcdefg", k=rng.randint(0, 25)) for _ in range(150)]
    actual_df = find_near_duplicate_groups(
        documents(spark, texts), 2, 40, block_docs=(8, 32)
    )
    assert_same_rows(actual_df, brute_force_components(texts, 2, 40))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    texts = ["a b", "A b", "a b", None, None, "c", "d"]
    docs = documents(spark, texts, ids=[5, 3, 3, 7, 8, 9, None])
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(docs, "component_id")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "component_id", "odd.name"]
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 7, 8, 9]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
    assert count_links(similarity_join(documents(spark, []))).collect() == []


def test_near_duplicate_query_matches_brute_force(spark, data_dir):
    rows = sorted(load_table_rows(data_dir, "documents"), key=lambda row: row["doc_id"])
    expected = brute_force_components([row["text"] for row in rows])
    assert_same_rows(queries.near_duplicate_groups(spark, data_dir), expected)
