"""Test the trie-based Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import jaccard, queries
from orderloom.llm.set_trie import SetTrie, TokenSet
from orderloom.llm.shingle_sets import shingle_sets
from orderloom.session import temporary_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sorted_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_final_plan, collect_sorted_rows, table


def shingles(text: str | None, size: int = 5) -> frozenset:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def expected_similar_pairs(
    sets: list[frozenset], percent: int = 80
) -> list[tuple[int, int]]:
    inverted_index = defaultdict(list)
    for doc_id, shingle_set in enumerate(sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    return sorted(
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)
    )


def expected_groups(texts) -> list[tuple[int, int, int]]:
    sets = list(map(shingles, texts))
    component_ids = np.arange(len(sets))
    for pair in expected_similar_pairs(sets):
        min_id, max_id = sorted(component_ids[list(pair)])
        component_ids[component_ids == max_id] = min_id
    return [
        (doc_id, len(shingle_set), component_ids[doc_id])
        for doc_id, shingle_set in enumerate(sets)
    ]


def apply_random_edits(text: str, rng: random.Random, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[], ["new"], [f"own{rng.random()}"]]
        )
    return " ".join(words)


def generate_near_duplicates(seed: int) -> list[str | None]:
    """Generate chains and clusters of texts near the similarity threshold, with exact duplicates and a shared passage."""
    rng = random.Random(seed)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b\tC",
        "a  B c",
        "É",
        "é",
        "a b c d",
        "a b c d e",
    ]
    for cluster_id in range(12):
        members = [
            generate_text(cluster_id, rng.randint(20, 150))
            + " "
            + generate_text(99, 60) * (cluster_id % 2)
        ]
        for _ in range(rng.choice([1, 3, 10, 60])):
            members.append(
                apply_random_edits(rng.choice(members), rng, rng.randint(0, 4))
            )
        texts += members
    rng.shuffle(texts)
    return texts


token_set = st.tuples(st.frozensets(st.integers(1, 9), min_size=1), st.integers(0, 3))
token_sets = st.lists(token_set, min_size=1, max_size=25)


@settings(deadline=None, derandomize=True, database=None)
@given(stored=token_sets, probes=token_sets, percent=st.sampled_from([30, 80, 100]))
def test_trie_search_matches_brute_force(stored, probes, percent):
    def to_token_set(tokens: frozenset, n_unshared: int) -> TokenSet:
        sorted_tokens = np.array(sorted(tokens, reverse=True))
        return TokenSet(sum(tokens) + n_unshared, sorted_tokens, weights=sorted_tokens)

    matches = SetTrie([to_token_set(*spec) for spec in stored]).matches(
        [to_token_set(*spec) for spec in probes], percent
    )
    assert sorted(
        (stored_id, probe_id)
        for stored_id, probe_ids in matches
        for probe_id in probe_ids
    ) == [
        (stored_id, probe_id)
        for stored_id, (a, n_unshared_a) in enumerate(stored)
        for probe_id, (b, n_unshared_b) in enumerate(probes)
        if 100 * sum(a & b) >= percent * (sum(a | b) + n_unshared_a + n_unshared_b)
    ]


def test_groups_across_many_batches_buckets_and_blocks(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr("orderloom.llm.shingle_sets._TEXT_BYTES_PER_BUCKET", 100_000)
    long_text = generate_text(1, 100_000)
    # A Jaccard similarity of 8/10 meets the threshold; 10/13 does not.
    boundary_texts = [
        " ".join(map(str, range(n_shingles + 4))) for n_shingles in (8, 10, 13)
    ]
    texts = [
        *generate_near_duplicates(1),
        *boundary_texts,
        long_text,
        "Another start. " + long_text,
        long_text[: len(long_text) // 2],
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "tokens", "block", "component_id"
    ).repartition(3)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        assert collect_sorted_rows(
            jaccard.find_similarity_groups(docs_df, block_tokens=1500)
        ) == expected_groups(texts)


def test_finds_all_similar_pairs_between_representatives(spark):
    texts = generate_near_duplicates(2)
    members_df, pairs_df = jaccard.find_similar_pairs(
        documents(spark, texts), shingle_words=3, percent=70, block_tokens=3000
    )
    sets = [shingles(text, 3) for text in texts]
    representatives = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    assert collect_sorted_rows(members_df) == list(enumerate(representatives))
    assert collect_sorted_rows(pairs_df) == [
        pair
        for pair in expected_similar_pairs(sets, 70)
        if set(pair) <= set(representatives)
    ]


@pytest.mark.parametrize(
    "n_edits", [3, 6], ids=["all alike", "alike only to the original"]
)
def test_large_near_duplicate_cluster_needs_about_two_probes_per_document(
    spark, monkeypatch, n_edits
):
    rng = random.Random(1)
    base_text = generate_text(1, 300)
    probe_counts = []
    original_visit = jaccard._SimilarityJoin.visit

    def spy_visit(join, probes_df, *args, **kwargs):
        probe_counts.append(probes_df.count())
        return original_visit(join, probes_df, *args, **kwargs)

    monkeypatch.setattr(jaccard._SimilarityJoin, "visit", spy_visit)
    docs_df = documents(
        spark,
        [
            *(apply_random_edits(base_text, rng, n_edits) for _ in range(1999)),
            base_text,
        ],
    )
    assert collect_sorted_rows(
        jaccard.find_similarity_groups(docs_df, block_tokens=20_000)
        .groupBy("component_id")
        .count()
    ) == [(0, 2000)]
    assert sum(probe_counts) < 4200


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [(7, "a b"), (-2, "A B"), (-2, "A B"), (None, "a b"), (3, None), (4, None)]
    rows += [(5, "c"), (6, "c"), (6, "d"), (8, "d")]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id int, text string", rows), "component_id"
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "component_id")) == [
        (doc_id, "mine") for doc_id in (-2, 3, 4, 5, None)
    ]


def test_only_hashes_are_shuffled_and_only_twice(spark):
    plan = get_final_plan(
        shingle_sets(documents(spark, generate_near_duplicates(1)), 5, 80)
    )
    assert plan.count("Exchange ") == 2
    assert "Exchange " not in plan.partition("MapInArrow")[2]


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert jaccard.find_similarity_groups(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="percent"):
        jaccard.find_similarity_groups(documents(spark, []), percent=0)


def test_near_duplicate_query_matches_brute_force_on_sample_data(spark, data_dirs):
    texts = [doc["text"] for doc in read_sorted_rows(data_dirs["sample"], "documents")]
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, data_dirs["sample"])
    ) == expected_groups(texts)
