import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.compare import assert_matches_sql
from tests.llm.made_up import make_documents, prose, random_words
from wellcast.llm import jaccard_join
from wellcast.llm.components import connected_components
from wellcast.llm.jaccard_join import (
    drop_near_duplicates,
    link_near_duplicates,
    seat_in_tiles,
)
from wellcast.llm.jaccard_signatures import JaccardThreshold, choose_boundary
from wellcast.llm.jobs import near_duplicate_groups
from wellcast.llm.shingles import is_in_core, iter_similar_sets
from wellcast.operators.frames import create_local_df
from wellcast.plans.statements import load_job_sql

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links"]


def brute_force_components(rows, shingle_words, min_percent):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + shingle_words])
            for i in range(max(1, len(words) - shingle_words + 1))
        } - {()}
    components = {doc_id: {doc_id} for doc_id in shingles}
    n_links = dict.fromkeys(shingles, 0)
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= min_percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return sorted(
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), n_links[doc_id])
        for doc_id in shingles
    )


@pytest.fixture(scope="module")
def families():
    """Synthetic texts of varied length, each one edit from an earlier one, so many pairs are near the threshold."""
    rng, texts = random.Random(1), []
    for size in [*range(1, 30), 40, 60, 100, 200, 400]:
        variants = [random_words(size, size) + random_words(0, 12) * (size % 3 == 0)]
        for _ in range(60 if size == 100 else 9):
            parent = rng.choice(variants)
            position = rng.choice([0, len(parent), rng.randrange(len(parent) + 1)])
            inserted = random_words(rng.random(), rng.randint(0, 2))
            variants.append(
                parent[:position] + inserted + parent[position + rng.randint(0, 2) :]
            )
        texts += [" ".join(variant) for variant in variants]
    texts += [None, "", " \n", "", "Ab\tCD", "ab cd", "É", "é", "a\xa0b", "a b"]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "width, percent, settings",
    [
        (4, 85, {}),
        (5, 80, {"boundary": 60, "block_shingles": 2000}),
        (1, 60, {"boundary": 1}),
    ],
)
def test_matches_brute_force(spark, families, width, percent, settings):
    linked_df = link_near_duplicates(
        make_documents(spark, families), width, percent, **settings
    )
    assert sorted(linked_df.select(RESULT_COLUMNS).collect()) == brute_force_components(
        families, width, percent
    )


def test_large_clusters_of_varying_similarity_match_brute_force(spark):
    rng, texts = random.Random(2), []
    # Two synthetic templates, just similar enough that some variants of one link to variants of the other.
    for template in (random_words(1, 200), random_words(1, 188) + random_words(2, 12)):
        for _ in range(250):
            variant = list(template)
            for position in rng.sample(range(200), rng.choice([1, 1, 1, 1, 2, 3, 5])):
                variant[position] = random_words(rng.random(), 1)[0]
            texts += [" ".join(variant)] * rng.choice([1, 1, 1, 3])
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    linked_df = link_near_duplicates(
        make_documents(spark, rows), 4, 85, block_shingles=15_000
    )
    assert sorted(linked_df.select(RESULT_COLUMNS).collect()) == brute_force_components(
        rows, 4, 85
    )


def make_edited_copies(template, n_copies, edit_counts):
    """Yield texts based on the ``template`` word list, each replacing a number of words drawn from ``edit_counts``."""
    rng = random.Random(n_copies)
    for _ in range(n_copies):
        positions = rng.sample(range(len(template)), rng.choice(edit_counts))
        yield " ".join(
            random_words(rng.random(), 1)[0] if i in positions else word
            for i, word in enumerate(template)
        )


def test_components_without_link_counts_match_brute_force(spark, families):
    # Most of these copies have so few links that random blocking misses them.
    texts = [text for _, text in families] + list(
        make_edited_copies(random_words("sparse", 200), 300, [2, 3, 3, 3, 4])
    )
    rows = list(enumerate(texts))
    linked_df = link_near_duplicates(
        make_documents(spark, rows), 5, 80, block_shingles=4000, count_links=False
    )
    assert "n_links" not in linked_df.columns
    assert sorted(linked_df.select(RESULT_COLUMNS[:3]).collect()) == [
        row[:3] for row in brute_force_components(rows, 5, 80)
    ]


def test_deduplicating_large_loose_cluster_skips_block_pair_comparisons(
    spark, monkeypatch
):
    assignment_counts = []

    def spy_tile_assignments(nodes_df, block_shingles):
        assignments_df = seat_in_tiles(nodes_df, block_shingles)
        assignment_counts.append(assignments_df.count())
        return assignments_df

    monkeypatch.setattr(jaccard_join, "seat_in_tiles", spy_tile_assignments)
    docs = make_documents(
        spark,
        list(enumerate(make_edited_copies(random_words(1, 200), 2000, [1, 3, 3, 3]))),
    )
    assert [
        row.doc_id
        for row in drop_near_duplicates(docs, block_shingles=20_000).collect()
    ] == [0]
    assert assignment_counts == [0]


def test_core_sets_are_compared_only_with_non_core_sets(spark):
    def count_tile_assignments(n_core, n_non_core):
        fields = (
            "id AS node",
            "250L AS n_shingles",
            "1L AS n_copies",
            "'' AS text",
            "array(0L) AS leaders",
        )
        nodes_df = spark.range(n_core + n_non_core).selectExpr(
            *fields, f"if(id < {n_core}, 7L, NULL) AS core"
        )
        return seat_in_tiles(nodes_df, block_shingles=25_000).count()

    assert count_tile_assignments(10_000, 0) == 0
    assert count_tile_assignments(10_000, 3) == 10_000 + 3 * 101


@given(
    st.lists(st.sets(st.integers(0, 59), max_size=6), min_size=2, max_size=8),
    st.sampled_from([60, 80, 85, 100]),
)
def test_core_sets_are_pairwise_similar(diffs, percent):
    sets = [set(range(40)) ^ diff for diff in diffs]
    core = [
        shingles
        for shingles in sets
        if is_in_core(np.array(sorted(shingles)), np.arange(40), percent)
    ]
    assert all(
        100 * len(a & b) >= percent * len(a | b) for a, b in combinations(core, 2)
    )


def test_sample_document_groups_match_brute_force_and_sql(spark, small):
    rows = (
        spark.read.parquet(f"{small}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    groups_df = near_duplicate_groups(spark, small)
    assert sorted(groups_df.collect()) == brute_force_components(rows, 4, 85)
    assert_matches_sql(groups_df, load_job_sql(near_duplicate_groups), small)


def test_keeps_one_row_per_group_with_edge_case_rows(spark):
    long_text = prose(9, 60_000)
    rows = [
        *[(i, prose(1)) for i in range(100, 1100)],
        *[
            (100, prose(1)),
            (None, prose(1)),
            (100, prose(2)),
            (None, prose(3), None, None),
        ],
        *[(8, long_text), (7, long_text + " more"), (1, None), (2, ""), (3, "")],
    ]
    docs = make_documents(spark, rows).withColumns({"key": lit("mine"), "node": lit(0)})
    deduplicated_df = drop_near_duplicates(docs)
    expected = [
        (100, prose(1)),
        (100, prose(2)),
        (None, prose(3)),
        (7, long_text + " more"),
        (1, None),
        (2, ""),
        (3, ""),
    ]
    assert deduplicated_df.columns == docs.columns
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_handles_empty_input_and_rejects_out_of_range_threshold(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="above 50"):
        link_near_duplicates(make_documents(spark, []), min_percent=50)


def test_boundary_increases_with_posting_list_size(spark):
    def compute_boundary(list_entries):
        sets_df = create_local_df(
            spark,
            [(n, list_entries) for n in range(1, 300)],
            "n_shingles long, list_entries long",
        )
        return choose_boundary(sets_df, JaccardThreshold(85))

    assert (
        1
        < compute_boundary(0)
        < 20
        < compute_boundary(10_000)
        < compute_boundary(50_000)
    )


@given(
    st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1, max_size=8),
    st.sampled_from([60, 75, 80, 100]),
)
def test_iter_similar_sets_matches_exact_jaccard(sets, percent):
    actual = iter_similar_sets(
        [np.array(sorted(shingles)) for shingles in sets], percent
    )
    expected = [
        [100 * len(a & b) >= percent * len(a | b) for b in sets[:i]]
        for i, a in enumerate(sets)
    ]
    assert [row.tolist() for row in actual] == expected


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, i) for i in range(100, 400)],
        (500, 500),
        (501, None),
    ]
    roots = dict(
        connected_components(create_local_df(spark, edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )
