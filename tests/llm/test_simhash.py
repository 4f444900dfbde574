"""Tests for SimHash fingerprints, the grid join and near-duplicate clustering."""

import random
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import pytest
import xxhash

from dockpulse.llm import queries, simhash
from tests.llm.corpora import (
    to_multiset,
    create_corpus_df,
    get_executed_plan,
    make_edge_case_rows,
    generate_text,
    get_word_ngrams,
)
from tests.support import settings


def compute_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = get_word_ngrams(words, 3) or [words] * bool(words)
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def compute_expected_clusters(
    fingerprints: set[int], max_distance: int = 3
) -> dict[int, frozenset]:
    return find_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if (pair[0] ^ pair[1]).bit_count() <= max_distance
        ),
    )


def test_clusters_match_brute_force(spark, folder_of):
    near_duplicates = [
        (200 - i, f"{generate_text(20, 200)} {generate_text(i, i % 7)}")
        for i in range(60)
    ]
    rows = [
        (doc_id, text, compute_simhash(text))
        for doc_id, text in make_edge_case_rows() + near_duplicates
    ]
    clusters = compute_expected_clusters({fingerprint for _, _, fingerprint in rows})

    def get_cluster_min_doc_id(fingerprint: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, _, other in rows
                if other in clusters[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    assert max(map(len, clusters.values())) > 10
    clusters_df = queries.simhash_classes(spark, folder_of(documents=rows))
    assert to_multiset(clusters_df) == to_multiset(
        (doc_id, f"{fingerprint:016x}", get_cluster_min_doc_id(fingerprint))
        for doc_id, _, fingerprint in rows
    )


@pytest.mark.parametrize(
    ("distance", "cell_rows"), [(3, 2048), (3, 48), (0, 2048), (5, 2048)]
)
def test_edges_preserve_connectivity_of_chains_and_dense_clusters(
    spark, distance, cell_rows
):
    rng = random.Random(0)

    def flip_random_bits(fingerprint: int, num_bits: int) -> int:
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = {flip_random_bits(2**64 - 1, rng.randint(1, 4)) for _ in range(400)}
    for _ in range(40):
        fingerprint = rng.getrandbits(64)
        fingerprints |= {
            fingerprint := flip_random_bits(fingerprint, rng.randint(2, 6))
            for _ in range(10)
        }
    signed_df = spark.createDataFrame(
        [((fingerprint + 2**63) % 2**64 - 2**63,) for fingerprint in fingerprints],
        "fingerprint long",
    )
    edges = [
        (src % 2**64, dst % 2**64)
        for src, dst in simhash.find_near_duplicate_edges(
            signed_df, distance, cell_rows
        ).collect()
    ]
    assert find_connected_components(fingerprints, edges) == compute_expected_clusters(
        fingerprints, distance
    )


@pytest.mark.parametrize("fingerprints", [0, 10**5, 10**7, 10**9, 10**11])
def test_grid_masks_have_full_recall_and_bounded_collisions_at_any_scale(fingerprints):
    masks = [mask % 2**64 for mask in simhash.grid_masks(fingerprints, 3)]
    for segments in combinations(range(simhash.SEGMENTS), 3):
        assert any(
            not mask & sum(3 << 2 * segment for segment in segments) for mask in masks
        )
    expected_collisions = [
        fingerprints * simhash.EQUAL_COUNT_PROBABILITY ** (mask.bit_count() / 2)
        for mask in masks
    ]
    assert sum(expected_collisions) / len(masks) < 2 * simhash.MAX_RANDOM_COLLISIONS
    assert len(masks) <= 84


def test_deduplication_keeps_one_row_per_cluster(spark):
    documents_df = create_corpus_df(
        spark,
        make_edge_case_rows()
        + [(doc_id, generate_text(1, 60)) for doc_id in range(100, 400)],
    )
    deduplicated_df = simhash.remove_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 2, 5, 6, 8, 8, None, 9, 10, 11, 12, -(2**63)]
    )


def test_deduplication_shuffles_text_column_once(spark, sample_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            simhash.remove_near_duplicates(
                queries.read_table(spark, sample_dir, "documents")
            )
        )
    assert plan.partition("FileScan parquet [doc_id")[0].count("Exchange") == 1
