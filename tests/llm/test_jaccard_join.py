"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from quotelake.llm import queries
from quotelake.llm.arrays import lengths_to_offsets
from quotelake.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    find_similar_documents,
)
from quotelake.llm.prefix_filters import Tile
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    read_arrow,
    words,
)
from tests.samples import collect_sorted_rows


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_clusters(texts, width, threshold):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    roots = {doc_id: doc_id for doc_id in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2):
        if (
            a
            and min(len(a), len(b)) >= 0.99 * threshold * max(len(a), len(b))
            and (overlap := len(a & b))
        ):
            if Fraction(overlap, len(a) + len(b) - overlap) >= Fraction(str(threshold)):
                new_root, old_root = sorted((roots[id_a], roots[id_b]))
                roots = {
                    doc_id: new_root if root == old_root else root
                    for doc_id, root in roots.items()
                }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), root) for doc_id, root in roots.items()
    )


def make_near_duplicate_texts(seed):
    """Generate chain- and star-shaped clusters of edited copies, many near the threshold and some sharing a passage."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(8):
        variants = [
            words(cluster_id, rng.randint(20, 200)) + words(99, 25) * (cluster_id % 2)
        ]
        for edit_idx in range(40):
            variant = list(rng.choice(variants))
            for word in words(1_000 * cluster_id + edit_idx % 30, rng.randint(0, 4)):
                position = rng.randrange(len(variant))
                variant[position : position + rng.randint(0, 2)] = [word]
            variants.append(variant)
        texts += [" ".join(tokens) for tokens in variants[1:]]
    return rng.sample(texts, len(texts))


def test_sample_corpus_matches_brute_force(spark, export_dir):
    docs = read_arrow(export_dir, "documents").to_pydict()
    groups_df = queries.near_duplicate_groups(spark, export_dir).drop("copy_of")
    assert collect_sorted_rows(groups_df) == brute_force_clusters(
        dict(zip(docs["doc_id"], docs["text"], strict=True)), 4, 0.85
    )


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(4, 0.85),
        JaccardJoinConfig(2, 0.8, block_shingles=150),
        JaccardJoinConfig(5, 0.4, orders=5, block_shingles=60),
    ],
    ids=["whole blocks", "small blocks", "low threshold"],
)
def test_clusters_match_brute_force_regardless_of_block_size(spark, join):
    texts = make_near_duplicate_texts(join.width)
    expected = brute_force_clusters(dict(enumerate(texts)), join.width, join.threshold)
    assert 8 <= len({root for *_, root in expected}) < len(set(texts)) - 20
    result = find_similar_documents(documents(spark, texts), join)
    assert collect_sorted_rows(result.groups.drop("copy_of")) == expected
    links = collect_sorted_rows(result.links)
    assert (
        len(links)
        >= result.groups.filter("doc_id = copy_of AND doc_id != component_id").count()
    )
    for id_a, id_b, similarity in links:
        a = shingles(texts[id_a], join.width)
        b = shingles(texts[id_b], join.width)
        assert similarity == len(a & b) / len(a | b) >= join.threshold


@pytest.mark.parametrize(
    "block_shingles", [500_000, 400], ids=["whole blocks", "small blocks"]
)
def test_each_link_is_counted_once_per_endpoint(spark, block_shingles):
    texts = [None, "", " ", "x", "X", *make_near_duplicate_texts(7)]
    shingle_sets = [shingles(text, 3) for text in texts]
    expected = [0] * len(texts)
    for (id_a, a), (id_b, b) in combinations(enumerate(shingle_sets), 2):
        if a and 5 * len(a & b) >= 4 * len(a | b):
            expected[id_a] += 1
            expected[id_b] += 1
    config = JaccardJoinConfig(3, 0.8, block_shingles=block_shingles)
    groups_df = find_similar_documents(
        make_edge_case_documents(spark, texts), config, count_links=True
    ).groups
    assert expected[:5] == [0, 0, 0, 1, 1] and max(expected) > 20
    assert collect_sorted_rows(groups_df, "doc_id", "n_links") == list(
        enumerate(expected)
    )


def test_handles_edge_case_texts_and_pair_exactly_at_threshold(spark):
    distinct_words = [f"w{i}" for i in range(23)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB ",
        "a b a",
        *(" ".join(distinct_words[:size]) for size in (23, 20, 17)),
    ]
    groups_df = find_similar_documents(
        make_edge_case_documents(spark, texts), JaccardJoinConfig(4, 0.85)
    ).groups
    assert collect_sorted_rows(groups_df.drop("copy_of")) == brute_force_clusters(
        dict(enumerate(texts)), 4, 0.85
    )
    assert collect_sorted_rows(
        groups_df.filter("doc_id IN (17, 20, 21)"), "component_id", "copy_of"
    ) == [(16, 16), (19, 20), (21, 21)]


def test_deduplication_keeps_first_document_per_cluster_with_all_columns(spark):
    text = " ".join(words(3, 200))
    docs_df = make_edge_case_documents(
        spark, [text, f"{text} more", None, None, text.replace("a", "A"), "other"]
    )
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == collect_sorted_rows(
        docs_df.filter("doc_id IN (0, 2, 3, 5)")
    )


def make_tile(shingle_sets, orders):
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    return Tile(
        np.concatenate([sorted(shingle_set) for shingle_set in shingle_sets]),
        lengths_to_offsets(sizes),
        sizes,
        Fraction(4, 5),
        orders,
    )


def test_additional_orderings_prune_most_false_positive_candidates():
    rng = random.Random(0)
    shingle_sets = [rng.sample(range(3_000), 40) for _ in range(300)]

    def count_candidates(orders):
        tile = make_tile(shingle_sets, orders)
        return sum(
            len(tile.candidates(row, np.arange(len(shingle_sets)) > row))
            for row in range(len(shingle_sets))
        )

    assert count_candidates(3) < count_candidates(1) / 5


def test_near_duplicate_cluster_avoids_all_pairs_verification(monkeypatch):
    tile = make_tile([[*range(100), 100 + i // 2] for i in range(2_000)], orders=3)
    original_verify = tile.verified
    verified_candidates = []
    monkeypatch.setattr(
        tile,
        "verified",
        lambda row, candidates: verified_candidates.extend(candidates)
        or original_verify(row, candidates),
    )
    merges = sorted(
        (link.label, link.root) for link in tile.spanning_links(np.arange(2_000))
    )
    assert merges == [(i, 0) for i in range(1, 2_000)]
    assert len(verified_candidates) < 2_000
