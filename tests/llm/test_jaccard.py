"""Test the tiled Jaccard join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from civicpanel.llm import jobs
from civicpanel.llm.components import connected_components
from civicpanel.llm.jaccard import JaccardJoin
from civicpanel.llm.shingles import JaccardSimilarity, signature
from civicpanel.sources.tables import create_small_dataframe
from tests.checks import assert_same_rows
from tests.llm import corpus


def _shingles(text, width=5):
    words = corpus.lower_words(text)
    return {
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {""}


def _links(shingle_sets, threshold_pct=75):
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            intersection_size = len(left & right)
            if 100 * intersection_size >= threshold_pct * (
                union_size := len(left) + len(right) - intersection_size
            ):
                yield a, b, intersection_size / union_size


def _components(num_nodes, edges):
    components = [{node} for node in range(num_nodes)]
    for a, b, *_ in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return components


def _expected_clusters(ids, texts, width=5, threshold_pct=75):
    shingle_sets = [_shingles(text, width) for text in texts]
    return [
        (
            doc_id,
            len(shingles),
            min((ids[node] for node in cluster if ids[node] is not None), default=None),
            len(cluster),
        )
        for doc_id, shingles, cluster in zip(
            ids,
            shingle_sets,
            _components(len(ids), _links(shingle_sets, threshold_pct)),
        )
    ]


def test_clusters_match_brute_force(spark, corpus_dir):
    rows = corpus.read_rows(corpus_dir)
    expected = _expected_clusters(
        [row["doc_id"] for row in rows], [row["text"] for row in rows]
    )
    assert_same_rows(jobs.near_duplicate_groups(spark, corpus_dir), expected)


def _make_near_duplicate_texts():
    """Build a large, loosely connected cluster, a chain, boilerplate-heavy texts and pairs exactly at the threshold."""
    chain_words = [f"w{n}" for n in range(400)]
    boilerplate = corpus.generate_prose(2, 90)
    texts = [
        corpus.replace_random_words(corpus.generate_prose(1, 100), seed, 1 + seed % 4)
        for seed in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        f"{boilerplate} {corpus.generate_prose(seed, 8 + seed % 15)}"
        for seed in range(200, 260)
    ]
    boundary_words = [f"t{n}" for n in range(12)]
    return (
        texts
        + [" ".join(boundary_words[:length]) for length in (7, 8, 12)]
        + ["A b", "a  B", "É", "é", "", None]
    )


@pytest.mark.parametrize("width, percent, common", [(5, 75, 1_000), (2, 90, 0)])
def test_finds_all_pairs_when_clusters_span_many_tiles(spark, width, percent, common):
    texts = _make_near_duplicate_texts()
    random.Random(1).shuffle(texts)
    options = {
        "width": width,
        "threshold": percent / 100,
        "tile_texts": 6,
        "common_shingles": common,
    }
    join = JaccardJoin(corpus.make_documents_df(spark, texts), **options)
    assert_same_rows(
        join.groups(), _expected_clusters(range(len(texts)), texts, width, percent)
    )
    assert_same_rows(
        join.pairs(), _links([_shingles(text, width) for text in texts], percent)
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    first, second, third = (corpus.generate_prose(seed, 200) for seed in range(3))
    rows = [
        (4, first),
        (3, corpus.replace_random_words(first, 1, 1)),
        (None, first),
        (5, second),
        (5, second),
        (6, second),
    ]
    rows += [(None, third), (None, third), (7, None), (8, None), (9, ""), (3, "alone")]
    deduplicated_df = JaccardJoin(
        corpus.with_conflicting_columns(
            create_small_dataframe(spark, rows, "doc_id long, text string")
        )
    ).deduplicated()
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [rows[1], rows[3], *rows[7:]]
    )
    corpus.assert_conflicting_columns_preserved(deduplicated_df)


def test_signatures_prune_unrelated_sets_without_false_negatives():
    rng = np.random.default_rng(2)
    similarity = JaccardSimilarity()
    for size in (4, 60, 136, 1_100):
        original, unrelated = rng.integers(-(2**62), 2**62, (2, size))
        shingle_sets = [original, unrelated, original[: size * 3 // 4]]
        candidates = similarity.candidates(
            list(map(len, shingle_sets)), list(map(signature, shingle_sets))
        )
        assert [(index, matches.tolist()) for index, matches in candidates] == [
            (2, [0])
        ]


@pytest.mark.parametrize("percent", [30, 75, 99, 100])
def test_similar_sizes_map_to_same_or_adjacent_bands(percent):
    similarity = JaccardSimilarity(threshold=percent / 100)
    assert all(
        similarity.band(size * 100 // percent) - similarity.band(size) <= 1
        for size in range(1, 5_000)
    )


def test_connected_components_on_path_and_star_graphs(spark):
    nodes = random.Random(4).sample(range(600), 600)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((nodes[200], node) for node in nodes[200:590]),
    ]
    expected = [
        (node, min(component))
        for node, component in enumerate(_components(600, edges))
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(create_small_dataframe(spark, edges, "a long, b long")),
        expected,
    )
