"""Tests that MinHash signatures estimate similarity and clusters match a brute-force reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from math import log

import pyarrow as pa
import pytest

from spendlake.llm.components import find_connected_components
from spendlake.llm.near_dedup import (
    NearDuplicateRule,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from spendlake.llm.prob_minhash import (
    probability_jaccard,
    compute_signatures,
    compute_weighted_shingles,
)
from spendlake.llm.queries import similarity_classes
from spendlake.llm.rare_shingles import bucket_by_rare_shingles
from tests.comparing import (
    assert_same_rows,
    read_table_rows,
    collect_sorted_tuples,
    values,
)
from tests.llm.corpora import documents, random_text, random_words, table


def shingle_weights(text, size=5):
    words = text.encode().lower().split()
    counts = Counter(
        b" ".join(words[n : n + size]) for n in range(max(len(words) - size + 1, 1))
    )
    return Counter({shingle: 1 + log(count) for shingle, count in counts.items()})


def similarity(x, y):
    pair_counts = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    return sum(
        count
        / sum(n * max(a / x_weight, b / y_weight) for (a, b), n in pair_counts.items())
        for (x_weight, y_weight), count in pair_counts.items()
        if x_weight and y_weight
    )


def is_similar(x, y):
    shared_weight = sum(x[shingle] for shingle in x.keys() & y.keys())
    return shared_weight > 0.5 * len(x) and similarity(x, y) >= 0.8 - 1e-9


def expected_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a].update(components[b])
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def brute_force_dedup(texts):
    weights = {n: shingle_weights(text) for n, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in weights.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    candidates = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    edges = [(a, b) for a, b in candidates if is_similar(weights[a], weights[b])]
    roots = expected_component_roots(texts, edges)
    cluster_sizes = Counter(roots.values())
    return sorted(
        (n, root, cluster_sizes[root], n == root) for n, root in roots.items()
    )


@pytest.mark.parametrize("length", [1, 6, 40, 3000])
def test_signature_match_rate_estimates_similarity(length):
    rng = random.Random(length)
    vocabulary = random_words(length // 3 + 2, seed=0)
    texts = [" ".join(rng.choices(vocabulary, k=length)) for _ in range(2)]
    shingles = compute_weighted_shingles(pa.array(texts), shingle_words=1)
    expected = similarity(shingle_weights(texts[0], 1), shingle_weights(texts[1], 1))
    assert probability_jaccard(*shingles.split()) == pytest.approx(expected)
    signature_a, signature_b = compute_signatures(shingles, registers=4096)
    assert (signature_a == signature_b).mean() == pytest.approx(expected, abs=0.03)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [random_text(500, seed=1), "short", random_text(9, seed=2)]
    batch_signatures = compute_signatures(
        compute_weighted_shingles(pa.array(texts), 5), 64
    )
    for text, signature in zip(texts, batch_signatures):
        assert (
            compute_signatures(compute_weighted_shingles(pa.array([text]), 5), 64)
            == signature
        ).all()


def test_connected_components_converge_over_multiple_passes(spark):
    edges = [(n, n + 1) for n in range(150) if n != 70] + [
        (1000, 1001 + n) for n in range(150)
    ]
    labels = collect_sorted_tuples(
        find_connected_components(
            table(spark, "a bigint, b bigint", edges), edges_per_task=40
        )
    )
    expected = expected_component_roots(
        {node for edge in edges for node in edge}, edges
    )
    assert [node for node, _ in labels] == sorted(expected)
    assert len({label for _, label in labels}) == 3
    assert all(expected[node] == expected[label] for node, label in labels)


def test_corpus_clusters_match_brute_force(spark, data_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(data_dir, "documents")
    }
    assert collect_sorted_tuples(
        similarity_classes(spark, data_dir)
    ) == brute_force_dedup(texts)


def test_finds_all_near_duplicates_in_oversized_buckets(spark):
    passage = random_text(74, seed="passage")
    base = random_text(200, seed="base")
    # A shared passage creates oversized buckets, with pair similarities just above or below 0.8.
    texts = [
        f"{passage} {random_text(12, n // 2)} {random_text(8 + n % 5, 1000 + n)}"
        for n in range(60)
    ]
    texts += [f"{base} {random_text(3, seed=n)}" for n in range(40)]
    texts += [f"{passage} {random_text(40, seed=-n)}" for n in range(100, 120)]
    texts += [" ".join(random_words(130, "chain")[n : n + 60]) for n in range(0, 70, 5)]
    random.Random(0).shuffle(texts)
    docs = documents(spark, enumerate(texts)).coalesce(3)
    rule = NearDuplicateRule(bands=96, rows_per_band=2, block_texts=6)
    clusters_df = cluster_near_duplicates(docs, rule)
    assert collect_sorted_tuples(clusters_df) == brute_force_dedup(
        dict(enumerate(texts))
    )


def lsh_candidate_pairs(spark, texts, shingle_size):
    nodes_df = table(spark, "node bigint, text string", enumerate(texts))
    buckets = defaultdict(list)
    for node, bucket in collect_sorted_tuples(
        bucket_by_rare_shingles(nodes_df, shingle_size, 0.8), "node", "bucket"
    ):
        buckets[bucket].append(node)
    return {
        pair
        for members in buckets.values()
        for pair in combinations(sorted(members), 2)
    }


def test_shared_template_alone_does_not_create_candidate_pairs(spark):
    template = random_text(100, seed="template")
    texts = [
        f"{template} {random_text(30, n // 2)} {random_text(1, 1000 + n)}"
        for n in range(100)
    ]
    # Any two of these have a similarity of 0.75, though each is 86% template.
    texts += [f"{template} {random_text(16, 2000 + n)}" for n in range(100)]
    assert lsh_candidate_pairs(spark, texts, 5) == {
        (n, n + 1) for n in range(0, 100, 2)
    }


def test_rare_shingle_bucketing_keeps_similar_pairs_regardless_of_weights(spark):
    rng = random.Random(3)
    vocabulary = random_words(14, seed=3)
    texts = [
        " ".join(rng.choices(vocabulary, range(1, 15), k=rng.randint(0, 60)))
        for _ in range(120)
    ]
    weights = [shingle_weights(text, 1) for text in texts]
    all_pairs = set(combinations(range(len(texts)), 2))
    similar_pairs = {
        (a, b) for a, b in all_pairs if similarity(weights[a], weights[b]) >= 0.8 - 1e-9
    }
    assert len(similar_pairs) > 100
    assert similar_pairs <= lsh_candidate_pairs(spark, texts, 1) < all_pairs


def test_finds_all_near_duplicates_without_rare_shingles(spark):
    rng = random.Random(4)
    vocabulary = random_words(20, seed=4)
    texts = [" ".join(rng.sample(vocabulary, 13)) for _ in range(150)]
    weights = [shingle_weights(text, 1) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(150), 2)
        if is_similar(weights[a], weights[b])
    ]
    rule = NearDuplicateRule(shingle_words=1, bands=96, rows_per_band=2, block_texts=8)
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)).coalesce(3), rule
    )
    assert len(edges) > 5
    assert dict(
        collect_sorted_tuples(clusters_df, "doc_id", "class_id")
    ) == expected_component_roots(range(150), edges)


def test_edge_case_rows(odd_docs):
    duplicates = [
        (1, 1, 4, True),
        (1, 1, 4, False),
        (2, 1, 4, False),
        (None, 1, 4, False),
    ]
    blanks = [(doc_id, 3, 4, doc_id == 3) for doc_id in (3, 4, 5, None)]
    singletons = [(doc_id, doc_id, 1, True) for doc_id in (1, None, 6)]
    assert_same_rows(
        collect_sorted_tuples(cluster_near_duplicates(odd_docs)),
        duplicates + blanks + singletons,
    )
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns and values(deduped_df, "doc_id") == [
        1,
        1,
        3,
        6,
        None,
    ]


def test_empty_table(no_docs):
    assert collect_sorted_tuples(drop_near_duplicates(no_docs)) == []
