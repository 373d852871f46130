"""Test Jaccard and embedding deduplication against brute-force pairwise comparison."""

from __future__ import annotations

import hashlib
import math
import random
import sys
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from slotwise.llm import links, queries
from slotwise.llm.embedding_dedup import (
    CrossPolytopeIndex,
    cluster_embeddings,
    fit_index,
    hadamard_transform,
)
from slotwise.llm.jaccard import Shingling, drop_near_duplicates, cluster_by_jaccard
from tests.building import index_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)


@pytest.fixture
def visits(monkeypatch) -> list[int]:
    """Record how many payload rows each similarity join shuffles for verification."""
    counts, original_verify = [], links._verify

    def counting_verify(rows, similarity):
        counts.append(rows.count())
        return original_verify(rows, similarity)

    monkeypatch.setattr(links, "_verify", counting_verify)
    return counts


def shingles(text: str | None) -> set[str]:
    words = split_words(text)
    starts = range(max(len(words) - 4, 1)) if words else []
    return {sys.intern(" ".join(words[i : i + 5])) for i in starts}


def is_similar(one: set, other: set) -> bool:
    overlap = len(one & other)
    return bool(one) and 5 * overlap >= 4 * (len(one) + len(other) - overlap)


def assert_matches_all_pairs(spark, corpus: list[str | None]) -> dict:
    texts_by_id = dict(
        zip(random.Random(0).sample(range(-900, 9000), len(corpus)), corpus)
    )
    rows = index_by_key(
        cluster_by_jaccard(documents(spark, texts_by_id.items())), "doc_id"
    )
    expected = brute_force_components(
        {doc_id: shingles(text) for doc_id, text in texts_by_id.items()}, is_similar
    )
    assert {
        doc_id: (row.n_links, row.class_id) for doc_id, row in rows.items()
    } == expected
    assert all(row.kept == (doc_id == row.class_id) for doc_id, row in rows.items())
    return {text: rows[doc_id] for doc_id, text in texts_by_id.items()}


def mutate_words(text: str, seed: object, num_changes: int) -> str:
    rng = random.Random(repr(seed))
    words = text.split()
    for position in rng.sample(range(len(words)), num_changes):
        words[position] = f"new{rng.random()}"
    return " ".join(words)


def test_jaccard_links_and_clusters_match_brute_force(spark):
    chain_words = [f"w{i}" for i in range(400)]
    base = prose("tie", 54)
    long_text = prose("long", 150_000)
    at_threshold = " ".join(base.split()[:44])
    below_threshold = " ".join(base.split()[11:])
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(mutate_words(prose(i // 4, 120), i, i % 4) for i in range(160)),
        *(" ".join(chain_words[start : start + 60]) for start in range(0, 340, 5)),
        *[base, base, base.replace(" ", "\n "), at_threshold, below_threshold],
        *["a b", "a  b", "b a", "a b c d e", "a " * 30, "a " * 90],
        *[long_text, mutate_words(long_text, 0, 500), long_text[: len(long_text) // 2]],
    ]
    rows = assert_matches_all_pairs(spark, corpus)
    assert (
        rows[at_threshold].n_links,
        rows[below_threshold].n_links,
        rows[None].n_links,
    ) == (3, 0, 0)


def test_skewed_group_spanning_multiple_blocks_keeps_all_links(spark, sql_settings):
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    base = prose("hot", 110)
    near_duplicates = [mutate_words(base, seed, 1 + seed % 2) for seed in range(700)]
    assert (
        assert_matches_all_pairs(spark, [base] * 200 + near_duplicates)[base].n_links
        == 899
    )


def test_templated_pages_are_linked_with_few_comparisons(spark, visits):
    template = prose("template", 120)
    pages = [f"{template} {prose(seed, 80)}" for seed in range(1500)]
    near_duplicates = [f"{page} twin" for page in pages[:300]]
    # These pages have so little unique content that some match on the template alone.
    short_pages = [f"{template} {prose(-n_words, n_words)}" for n_words in range(40)]
    rows = assert_matches_all_pairs(spark, pages + near_duplicates + short_pages)
    assert [
        rows[text].n_links
        for text in (pages[0], pages[-1], short_pages[29], short_pages[30])
    ] == [1, 0, 1, 0]
    assert visits[0] < 2 * len(rows)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_lsh_banding_meets_target_recall(threshold):
    bands, rows_per_band = Shingling(
        threshold=threshold, recall=0.999, max_hashes=200
    ).banding()
    assert bands * rows_per_band <= 200
    assert 1 - (1 - threshold**rows_per_band) ** bands >= 0.999


def test_lsh_banding_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        Shingling(threshold=0.1, max_hashes=4).banding()


def test_dedup_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text, other_text = prose(1, 100), prose(2, 100)
    rows = [
        (5, text),
        (5, text),
        (7, mutate_words(text, 0, 1)),
        (None, text),
        (8, other_text),
        (8, None),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (9, None), (10, None)]))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [(5, text), (None, text), (8, other_text), (9, None), (10, None)]
    )


def test_dedup_keeps_compared_text_when_id_has_multiple_texts(spark):
    def digest(text: str) -> bytes:
        return hashlib.sha256(text.encode()).digest()

    shared_text = min((f"z {prose(seed, 30)}" for seed in range(9)), key=digest)
    unique_text = max((f"a {prose(-seed, 30)}" for seed in range(1, 9)), key=digest)
    assert unique_text < shared_text and digest(shared_text) < digest(unique_text)
    blank_rows = [(2, " " * length) for length in range(40)]
    deduplicated_df = drop_near_duplicates(
        documents(
            spark, [(1, shared_text), (2, shared_text), (2, unique_text), *blank_rows]
        )
    )
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (1, shared_text),
        (2, unique_text),
    ]


def make_embeddings_df(spark, rows):
    records = [
        (vec_id, vector if vector is None else list(vector)) for vec_id, vector in rows
    ]
    return spark.createDataFrame(records, "vec_id bigint, embedding array<double>")


def make_vector_with_cosine(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return 3 * (
        cosine * unit
        + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(orthogonal)
    )


def test_hadamard_transform_matches_matrix_multiplication():
    matrix = (
        np.array([[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)])
        / 4
    )
    columns = np.random.default_rng(0).standard_normal((16, 5))
    assert hadamard_transform(columns) == pytest.approx(matrix @ columns)


def test_hash_table_count_grows_with_vectors_and_shrinks_with_probes():
    def count_tables(num_vectors: int, probes: int) -> int:
        return CrossPolytopeIndex.tuned(
            num_vectors, 64, 0.9, 0.99, probes, seed=0
        ).tables

    assert count_tables(10**3, 4) < count_tables(10**6, 4) < count_tables(10**6, 1) / 2


def test_tuning_high_dimensional_index_uses_bounded_memory():
    tracemalloc.start()
    try:
        CrossPolytopeIndex.tuned(10, 1024, 0.9, 0.99, probes=4, seed=0)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 20 << 20


def test_links_pairs_just_above_cosine_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((1000, 48))
    neighbors = [
        make_vector_with_cosine(vector, 0.9001 if i % 2 else 0.8999, rng)
        for i, vector in enumerate(base_vectors)
    ]
    vectors = enumerate(np.vstack([base_vectors, neighbors]).tolist())
    rows = index_by_key(
        cluster_embeddings(make_embeddings_df(spark, vectors)), "vec_id"
    )
    assert (
        np.mean([rows[1000 + i].component_id == i for i in range(1, 1000, 2)]) >= 0.97
    )
    assert all(rows[i][1:] == (0, i, True) for i in range(0, 2000, 2))


def test_embedding_components_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centroid, *chain = rng.standard_normal((2, 64))
    for _ in range(40):
        chain.append(make_vector_with_cosine(chain[-1], 0.94, rng))
    cluster = [make_vector_with_cosine(centroid, 0.99, rng) for _ in range(600)]
    matrix = np.vstack(
        [*[centroid] * 50, *cluster, *chain, *rng.standard_normal((200, 64))]
    )
    matrix = matrix[rng.permutation(len(matrix))]
    unit_vectors = dict(
        enumerate(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    )
    clusters_df = cluster_embeddings(
        make_embeddings_df(spark, enumerate(matrix.tolist())), recall=0.9999
    )
    assert {
        row.vec_id: row[1:3] for row in clusters_df.collect()
    } == brute_force_components(unit_vectors, lambda one, other: one @ other >= 0.9)


def make_clustered_vectors(count: int, rng: np.random.Generator) -> np.ndarray:
    """Generate unit vectors with a typical pairwise cosine similarity of 0.5."""
    vectors = rng.standard_normal((count, 64)) + 1
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_index_is_centred_only_for_anisotropic_vectors():
    rng = np.random.default_rng(3)
    anisotropic = make_clustered_vectors(1000, rng)
    isotropic = anisotropic * rng.choice([-1, 1], anisotropic.shape)
    with_duplicates = np.vstack([isotropic[:600], *[isotropic[:1]] * 400])
    indexes = [
        fit_index(sample, 10**5, 0.9, 0.99, 4, 0)
        for sample in (anisotropic, isotropic, with_duplicates)
    ]
    assert [bool(index.centre) for index in indexes] == [True, False, False]


def test_query_finds_injected_near_duplicates_in_anisotropic_vectors(
    spark, tmp_path, visits
):
    rng = np.random.default_rng(4)
    matrix = make_clustered_vectors(4000, rng)
    matrix[:1000] = [
        make_vector_with_cosine(vector, rng.uniform(0.9001, 0.92), rng) / 3
        for vector in matrix[1000:2000]
    ]
    make_embeddings_df(spark, enumerate(matrix.tolist())).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    rows = index_by_key(queries.embedding_dedup(spark, str(tmp_path)), "vec_id")
    link_counts = np.array([rows[vec_id].n_links for vec_id in range(len(matrix))])
    expected_counts = (matrix @ matrix.T >= 0.9).sum(axis=1) - 1
    assert (
        link_counts <= expected_counts
    ).all() and link_counts.sum() >= 0.98 * expected_counts.sum()
    assert all(
        rows[1000 + i].component_id == (i if link_counts[i] else 1000 + i)
        for i in range(1000)
    )
    assert visits[0] < 15 * len(matrix)


def test_vectors_of_other_dimensions_do_not_change_existing_results(spark):
    rng = np.random.default_rng(5)
    base_vectors = rng.standard_normal((150, 64))
    vectors = np.vstack(
        [
            base_vectors,
            [make_vector_with_cosine(vector, 0.9001, rng) for vector in base_vectors],
        ]
    ).tolist()
    other_dim_vectors = [[1.0] * 4096, [1.0] * 200, [2.0] * 200]
    # With recall this low, different hash tables would find different pairs.
    baseline, mixed = (
        index_by_key(
            cluster_embeddings(
                make_embeddings_df(spark, enumerate(dataset)), recall=0.5
            ),
            "vec_id",
        )
        for dataset in (vectors, vectors + other_dim_vectors)
    )
    assert [mixed.pop(vec_id).n_links for vec_id in (300, 301, 302)] == [0, 1, 1]
    assert mixed == baseline and {row.n_links for row in baseline.values()} == {0, 1}


def test_invalid_vectors_have_no_links_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    matched_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (22, [1e-300, 2e-300]),
    ]
    unmatched_rows = [(23, [1.0, 2.0, 0.0]), (24, [-1.0, -2.0]), (None, [1.0, 2.0])]
    # This pair has a cosine similarity of 9 / 10, exactly at the threshold.
    threshold_rows = [(25, [1.0, 0.0, 0.0, 0.0]), (26, [9.0, 3.0, 3.0, 1.0])]
    rows = [
        *enumerate(invalid_vectors + invalid_vectors),
        *matched_rows,
        *unmatched_rows,
        *threshold_rows,
    ]
    df = with_conflicting_columns(make_embeddings_df(spark, rows))
    assert {
        vec_id: row[1:]
        for vec_id, row in index_by_key(cluster_embeddings(df), "vec_id").items()
    } == {
        **{vec_id: (0, vec_id, True) for vec_id in [*range(12), 23, 24, None]},
        **{vec_id: (2, 20, vec_id == 20) for vec_id in (20, 21, 22)},
        **{vec_id: (1, 25, vec_id == 25) for vec_id in (25, 26)},
    }


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_jaccard(documents(spark, [])).collect() == []
    assert cluster_embeddings(make_embeddings_df(spark, [])).collect() == []
