import numpy as np
import pytest

from offerlake.llm import embedding_duplicates, queries
from offerlake.llm.embedding_duplicates import find_near_duplicate_vectors
from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    collect_sorted_column,
    create_dataframe,
    read_rows,
    collect_sorted_tuples,
)

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_embedding_duplicates(vectors):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = normalized @ normalized.T >= 0.95
    for vec_id, min_id in reference_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    ).items():
        yield dict(
            vec_id=vec_id,
            n_links=int(adjacency[vec_id].sum()) - 1,
            component_id=min_id,
            kept=min_id == vec_id,
        )


def test_full_table_matches_brute_force(spark, data_dir):
    rows = sorted(read_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    assert_same_rows(
        queries.embedding_duplicates(spark, data_dir),
        brute_force_embedding_duplicates(vectors),
    )


@pytest.mark.usefixtures("as_if_large")
def test_finds_large_duplicate_clusters_and_chains_with_small_tiles(spark):
    rng = np.random.default_rng(0)
    originals = rng.normal(size=(200, 32))
    # A cluster with a dense core and outer members that fall below the similarity threshold.
    near_duplicates = originals[0] + np.geomspace(0.02, 0.4, 300)[:, None] * rng.normal(
        size=(300, 32)
    )
    duplicates = np.tile(originals[0], (150, 1))
    angles = np.arange(12) * 0.25
    chain = np.pad(
        np.stack([np.cos(angles), np.sin(angles)], axis=1), [(0, 0), (0, 30)]
    )
    vectors = rng.permutation(
        np.concatenate(
            [originals, near_duplicates, duplicates, chain, 3 * originals[:20]]
        )
    )
    actual = find_near_duplicate_vectors(
        create_dataframe(spark, SCHEMA, enumerate(vectors.tolist())), tile_side=32
    )
    assert_same_rows(actual, brute_force_embedding_duplicates(vectors))


def test_large_dense_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    tiled_row_counts = []
    original_map_tiles = embedding_duplicates.map_tiles

    def map_tiles_spy(tiled_df, *args):
        tiled_row_counts.append(tiled_df.count())
        return original_map_tiles(tiled_df, *args)

    monkeypatch.setattr(embedding_duplicates, "map_tiles", map_tiles_spy)
    vectors = np.random.default_rng(2).normal(size=(15_000, 64))
    vectors[:5000] = vectors[0] + 0.07 * vectors[:5000]
    actual = find_near_duplicate_vectors(
        create_dataframe(spark, SCHEMA, enumerate(vectors.tolist()))
    )
    assert collect_sorted_tuples(
        actual.filter("n_links > 0").groupBy("n_links", "component_id").count()
    ) == [(4999, 0, 5000)]
    assert tiled_row_counts[0] < 10 * len(vectors)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng, vectors = np.random.default_rng(1), []
    for cosine in [0.9500001] * 500 + [0.9499999] * 500:
        anchor, orthogonal = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        vectors += [
            anchor.tolist(),
            (cosine * anchor + np.sqrt(1 - cosine**2) * orthogonal).tolist(),
        ]
    actual = find_near_duplicate_vectors(
        create_dataframe(spark, SCHEMA, enumerate(vectors))
    )
    linked_ids = collect_sorted_column(actual.filter("n_links > 0"), "vec_id")
    assert len(linked_ids) >= 0.99 * 1000 and max(linked_ids) < 1000


def test_handles_edge_case_vectors_and_ids(spark):
    invalid = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("inf")],
        [1, -float("inf")],
    ] * 2
    rows = [
        *enumerate(invalid),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (None, [1, 1]),
        (22, [1, 1, 0]),
    ]
    rows += [(23, [-1, -1]), (23, [-1, -1]), (None, [1, -1])]
    actual = collect_sorted_tuples(
        find_near_duplicate_vectors(
            with_conflicting_columns(create_dataframe(spark, SCHEMA, rows))
        )
    )
    assert actual[2:16] == [(vec_id, 0, vec_id, True) for vec_id in range(14)]
    assert actual[:2] == [(None, 0, None, True), (None, 2, 20, False)]
    assert actual[16:] == [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 0, 22, True),
        *[(23, 1, 23, True)] * 2,
    ]
