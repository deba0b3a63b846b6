import random
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from offerlake.llm import pigeonhole, queries
from offerlake.llm.crowded_buckets import split_skewed_buckets
from offerlake.llm.simhash import (
    deduplicate_by_group,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    reference_connected_components,
    write_corpus,
)
from tests.support import (
    assert_same_rows,
    collect_sorted_column,
    create_dataframe,
    collect_sorted_tuples,
)

ENTRY_SCHEMA = "bucket long, node long, is_member boolean, is_probe boolean"


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_hamming_pairs(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    ).tolist()


def brute_force_simhash_duplicates(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    for i, root in reference_connected_components(
        range(len(rows)), find_hamming_pairs(fingerprints, 3)
    ).items():
        yield dict(
            doc_id=rows[i][0],
            fingerprint=f"{fingerprints[i]:016x}",
            component_id=rows[root][0],
        )


def test_full_corpus_matches_brute_force(spark, data_dir, corpus):
    assert_same_rows(
        queries.simhash_duplicates(spark, data_dir),
        brute_force_simhash_duplicates(corpus),
    )


def test_handles_edge_cases_long_documents_and_near_duplicate_cluster(spark, tmp_path):
    near_duplicates = [
        (n, f"{generate_text(0, 300)} {generate_text(n, n % 9)}")
        for n in range(10, 150)
    ]
    rows = [*EDGE_CASE_ROWS, *near_duplicates, (1, "Two\x0bWORDS"), (2, "two\xa0words")]
    rows += [(3, generate_text(1, 100_000)), (4, "x" * 70_000 + " y")]
    assert_same_rows(
        queries.simhash_duplicates(spark, write_corpus(tmp_path, documents=rows)),
        brute_force_simhash_duplicates(rows),
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("distance", "parts"), [(3, 4), (3, 2), (5, 3)])
def test_preserves_components_with_skewed_bits_unequal_thresholds_and_small_tiles(
    spark, monkeypatch, distance, parts
):
    monkeypatch.setattr(pigeonhole, "partition_count", lambda *_: parts)
    monkeypatch.setattr(pigeonhole, "PROBE_COST", 0.1)
    rng = random.Random(distance)
    fingerprints = [
        rng.getrandbits(64) & rng.choice([2**64 - 1, 2**64 - 2**36]) for _ in range(300)
    ]
    for _ in range(700):
        flipped_bits = rng.sample(range(64), distance + rng.randint(-1, 1))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = list(set(fingerprints))
    nodes = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges_df = build_fingerprint_edges(
        create_dataframe(spark, "node long", zip(nodes)), distance, tile_side=16
    )
    expected = [
        (nodes[i], nodes[j]) for i, j in find_hamming_pairs(fingerprints, distance)
    ]
    assert reference_connected_components(
        nodes, collect_sorted_tuples(edges_df)
    ) == reference_connected_components(nodes, expected)


def test_splitting_skewed_bucket_preserves_edges_and_reduces_candidate_pairs(spark):
    rng = random.Random(0)
    variable_bits_mask = 0xFFF0_0000_0003_F03F
    fingerprints = list(
        {rng.getrandbits(64) & variable_bits_mask | 1 << 40 for _ in range(3000)}
    )
    nodes = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    entries = [(0, node, True, True) for node in nodes] + [(1, 5, True, False)]
    split_entries = collect_sorted_tuples(
        split_skewed_buckets(
            create_dataframe(spark, ENTRY_SCHEMA, entries), max_distance=3, tile_side=8
        )
    )
    buckets_by_node = defaultdict(set)
    for bucket, node, _, _ in split_entries:
        buckets_by_node[node].add(bucket)
    edges = [
        (nodes[i], nodes[j]) for i, j in find_hamming_pairs(fingerprints, 3) if i < j
    ]
    assert len(edges) > 300 and all(
        buckets_by_node[src] & buckets_by_node[dst] for src, dst in edges
    )
    assert (
        sum(size**2 for size in Counter(row[0] for row in split_entries).values())
        < len(nodes) ** 2 / 40
    )
    assert (1, 5, True, False) in split_entries


def test_bucket_is_unchanged_when_splitting_would_not_reduce_pairs(spark):
    entries = [(0, node, True, True) for node in range(256)]
    assert (
        collect_sorted_tuples(
            split_skewed_buckets(
                create_dataframe(spark, ENTRY_SCHEMA, entries),
                max_distance=3,
                tile_side=8,
            )
        )
        == entries
    )


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 5, 40)).cumsum(axis=1)
    for cost, allocation in zip(
        costs.transpose(2, 0, 1), pigeonhole.allocate_thresholds(costs).T
    ):
        valid_allocations = [
            option for option in product(range(5), repeat=3) if sum(option) == 4
        ]
        assert tuple(allocation) == min(
            valid_allocations, key=lambda option: cost[range(3), option].sum()
        )


def test_probe_planner_skips_partition_with_hot_key():
    histograms = np.ones((4, 2**16))
    histograms[2, 0] = 1e6
    planner = pigeonhole.ProbePlanner(
        np.arange(64).reshape(4, 16).tolist(), histograms, 3
    )
    skewed, uniform = planner.allowances(np.array([0, -1])).T
    assert (
        skewed[2] == 0
        and sorted(skewed) == [0, 1, 1, 2]
        and uniform.tolist() == [1, 1, 1, 1]
    )


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    bits = (
        np.tile(rng.random((2000, 4)) < 0.5, 16) ^ (rng.random((2000, 64)) < 0.2)
    ).astype(float)
    partitions = pigeonhole.group_correlated_bits(bits.T @ bits, len(bits), 4)
    assert sorted(map(sorted, partitions)) == [
        list(range(start, 64, 4)) for start in range(4)
    ]
    assert [
        pigeonhole.partition_count(size, 3) for size in (0, 10**6, 10**8, 10**10)
    ] == [4, 4, 3, 2]


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (999, generate_text(904, 60).replace(" ", "\n")),
            (905, generate_text(905, 40) + " "),
        ],
    )
    deduplicated_df = deduplicate_by_group(docs_df, find_near_duplicate_groups(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_column(deduplicated_df, "doc_id") == [
        None,
        -(2**63),
        901,
        904,
        905,
        905,
        2**63 - 1,
    ]
