import random
from collections import Counter

import pyarrow as pa
import pytest

from offerlake.llm.batches import rebatch_by_bytes, rebatch_by_key, iter_word_blocks
from offerlake.llm.components import min_value_per_component
from offerlake.llm.tiles import assign_tiles
from tests.llm.corpus import reference_connected_components
from tests.support import collect_dicts, create_dataframe, collect_sorted_tuples


@pytest.mark.usefixtures("as_if_large")
def test_multi_pass_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(700, 1000)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2300, 2600)) for _ in range(250)
    ]
    nodes = {node for edge in edges for node in edge}
    nodes_df = create_dataframe(
        spark, "node long, value long", [(node, node) for node in nodes]
    )
    actual = min_value_per_component(
        nodes_df,
        create_dataframe(spark, "source long, target long", edges).repartition(7),
        100,
    )
    assert dict(collect_sorted_tuples(actual)) == reference_connected_components(
        nodes, edges
    )


def test_tiles_have_bounded_size_and_cover_each_pair_exactly_once(spark):
    entries = [(0, node, node % 3 > 0, node % 2 > 0) for node in range(300) if node % 6]
    entries += [(1, 1, True, True), (2, 1, True, False), (2, 2, True, False)]
    tiles = {}
    schema = "bucket long, node long, is_member boolean, is_probe boolean"
    for row in collect_dicts(
        assign_tiles(create_dataframe(spark, schema, entries), 40)
    ):
        tiles.setdefault(row["tile"], []).append(row)
    same_tile_pairs = [(a, b) for rows in tiles.values() for a in rows for b in rows]
    pair_counts = Counter(
        (a["node"], b["node"])
        for a, b in same_tile_pairs
        if a["is_member"] and b["is_probe"]
    )
    assert pair_counts == Counter(
        (a, b) for a in range(300) for b in range(300) if a % 3 and b % 2
    )
    assert max(map(len, tiles.values())) < 120


def test_rebatching_preserves_rows_and_does_not_split_groups():
    keys = sorted(random.Random(0).choices(range(30), [1] * 29 + [20], k=200))
    for batch_size in (1, 7, 200):
        batches = pa.table(
            {"key": keys, "text": ["x" * key for key in keys]}
        ).to_batches(batch_size)
        blocks = [
            block["key"].to_pylist() for block in rebatch_by_key(batches, "key", 5)
        ]
        assert sum(blocks, []) == keys and sum(
            len(set(block)) for block in blocks
        ) == len(set(keys))
        assert (
            sum(
                (
                    block["key"].to_pylist()
                    for block in rebatch_by_bytes(batches, "text", 20)
                ),
                [],
            )
            == keys
        )
    assert list(iter_word_blocks(b" a bb\t\tccccc    d", 2)) == [
        [b"a"],
        [b"bb"],
        [b"ccccc"],
        [b"d"],
    ]
