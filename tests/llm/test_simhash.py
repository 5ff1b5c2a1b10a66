"""Test SimHash fingerprints, the grid join and connected components against brute force."""

import random

import pytest

from moodmill.llm.components import add_connected_components
from moodmill.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    group_near_duplicates,
)
from moodmill.llm.tasks import join_skewed_groups
from moodmill.llm.tiles import TILE_KEY_COLUMNS, partition_into_tiles
from moodmill.operators.staging import literal_table
from moodmill.session import override_settings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    reference_simhash,
    make_text,
    reference_connected_components,
    collect_sorted_tuples,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def test_groups_match_brute_force_and_deduplication_keeps_one_document_per_group(spark):
    texts = [make_text(n % 12, 1500) + " Edit" * (n // 12) for n in range(48)]
    rows = [
        *enumerate([*texts, "a B", "A\tb", "a b c d", make_text(99, 70_000)]),
        *EDGE_CASE_ROWS,
    ]
    doc_ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_simhash(text or "") for _, text in rows]
    components = reference_connected_components(
        doc_ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    assert len(set(components)) < len(set(fingerprints))
    docs_df = make_documents_df(spark, rows)
    expected = sort_rows(zip(doc_ids, map(to_signed_int64, fingerprints), components))
    assert collect_sorted_tuples(group_near_duplicates(docs_df)) == expected
    deduplicated_rows = {
        row for row, component in zip(rows, components) if row[0] == component
    }
    assert collect_sorted_tuples(
        drop_near_duplicates(docs_df)
    ) == collect_sorted_tuples(make_documents_df(spark, deduplicated_rows))


@pytest.mark.parametrize(
    "distance, segments, block_rows", [(2, 16, 3), (3, 4, 1024), (0, 8, 5)]
)
def test_grid_join_components_match_brute_force(spark, distance, segments, block_rows):
    rng, fingerprints = random.Random(distance), [0, 2**64 - 1, 2**63]
    fingerprints += [rng.getrandbits(64) for _ in range(40)]
    while len(fingerprints) < 400:
        flipped_bits = rng.sample(range(rng.choice([8, 64])), rng.randint(0, 4))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints_df = literal_table(
        spark, enumerate(map(to_signed_int64, fingerprints)), "id bigint, item bigint"
    )
    grouped_df = group_fingerprints(
        fingerprints_df, "id", distance, segments, block_rows
    )
    expected = reference_connected_components(
        range(400),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance,
    )
    assert collect_sorted_tuples(grouped_df.select("id", "component_id")) == sort_rows(
        enumerate(expected)
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_connected_components_merge_chain_and_star_graphs_across_partitions(spark):
    chain = random.Random(1).sample(range(20), 20)
    edges = [*zip(chain, chain[1:]), *((199, leaf) for leaf in range(100, 199))]
    vertices_df = spark.range(200).selectExpr("id AS item", "1000 - id AS first_id")
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        edges = literal_table(spark, edges, "item bigint, other bigint")
        actual = collect_sorted_tuples(
            add_connected_components(vertices_df, edges, hot_rows=50).select(
                "item", "component_id"
            )
        )
    assert actual == sort_rows(
        enumerate([*[981] * 20, *range(980, 900, -1), *[801] * 100])
    )


def test_skewed_bucket_is_split_into_small_tiles(spark):
    members_df = spark.range(3000).selectExpr(
        "id AS item", "if(id < 1000, -1, id) AS bucket"
    )
    tile_sizes = [
        size
        for *_, size in collect_sorted_tuples(
            partition_into_tiles(members_df, 100).groupBy(TILE_KEY_COLUMNS).count()
        )
    ]
    assert len(tile_sizes) == 55 and max(tile_sizes) < 260


def test_skew_join_keeps_hot_key_spread_across_partitions(spark):
    df = spark.range(0, 900, numPartitions=3).selectExpr(
        "if(id % 3 = 0, -1, id) AS key"
    )
    counts_df = df.filter("key != 1").groupBy("key").count()
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_skewed_groups(
            df, counts_df, ["key"], "count", "left", hot_rows=100
        )
        actual = collect_sorted_tuples(
            joined_df.selectExpr("key", "count", "spark_partition_id()")
        )
    assert len(actual) == 900 and [count for key, count, _ in actual if key == 1] == [
        None
    ]
    assert len({partition_id for key, _, partition_id in actual if key == -1}) == 3
