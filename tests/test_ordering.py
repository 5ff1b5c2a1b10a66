"""Test that the operators' hot-key code paths return the same rows as the default paths."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import desc

from moodmill.operators.ordering import moving_mean, add_running_totals, top_n_per_group
from moodmill.operators.skew import find_hot_keys, join_lookup
from moodmill.operators.staging import literal_table
from tests.support import collect_by_key

PARAMETRIZE_HOT_ROWS = pytest.mark.parametrize(
    "hot_rows", [10_000, 50], ids=["ordinary", "hot"]
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    keys = ["hot"] * 10 + [None] * 4 + list("abcdefgh")
    return [
        (row_id, rng.choice(keys), rng.randrange(5), rng.random())
        for row_id in range(600)
    ]


@pytest.fixture
def table(spark, rows):
    """Yield a DataFrame with AQE coalescing off, so range partitions stay separate as at scale."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield literal_table(spark, rows, "id bigint, key string, day int, value double")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def group_rows(rows):
    sorted_rows = sorted(rows, key=lambda row: (str(row[1]), -row[2], row[0]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[1])]


def test_find_hot_keys_includes_null_key(table):
    assert {row.key for row in find_hot_keys(table, ["key"], 50).collect()} == {
        "hot",
        None,
    }
    assert find_hot_keys(table, ["key"], 600) is None


@PARAMETRIZE_HOT_ROWS
def test_running_totals(table, rows, hot_rows):
    totals = {"so_far": "value", "number": "1L"}
    actual = collect_by_key(
        add_running_totals(table, ["key"], [desc("day"), "id"], totals, hot_rows), "id"
    )
    assert len(actual) == len(rows)
    for group in group_rows(rows):
        sums = accumulate(row[3] for row in group)
        assert [actual[row[0]]["so_far"] for row in group] == pytest.approx(list(sums))
        assert [actual[row[0]]["number"] for row in group] == list(
            range(1, len(group) + 1)
        )


@PARAMETRIZE_HOT_ROWS
@pytest.mark.parametrize("span", [1, 3, 30])
def test_moving_mean(table, rows, hot_rows, span):
    smoothed = moving_mean(table, ["key"], [desc("day"), "id"], "value", span, hot_rows)
    actual = collect_by_key(smoothed, "id")
    assert len(actual) == len(rows)
    for group in group_rows(rows):
        for position, row in enumerate(group, start=1):
            window = [window_row[3] for window_row in group[:position][-span:]]
            assert actual[row[0]]["position"] == position
            assert actual[row[0]]["moving_mean"] == pytest.approx(
                sum(window) / len(window)
            )


@pytest.mark.parametrize("hot_rows", [10, 1])
def test_ungrouped_moving_mean_ignores_nulls(spark, hot_rows):
    series = literal_table(spark, enumerate([1.0, None, 3.0]), "day int, value double")
    smoothed = moving_mean(series, [], ["day"], "value", 30, hot_rows).orderBy("day")
    assert [row.moving_mean for row in smoothed.collect()] == [1.0, 1.0, 2.0]


def test_top_n_per_group_limits_each_partition_before_shuffle(table, rows, capsys):
    top_df = top_n_per_group(table, ["key"], [desc("day"), "id"], 2, "rank")
    assert set(collect_by_key(top_df, "id")) == {
        row[0] for group in group_rows(rows) for row in group[:2]
    }
    top_df.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out


@pytest.mark.parametrize("broadcast_rows, hot_rows", [(100, 50), (1, 10_000), (1, 50)])
def test_join_lookup_keeps_every_row_once(spark, table, rows, broadcast_rows, hot_rows):
    codes = {"hot": 1, None: 2, "a": 3, "unused": 4}
    lookup = literal_table(spark, codes.items(), "key string, code int")
    joined = join_lookup(table, lookup, ["key"], broadcast_rows, hot_rows)
    assert sorted(joined.collect()) == [(*row, codes.get(row[1])) for row in rows]
