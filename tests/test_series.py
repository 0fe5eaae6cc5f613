"""Ordered operators return the same rows whether or not a series is partitioned across tasks."""

import random
import re
from dataclasses import replace
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from pricecast import settings
from pricecast.operators import series as ops
from pricecast.operators.series import BLOCK, OWN, Series, SeriesLookup
from tests.support import assert_rows_equal, create_df, spark_settings

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
SCHEMA = "key string, time bigint, id bigint, value double"
KEYED_SERIES = Series(by=("key",), order=("time", "id"))
SINGLE_SERIES = Series(by=(), order=("time", "id"))

# IDs are evenly distributed, so they are partitioned by period. Time is too skewed: one period is oversized.
SERIES_PARTITIONINGS = {
    "keyed": KEYED_SERIES,
    "single": SINGLE_SERIES,
    "keyed-periods": Series(by=("key",), order=("id",), period=9),
    "single-periods": Series(by=(), order=("id",), period=40),
    "crowded-period": replace(KEYED_SERIES, period=10),
}


def make_rows() -> list[tuple]:
    """Generate two long series (one with a null key, one skewed to one timestamp) and some short ones."""
    rng = random.Random(0)
    keys = ["hot"] * 700 + [None] * 230 + ["Hot"] * 100 + ["one"] + ["few"] * 5
    rows = [
        (
            key,
            0 if index < 400 else rng.randrange(-50, 50),
            index,
            rng.choice([None, rng.random()]),
        )
        for index, key in enumerate(keys)
    ]
    return rng.sample(rows, len(rows))


ROWS = make_rows()


def get_sorted_groups(series: Series) -> list[list[tuple]]:
    def get_group_key(row: tuple) -> str:
        return repr(row[0]) if series.by else ""

    sorted_rows = sorted(
        ROWS, key=lambda row: (get_group_key(row), *row[-1 - len(series.order) : -1])
    )
    return [list(rows) for _, rows in groupby(sorted_rows, get_group_key)]


def add_row_numbers(df, series: Series):
    blocks_df = ops.split_into_overlapping_blocks(df, series, before=30)
    return blocks_df.where(OWN).drop(BLOCK, OWN)


@pytest.fixture
def rows(spark):
    return create_df(spark, SCHEMA, ROWS)


@pytest.fixture(params=SERIES_PARTITIONINGS.values(), ids=SERIES_PARTITIONINGS.keys())
def series(request, either_limits) -> Series:
    return request.param


def test_row_numbers(rows, series):
    expected = [
        (*row, row_no)
        for group in get_sorted_groups(series)
        for row_no, row in enumerate(group, 1)
    ]
    assert_rows_equal(add_row_numbers(rows, series), expected)


def test_with_previous_values(rows, series):
    expected = [
        (*row, group[i - 1][2] if i else None)
        for group in get_sorted_groups(series)
        for i, row in enumerate(group)
    ]
    assert_rows_equal(
        ops.with_previous_values(rows, series, {"previous_id": "id"}), expected
    )


def test_with_preceding_max(rows, series):
    expected = [
        (*row, max((r[3] for r in group[:i] if r[3] is not None), default=None))
        for group in get_sorted_groups(series)
        for i, row in enumerate(group)
    ]
    assert_rows_equal(
        ops.with_preceding_max(rows, series, "peak", F.col("value")), expected
    )


def test_get_latest_rows(rows, series):
    expected = [
        (*row, recency)
        for group in get_sorted_groups(series)
        for recency, row in enumerate(group[:-8:-1], 1)
    ]
    assert_rows_equal(ops.get_latest_rows(rows, series, 7), expected)


def test_blocks_respect_size_limit_with_duplicate_timestamps(rows, tiny_limits):
    blocks_df = ops.split_into_overlapping_blocks(
        rows, KEYED_SERIES, before=30, after=1
    )
    sizes_df = blocks_df.groupBy("key", BLOCK).count()
    assert sizes_df.agg(F.max("count")).first()[0] == 100 + 30 + 1


@pytest.mark.parametrize("broadcast_bytes", [0, 1_000_000])
def test_period_blocks_cover_full_window_frame(spark, broadcast_bytes):
    """Cover null and negative timestamps, a dense range, a gap, and single-row periods."""
    times = (
        [None] * 7 + [i // 3 for i in range(-90, 90)] + list(range(1_000, 3_000, 25))
    )
    df = create_df(
        spark, SCHEMA, [("key", time, i, None) for i, time in enumerate(times)]
    )
    limits = {
        settings.BLOCK_ROWS_KEY: 40,
        settings.BROADCAST_BYTES_KEY: broadcast_bytes,
    }
    with spark_settings(spark, limits):
        blocks_pdf = ops.split_into_overlapping_blocks(
            df, replace(KEYED_SERIES, period=5), before=55, after=3
        ).toPandas()
        latest_df = ops.get_latest_rows(
            df, replace(KEYED_SERIES, period=5), len(times) - 2
        )
        assert sorted(row.id for row in latest_df.collect()) == list(
            range(2, len(times))
        )
    assert (blocks_pdf.row_no == blocks_pdf.id + 1).all()
    assert sorted(blocks_pdf[blocks_pdf[OWN]].id) == list(range(len(times)))
    for _, block in blocks_pdf.groupby(BLOCK):
        frame_ids = {
            i for row_id in block[block[OWN]].id for i in range(row_id - 55, row_id + 4)
        }
        assert set(block.id) >= frame_ids & set(range(len(times)))
        assert len(block) < 150


@pytest.mark.parametrize(
    ("cut", "is_sorted"), [("keyed-periods", False), ("crowded-period", True)]
)
def test_presorts_rows_only_for_oversized_period(spark, rows, capsys, cut, is_sorted):
    with spark_settings(spark, {settings.BLOCK_ROWS_KEY: 100}):
        ops.with_previous_values(
            rows, SERIES_PARTITIONINGS[cut], {"before": "value"}
        ).explain()
    plan = capsys.readouterr().out
    assert ("_serial" in plan) == is_sorted
    assert len(re.findall(rf"Exchange hashpartitioning\(key#\d+, {BLOCK}#", plan)) == 1
    assert "SortMergeJoin" not in plan


def test_falls_back_when_long_series_count_exceeds_max_listed(
    rows, tiny_limits, monkeypatch
):
    monkeypatch.setattr(ops, "MAX_LISTED", 1)
    split = ops.split_by_length(rows, KEYED_SERIES)
    assert split.short is None and not split.few_long
    expected = [
        (*row, row_no)
        for group in get_sorted_groups(KEYED_SERIES)
        for row_no, row in enumerate(group, 1)
    ]
    assert_rows_equal(add_row_numbers(rows, KEYED_SERIES), expected)


def test_lookup_joins_every_row_with_matching_key(spark, rows, either_limits):
    values_by_key = {"hot": 1, None: 2, "few": 3, "absent": 4}
    lookup = SeriesLookup(
        create_df(spark, "key string, fact int", list(values_by_key.items())), ["key"]
    )
    assert_rows_equal(
        lookup.attach(rows),
        [(*row, values_by_key[row[0]]) for row in ROWS if row[0] in values_by_key],
    )


def test_salting_spreads_only_hot_keys_across_partitions(rows, tiny_limits):
    lookup = SeriesLookup(rows.groupBy("key").count(), ["key"])
    with spark_settings(rows.sparkSession, NO_AUTO_BROADCAST_CONF):
        key_partitions_df = (
            lookup.attach(rows).select("key", F.spark_partition_id()).distinct()
        )
        partition_counts = dict(key_partitions_df.groupBy("key").count().collect())
    assert partition_counts["hot"] > 2 and partition_counts["few"] == 1


def test_large_lookup_is_not_broadcast(rows, tiny_limits):
    assert not SeriesLookup(rows.groupBy("key").count(), ["key"]).is_small
