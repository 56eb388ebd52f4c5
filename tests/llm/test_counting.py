from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    row,
    table,
    collect_sorted_tuples,
)
from tillhouse.llm import steps
from tillhouse.llm.counting import FAN_OUT, Blocks, plan_aggregation_stages
from tillhouse.llm.words import Words, splitmix64_mix


@pytest.mark.parametrize("fan_out, hops", [(FAN_OUT, 1), (12, 2), (5, 3)])
def test_counts_are_independent_of_number_of_aggregation_stages(spark, fan_out, hops):
    rows = [
        row(n, generate_text(n, 40) + " everywhere") for n in range(100)
    ] + EDGE_CASE_ROWS[:5]
    blocks = Blocks.of(
        table(spark, rows).select("text"),
        block_bytes=500,
        partition_entries=100,
        fan_out=fan_out,
    )
    assert len(blocks.hops) == hops

    def attach_word_counts(block, get_counts):
        words = Words.of(block["text"])
        inverse_indices = np.unique(words.hashes(), return_inverse=True)[1]
        return pa.table(
            {
                "word": words.to_arrow().cast(pa.binary()),
                "count": get_counts(0)[inverse_indices],
            }
        )

    counts_df = blocks.corpus_counts(
        lambda block: np.unique(Words.of(block["text"]).hashes(), return_counts=True)
    )
    actual_df = blocks.join_counts(
        counts_df, attach_word_counts, "word binary, count long"
    )
    expected = Counter(word for r in rows for word in (r[1] or "").encode().split())
    assert collect_sorted_tuples(actual_df) == sort_rows(
        (word, expected[word]) for word in expected.elements()
    )


@pytest.mark.parametrize("partitions", [100, 100_000, 10_000_000])
def test_task_fan_in_and_fan_out_stay_bounded_as_corpus_grows(partitions):
    num_blocks = 2 * partitions
    stages = plan_aggregation_stages(num_blocks, partitions)
    assert stages[-1].ranges >= partitions and stages[-1].pools == 1
    hashes = np.sort(splitmix64_mix(np.arange(200_000, dtype=np.uint64)))
    num_ranges = 1
    num_senders = num_blocks
    for stage in stages:
        shuffle_rows = stage.shares(
            7, hashes // np.uint64(num_ranges), np.ones(len(hashes), int)
        )
        assert len(shuffle_rows) <= FAN_OUT and num_senders / stage.pools <= FAN_OUT
        num_ranges = stage.ranges
        num_senders = stage.pools


def test_concurrent_steps_restore_session_conf(spark, settings):
    settings({steps._SHUFFLE_CLEANUP_CONF: "false"})
    with ThreadPoolExecutor(4) as pool:
        row_counts = pool.map(
            lambda num_rows: steps.materialise_step(
                spark.range(num_rows).distinct(), "step"
            ).count(),
            range(8),
        )
    assert list(row_counts) == list(range(8))
    assert spark.conf.get(steps._SHUFFLE_CLEANUP_CONF) == "false"


def test_blocks_and_counts_are_written_in_small_row_groups(spark, settings):
    def get_row_group_sizes(df) -> list[int]:
        file_metadata = [
            pq.read_metadata(path.removeprefix("file:")) for path in df.inputFiles()
        ]
        return [
            metadata.row_group(i).num_rows
            for metadata in file_metadata
            for i in range(metadata.num_row_groups)
        ]

    settings({"spark.sql.shuffle.partitions": "1"})
    texts_df = (
        table(spark, [row(n, generate_text(n, 200)) for n in range(60)])
        .select("text")
        .coalesce(1)
    )
    blocks = Blocks.of(texts_df, block_bytes=500, partition_entries=400)
    assert get_row_group_sizes(blocks.rows) == [1] * 60
    counts_df = blocks.corpus_counts(
        lambda block: np.unique(Words.of(block["text"]).hashes(), return_counts=True)
    )
    assert max(get_row_group_sizes(counts_df)) == FAN_OUT
