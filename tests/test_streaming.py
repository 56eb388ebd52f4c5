"""Arrival order, batch boundaries, stops and restarts must not show in any stream's result."""

import random
from pathlib import Path

import pytest

from tests.building import at, order, response
from tests.comparing import assert_matches_expected_sql, rows_of
from tests.stopping import stop_before_commit
from tillhouse.plans.compaction import compact
from tillhouse.sinks.versioned import VersionedTable, label_of
from tillhouse.streaming import corrections, facts, matching, resent, sessions, totals

# Each job, and how many versioned tables a batch commits to.
JOBS = {
    facts.stream_orders_fact: 0,
    facts.stream_order_items_fact: 0,
    facts.stream_whole_sales: 1,
    resent.stream_drop_resent_orders: 1,
    totals.stream_hourly_cafe_revenue: 1,
    totals.stream_category_profit: 1,
    totals.stream_feed_failure_alerts: 2,
    corrections.stream_corrected_cafe_totals: 3,
    matching.stream_match_orders_items: 2,
    sessions.stream_trading_sessions: 2,
}


def drop_last_batch_commit(output_dir: str) -> None:
    """As if the process had died after storing a batch but before noting that it had."""
    (notes,) = Path(output_dir).glob("**/_checkpoint/commits")
    last = max(int(note.name) for note in notes.iterdir() if note.name.isdigit())
    for note in notes.glob(f"*{last}*"):
        note.unlink()


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_shuffled_arrivals_with_stops(spark, awkward, tables, tmp_path, job):
    out = str(tmp_path / "out")
    feeds = {name: list(awkward[name]) for name in ("api_responses", "landed_files")}
    for rows in feeds.values():
        random.Random(4).shuffle(rows)
    tables(menu_items=awkward["menu_items"])

    def arrive(part: int) -> str:
        return tables(**{name: rows[part::3] for name, rows in feeds.items()})

    job(spark, arrive(0), out)

    data_dir = arrive(1)
    if JOBS[job]:
        with stop_before_commit(JOBS[job]):
            job(spark, data_dir, out)
    job(spark, arrive(2), out)
    drop_last_batch_commit(out)

    for _ in range(2):
        assert_matches_expected_sql(job, job(spark, data_dir, out), data_dir)


def make_sale_response(
    number: int, time: str, fetched: str = "2024-07-09 10:00", **fields
) -> dict:
    return response(
        number, {"order": order(fields.pop("id", number), time, **fields)}, fetched
    )


def test_a_late_sale_joins_two_sessions_across_midnight(spark, tables, tmp_path):
    out = str(tmp_path / "out")
    times = [
        "2024-06-20 12:00",
        "2024-06-25 12:00",
        "2024-07-01 23:30",
        "2024-07-02 01:30",
    ]
    data_dir = tables(
        api_responses=[make_sale_response(n, time) for n, time in enumerate(times)]
    )
    assert sessions.stream_trading_sessions(spark, data_dir, out).count() == 4

    tables(api_responses=[make_sale_response(9, "2024-07-02 00:30")])
    found = rows_of(sessions.stream_trading_sessions(spark, data_dir, out))
    assert found[2:] == [(1, at("2024-07-01 23:30"), at("2024-07-02 01:30"), 3)]
    changed = VersionedTable.open(spark, f"{out}/sessions").partitions_changed_since(1)
    assert changed == ["2024-07-01", "2024-07-02"]


def test_a_year_old_sale_leaves_the_later_sessions_untouched(spark, tables, tmp_path):
    out = str(tmp_path / "out")
    data_dir = tables(
        api_responses=[
            make_sale_response(day, f"2024-07-0{day} 09:00") for day in range(1, 8)
        ]
    )
    sessions.stream_trading_sessions(spark, data_dir, out)
    tables(
        api_responses=[
            make_sale_response(10, "2023-07-03 09:00"),
            make_sale_response(11, "2024-07-07 09:30"),
        ]
    )
    assert sessions.stream_trading_sessions(spark, data_dir, out).count() == 8
    assert VersionedTable.open(spark, f"{out}/sessions").partitions_changed_since(
        1
    ) == ["2023-07-03", "2024-07-07"]


def test_a_moved_order_reads_only_its_own_bucket(spark, tables, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    times = ["2024-07-01 10:00", "2024-07-01 11:00", "2024-07-01 12:00"]
    data_dir = tables(
        api_responses=[
            make_sale_response(n, "2024-07-01", time, id=n * 2**20)
            for n, time in enumerate(times)
        ]
    )
    corrections.stream_corrected_cafe_totals(spark, data_dir, out)

    read_folders = VersionedTable.read_folders
    buckets = set()

    def noting(table: VersionedTable, folders):
        buckets.update(
            label_of(folder) for folder in folders if table.path.endswith("/orders")
        )
        return read_folders(table, folders)

    monkeypatch.setattr(VersionedTable, "read_folders", noting)
    tables(
        api_responses=[
            make_sale_response(
                9, "2024-07-01", "2024-07-02 09:00", id=2 * 2**20, establishment_id=7
            )
        ]
    )
    assert rows_of(corrections.stream_corrected_cafe_totals(spark, data_dir, out)) == [
        (1, 2, 20.0, at("2024-07-01 11:00")),
        (7, 1, 10.0, at("2024-07-02 09:00")),
    ]
    assert buckets == {"2"}


def test_compacting_the_counted_orders_does_not_count_them_again(
    spark, tables, tmp_path
):
    out = str(tmp_path / "out")
    for number in range(3):
        data_dir = tables(
            api_responses=[make_sale_response(number, "2024-07-01 09:00")]
        )
        found = sessions.stream_trading_sessions(spark, data_dir, out)
        compact(VersionedTable.open(spark, f"{out}/orders"))
    assert rows_of(found, "orders") == [(3,)]


def test_a_correction_takes_an_order_and_its_time_from_a_cafe(spark, tables, tmp_path):
    out = str(tmp_path / "out")
    data_dir = tables(
        api_responses=[
            make_sale_response(
                1, "2024-07-01", "2024-07-01 10:00", id=2**30, establishment_id=None
            ),
            make_sale_response(
                2, "2024-07-01", "2024-07-01 11:00", establishment_id=None
            ),
            make_sale_response(3, "2024-07-01", "2024-07-01 12:00", establishment_id=5),
        ]
    )
    corrections.stream_corrected_cafe_totals(spark, data_dir, out)
    tables(
        api_responses=[
            make_sale_response(10 + n, "2024-07-01", "2024-07-02 09:00", id=n)
            for n in (2, 3)
        ]
    )
    assert rows_of(corrections.stream_corrected_cafe_totals(spark, data_dir, out)) == [
        (None, 1, 10.0, at("2024-07-01 10:00")),
        (1, 2, 20.0, at("2024-07-02 09:00")),
    ]


def test_later_polls_undo_an_alert(spark, tables, tmp_path):
    out = str(tmp_path / "out")
    data_dir = tables(api_responses=[response(n, None, status=503) for n in range(3)])
    assert totals.stream_feed_failure_alerts(spark, data_dir, out).count() == 4
    tables(api_responses=[response(10 + n, "{}") for n in range(4)])
    assert totals.stream_feed_failure_alerts(spark, data_dir, out).isEmpty()


def test_a_batch_rewrites_only_the_days_it_touches(spark, tables, tmp_path):
    out = str(tmp_path / "out")
    data_dir = tables(
        api_responses=[
            make_sale_response(day, f"2024-07-0{day} 09:00") for day in range(1, 8)
        ]
    )
    totals.stream_hourly_cafe_revenue(spark, data_dir, out)
    tables(api_responses=[make_sale_response(9, "2024-07-03 09:30")])
    totals.stream_hourly_cafe_revenue(spark, data_dir, out)
    assert VersionedTable.open(spark, out).partitions_changed_since(1) == ["2024-07-03"]
