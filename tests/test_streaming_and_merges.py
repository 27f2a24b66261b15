"""Streams and incremental merges agree with one pass over all rows, whatever the file order or time zone."""

from datetime import datetime, timedelta

import pytest
from helpers import event_line, write_table

from quarry.plans import events, ratings
from quarry.streaming import jobs

START = datetime(2026, 3, 1, 22, 30)


def stamp(when):
    return when.strftime("%Y-%m-%dT%H:%M:%S.000000Z")


def event_rows(first, count, skew=timedelta(0)):
    """Made-up log lines, one every 50 minutes, collected 10 minutes after the event."""
    rows = []
    for k in range(first, first + count):
        at = START + timedelta(minutes=50 * k)
        rows.append((k, f"f{k}", 1, at + timedelta(minutes=10), event_line(f"name {k % 3}", str(k), stamp(at + skew))))
    return rows


def test_hourly_stream_counts_every_timely_line(spark, tables_dir):
    # Files come newest first; one clock is days ahead; one line is seven hours late.
    folder = f"{tables_dir}/event_lines.parquet"
    chunks = [event_rows(40, 20), event_rows(100, 1, timedelta(days=4)), event_rows(0, 20),
              event_rows(101, 1, -timedelta(hours=7))]
    from quarry.sources.tables import EVENT_LINES
    for rows in chunks[:2]:
        spark.createDataFrame(rows, EVENT_LINES).coalesce(1).write.mode("append").parquet(folder)
    run = f"{tables_dir}/run"
    first = jobs.event_hourly_windows_streaming(spark, tables_dir, run, batch_files=1)
    assert first.agg({"n": "sum"}).first()[0] == 21
    for rows in chunks[2:]:
        spark.createDataFrame(rows, EVENT_LINES).coalesce(1).write.mode("append").parquet(folder)
    for _ in range(2):
        after = jobs.event_hourly_windows_streaming(spark, tables_dir, run, batch_files=1)
        assert after.agg({"n": "sum", "total": "sum"}).first().asDict() == {
            "sum(n)": 41, "sum(total)": float(sum(range(20)) + sum(range(40, 60)) + 100)}


@pytest.fixture(params=["UTC", "America/Los_Angeles"])
def zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_days_are_utc_days(spark, tables_dir, zone):
    write_table(spark, tables_dir, "event_lines", [
        (1, "f", 1, START, event_line("a", "1", "2026-03-01T23:59:59.999999Z")),
        (2, "f", 2, START, event_line("a", "2", "2026-03-02T00:00:00.000000Z"))])
    days = {str(r.day): r.n for r in events.event_daily_rollup(spark, tables_dir).collect() if r.day}
    assert days == {"2026-03-01": 1, "2026-03-02": 1}


def test_merged_event_days_are_not_read_again(spark, tables_dir):
    out = f"{tables_dir}/out"
    write_table(spark, tables_dir, "event_lines", event_rows(0, 10))
    before = sorted(map(tuple, events.event_stats_incremental_merge(spark, tables_dir, out).collect()))
    assert sorted(map(tuple, events.event_stats_incremental_merge(spark, tables_dir, out).collect())) == before
    write_table(spark, tables_dir, "event_lines", event_rows(60, 10))
    both = events.event_stats_incremental_merge(spark, tables_dir, out).agg({"n": "sum"}).first()[0]
    assert both == 20


def test_days_that_got_more_rows_are_merged_again(spark, tables_dir):
    out = f"{tables_dir}/out"
    for rows in (5, 8, 8):
        write_table(spark, tables_dir, "event_lines", event_rows(0, rows))
        assert events.event_stats_incremental_merge(spark, tables_dir, f"{out}/events").agg({"n": "sum"}).first()[0] == rows
        write_table(spark, tables_dir, "ratings", [(k, 1, k + 1, 4.0, START) for k in range(rows)])
        assert ratings.rating_cells_merge(spark, tables_dir, f"{out}/ratings").count() == rows


def test_older_rating_does_not_revive_a_deleted_cell(spark, tables_dir):
    out = f"{tables_dir}/out"
    write_table(spark, tables_dir, "ratings", [(5, 1, 1, 0.0, START), (6, 1, 2, 4.0, START)])
    assert [r.item_id for r in ratings.rating_cells_merge(spark, tables_dir, out).collect()] == [2]
    write_table(spark, tables_dir, "ratings", [(4, 1, 1, 3.0, START + timedelta(days=1))])
    assert [r.item_id for r in ratings.rating_cells_merge(spark, tables_dir, out).collect()] == [2]
