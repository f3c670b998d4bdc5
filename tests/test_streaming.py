"""Tests for streaming queries with restarts, replayed batches and late-arriving trades."""

import os
import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from swaptally.models import marts
from swaptally.models.staging import stage_trades
from swaptally.models.states import MARKET_STATE, TRADER_STATE
from swaptally.plans.build import trader_positions_job
from swaptally.plans.load import csv_rejected_lines_job
from swaptally.sources import csv_files, schemas
from swaptally.sources.state_tables import StateTable
from swaptally.sources.tables import Table
from swaptally.streaming import alerts, feeds, ingest, windows
from swaptally.streaming.marts import (
    stream_pnl_after_backfill_job,
    stream_trader_positions_job,
)
from swaptally.streaming.runner import await_all, maintain_state, start_stream
from tests.builders import (
    ANCHORS,
    USDC,
    at,
    buy,
    make_csv_file_rows,
    csv_line,
    create_df,
    make_insert_row,
    only,
    sell,
    values,
    write_table,
)
from tests.comparison import fetch_sql_records


class SwapFileSource:
    """A streaming file source backed by a directory of Parquet swap files."""

    def __init__(self, spark, folder):
        folder.mkdir()
        self._folder = folder
        self.trades = feeds.watch_folder(spark, str(folder), schemas.TRADES)
        self.staged = stage_trades(self.trades, ANCHORS)

    def send(self, *trades):
        write_table(
            self._folder / f"{len(list(self._folder.iterdir()))}.parquet", trades
        )


@pytest.fixture
def feed(spark, tmp_path):
    return SwapFileSource(spark, tmp_path / "feed")


@pytest.fixture
def crash_and_resume(monkeypatch):
    """Fail a stream between its first write and the checkpoint commit, then restart it."""
    original_append = Table.append

    def append_then_fail(table, df, batch):
        original_append(table, df, batch)
        raise OSError("machine lost")

    def run(start_query):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            patch.setattr(Table, "append", append_then_fail)
            await_all([start_query()])
        await_all([start_query()])

    return run


def process_available_files(feed, state, output_dir):
    await_all([maintain_state(feed.staged, state, output_dir)])
    return StateTable(feed.staged.sparkSession, output_dir, state).read()


def test_replayed_batch_counts_once_and_duplicate_trade_counts_twice(
    feed, output_dir, crash_and_resume
):
    feed.send(buy(1, 1, second=60), buy(1, 1, second=60))
    crash_and_resume(lambda: maintain_state(feed.staged, TRADER_STATE, output_dir))
    feed.send(buy(1, 4, second=0))
    positions = marts.trader_positions(
        process_available_files(feed, TRADER_STATE, output_dir)
    )
    assert values(positions, "trade_count", "avg_buy_price", "first_trade") == [
        (3, 2, at(0))
    ]


def test_new_source_with_new_checkpoint_is_not_treated_as_replay(
    spark, feed, tmp_path, output_dir
):
    feed.send(buy(1, 1))
    process_available_files(feed, TRADER_STATE, output_dir)
    Path(output_dir, "checkpoints").rename(tmp_path / "retired")
    new_feed = SwapFileSource(spark, tmp_path / "new-feed")
    new_feed.send(buy(1, 1))
    assert (
        only(process_available_files(new_feed, TRADER_STATE, output_dir)).trade_count
        == 2
    )


def test_running_stream_updates_price_unless_trade_is_late(spark, feed, output_dir):
    query = maintain_state(
        feed.staged, MARKET_STATE, output_dir, interval="50 milliseconds"
    )
    state = StateTable(spark, output_dir, MARKET_STATE)
    rates = []
    try:
        for second, rate in [(10, 1), (20, 2), (15, 3)]:
            feed.send(buy(1, 1, second=second, sol_usd_price=rate))
            query.processAllAvailable()
            rates.append(only(state.read()).latest.sol_usd_price)
    finally:
        query.stop()
    assert rates == [1, 2, 2]


def test_late_trade_updates_old_candle(feed, output_dir):
    feed.send(buy(1, 5, second=30), buy(1, 9, second=86400 * 20))
    process_available_files(feed, windows.MINUTE_CANDLES, output_dir)
    feed.send(sell(1, 3, second=10))
    candle = (
        process_available_files(feed, windows.MINUTE_CANDLES, output_dir)
        .orderBy("minute_start")
        .first()
    )
    assert (
        candle.opening.price_in_anchor,
        candle.closing.price_in_anchor,
        candle.trades,
    ) == (3, 5, 2)


def test_late_trade_merges_two_sessions(feed, output_dir):
    def refresh_sessions():
        state = process_available_files(feed, windows.TRADER_SESSIONS, output_dir)
        return values(
            windows.summarize_sessions(state), "session_start", "session_end", "trades"
        )

    feed.send(*(buy(1, 1, second=second) for second in (0, 3600, 5401)))
    assert len(refresh_sessions()) == 3
    feed.send(sell(1, 1, second=1800))
    assert refresh_sessions() == [(at(0), at(3600), 3), (at(5401), at(5401), 1)]


def test_late_trades_trigger_and_retract_alerts(
    spark, feed, output_dir, crash_and_resume
):
    def refresh_alerts():
        crash_and_resume(lambda: alerts.maintain_alerts(feed.staged, output_dir))
        alert_state = StateTable(spark, output_dir, alerts.VERDICTS).read()
        return values(
            alerts.active_alerts(alert_state), "token_mint", "period_start", "alert"
        )

    def buy_at(price, second, token="tok"):
        return buy(1, price, token, USDC, second=second)

    unaffected_alert = ("calm", at(300), "crash")
    feed.send(
        buy_at("0.1", 0),
        buy_at("0.15", 600),
        buy_at(2, 0, "calm"),
        buy_at(1, 300, "calm"),
    )
    assert refresh_alerts() == [unaffected_alert, ("tok", at(600), "jump")]
    feed.send(buy_at("0.12", 300))
    assert refresh_alerts() == [unaffected_alert]
    feed.send(buy_at("0.48", 301))
    assert refresh_alerts() == [
        unaffected_alert,
        ("tok", at(300), "jump"),
        ("tok", at(600), "crash"),
    ]


def test_alert_can_be_retracted_after_checkpoint_reset(
    spark, feed, tmp_path, output_dir
):
    for second, price in [(0, 10), (600, 16)]:
        feed.send(buy(1, price, second=second))
        await_all([alerts.maintain_alerts(feed.staged, output_dir)])
    alert_state = StateTable(spark, output_dir, alerts.VERDICTS)
    assert only(alerts.active_alerts(alert_state.read())).alert == "jump"

    Path(output_dir, "checkpoints").rename(tmp_path / "retired")
    new_feed = SwapFileSource(spark, tmp_path / "new-feed")
    new_feed.send(buy(1, 13, second=300))
    await_all([alerts.maintain_alerts(new_feed.staged, output_dir)])
    assert alerts.active_alerts(alert_state.read()).isEmpty()


def test_alerts_span_days_without_scanning_old_partitions(spark, feed, output_dir):
    def process_trades(*trades):
        feed.send(
            *(buy(1, price, anchor=USDC, second=day * 86400) for day, price in trades)
        )
        await_all([alerts.maintain_alerts(feed.staged, output_dir)])
        active_df = alerts.active_alerts(
            alerts.AlertTables(spark, output_dir).verdicts.read()
        )
        return values(active_df, "period_start", "alert", "previous_price_usd")

    assert process_trades((0, 9), (0.25, 8), (0.5, 10)) == []
    # Corrupt the first day's partition so that any attempt to read it fails.
    for file in Path(output_dir, "token_periods").rglob("day=2026-03-02/*.parquet"):
        file.write_text("unreadable")
    assert process_trades((9, 16), (9.25, 20), (9.5, 26)) == [
        (at(9 * 86400), "jump", 10)
    ]
    assert process_trades((4, 13)) == []
    assert Table(spark, f"{output_dir}/{alerts.VERDICTS.name}").read().count() == 2


def test_deduplication_distributes_hot_key_without_python_udfs(
    spark, feed, output_dir, capsys
):
    for _ in range(4):
        feed.send(*[buy(1, 1)] * 500)
    query = ingest.deduplicate_swaps(feed.trades, output_dir)
    await_all([query])
    query.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)
    final_dedup, partial_dedup = query.recentProgress[0].stateOperators
    assert final_dedup.numRowsTotal == 1 < partial_dedup.numRowsTotal <= 4
    assert ingest.swaps_table(spark, output_dir).read().count() == 1


def test_detects_duplicates_after_restart(spark, feed, output_dir, crash_and_resume):
    feed.send(buy(1, 1, signature="a"), buy(1, 1, signature="a", instruction_index=1))
    crash_and_resume(lambda: ingest.deduplicate_swaps(feed.trades, output_dir))
    feed.send(
        buy(1, 2, signature="a", block_timestamp=""), *[buy(1, 3, signature="")] * 2
    )
    crash_and_resume(lambda: ingest.deduplicate_swaps(feed.trades, output_dir))
    assert values(
        ingest.swaps_table(spark, output_dir).read(), "outcome", "amount_in"
    ) == [
        *[("unidentified", 3)] * 2,
        *[("unique", 1)] * 2,
    ]
    assert list(Path(output_dir).rglob("*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_deduplication_keeps_one_intact_record_per_swap(spark, data_dir):
    source_records = fetch_sql_records(data_dir, "FROM trades WHERE signature <> ''")
    deduplicated_rows = ingest.stream_swap_dedup_job(spark, data_dir).collect()
    assert {tuple(row) for row in deduplicated_rows} <= {
        tuple(record.values()) for record in source_records
    }
    assert sorted(
        (row.signature, row.instruction_index) for row in deduplicated_rows
    ) == sorted(
        {
            (record["signature"], record["instruction_index"])
            for record in source_records
        }
    )


def test_each_csv_file_is_staged_once(spark, tmp_path, output_dir, crash_and_resume):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    text_df = csv_files.read_text(spark.readStream, str(input_dir))
    line = csv_line(buy(1, 1))
    # The first line is treated as the header regardless of its content.
    for name, lines in {
        "a.csv": [line, line, "", line],
        "b.csv": ["header", line],
    }.items():
        (input_dir / name).write_text("\n".join(lines))
        crash_and_resume(lambda: ingest.stage_csv_files(text_df, ANCHORS, output_dir))
    rejected = only(Table(spark, f"{output_dir}/{ingest.REJECTED_TABLE}").read())
    assert Table(spark, f"{output_dir}/{ingest.STAGED_TABLE}").read().count() == 3
    assert (Path(rejected.file_name).name, rejected.line_no) == ("a.csv", 3)


def test_csv_replay_stages_and_rejects_same_lines_as_batch_load(
    spark, dataset_of, output_dir
):
    data_dir = dataset_of()
    valid_line = csv_line(buy(1, 1, dex="carriage\rreturn"))
    archive = Path(data_dir, "trade_csv_lines.parquet")
    archive.unlink()
    for file_count, name in enumerate(["a.csv", "b.csv"], 1):
        high_line_no_row = {"file_name": name, "line_no": 300_000, "line_text": "junk"}
        lines = [
            *make_csv_file_rows(name, [valid_line, "", valid_line]),
            high_line_no_row,
        ]
        write_table(archive / f"{name}.parquet", lines, schemas.CSV_LINES)
        assert (
            ingest.stream_csv_staging_job(spark, data_dir, output_dir).count()
            == 2 * file_count
        )
    rejected = Table(
        spark, f"{output_dir}/replayed_csv_files/{ingest.REJECTED_TABLE}"
    ).read()
    assert sorted(rejected.collect()) == sorted(
        csv_rejected_lines_job(spark, data_dir).collect()
    )


def test_rerun_does_not_reapply_backfill_or_batches(spark, dataset_of, output_dir):
    data_dir = dataset_of(
        buy(1, 1),
        inserts=[make_insert_row(1, buy(1, 1)), make_insert_row(2, sell(2, 5))],
    )
    for _ in range(2):
        pnl = stream_pnl_after_backfill_job(spark, data_dir, output_dir)
        assert values(pnl, "trade_count", "realized_pnl_sol") == [(3, 3)]


def test_interrupted_replay_resumes_from_checkpoint(
    spark, dataset_of, output_dir, monkeypatch
):
    original_append = Table.append

    def fail_on_second_batch(table, df, batch):
        if table.parts():
            raise OSError("machine lost")
        original_append(table, df, batch)

    data_dir = dataset_of(
        *(buy(2**power, 1, signature=f"s{power}") for power in range(9))
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(Table, "append", fail_on_second_batch)
        stream_trader_positions_job(spark, data_dir, output_dir)
    position = only(stream_trader_positions_job(spark, data_dir, output_dir))
    assert (position.trade_count, position.tokens_bought) == (9, 2**9 - 1)


@pytest.mark.parametrize(
    ("files", "layout"),
    [
        (1, "{}.parquet"),
        (2, "{}.parquet"),
        (7, "{}.parquet"),
        (6, "day={}/rows.parquet"),
    ],
)
def test_rerun_ingests_new_files_in_any_layout(
    spark, dataset_of, output_dir, files, layout
):
    data_dir = dataset_of()
    table_path = Path(data_dir, "trades.parquet")
    table_path.unlink()

    def add_files_and_run(file_ids):
        for file_id in file_ids:
            trades = [
                buy(1, 1, signature=f"{file_id}-{swap_id}") for swap_id in range(10)
            ]
            write_table(table_path / layout.format(file_id), trades)
            if file_id == files:
                os.utime(table_path / layout.format(file_id), (1, 1))
        return stream_trader_positions_job(spark, data_dir, output_dir).collect()

    assert add_files_and_run(range(files))[0].trade_count == 10 * files
    assert len(list(Path(output_dir).rglob("commits/[0-9]"))) == feeds.DEFAULT_SLICES
    assert add_files_and_run([files]) == trader_positions_job(spark, data_dir).collect()
    assert all(
        "trader_state" in file.parts for file in Path(output_dir).rglob("*.parquet")
    )


def test_rerun_keeps_original_slice_count_and_reads_partition_values(
    spark, dataset_of, output_dir, configure
):
    data_dir = dataset_of()
    table_path = Path(data_dir, "trades.parquet")
    table_path.unlink()
    for slice_count, trader in [(1, "ann"), (5, "bob")]:
        configure({feeds.SLICES_SETTING: str(slice_count)})
        trades = create_df(
            spark, [buy(1, 1, trader=trader, signature=f"s{n}") for n in range(9)]
        )
        trades.write.mode("append").partitionBy("trader").parquet(str(table_path))
        positions = stream_trader_positions_job(spark, data_dir, output_dir)
    assert values(positions, "trader", "trade_count") == [("ann", 9), ("bob", 9)]


def test_replay_does_not_double_count_trades_from_batch_build(
    spark, dataset_of, output_dir
):
    data_dir = dataset_of(buy(1, 1))
    trader_positions_job(spark, data_dir, output_dir)
    assert (
        only(stream_trader_positions_job(spark, data_dir, output_dir)).trade_count == 1
    )


def test_failing_stream_stops_other_streams(feed, output_dir):
    def fail_batch(df, batch):
        raise OSError("disk full")

    feed.send(buy(1, 1))
    running_query = maintain_state(
        feed.staged, MARKET_STATE, output_dir, interval="1 second"
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        await_all(
            [
                running_query,
                start_stream(feed.staged, "failing", output_dir, fail_batch),
            ]
        )
    assert not running_query.isActive
