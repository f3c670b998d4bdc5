import json

import pytest

from swaptally.cli import main
from swaptally.functions.anchors import MAINNET_ANCHORS
from swaptally.jobs import all_jobs
from tests.builders import buy, csv_line, make_insert_row, sell, write_table

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(capsys, output_dir):
    """Run a CLI command against `output_dir` and return its exit code and parsed JSON output."""

    def run_command(*args):
        exit_code = main([*map(str, args), "--output", output_dir])
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_command


def test_list_prints_all_job_names(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )


def test_loaded_csv_is_queryable_via_lookup_and_sql(run, tmp_path):
    sol_mint = MAINNET_ANCHORS.mints[0]
    csv_path = tmp_path / "swaps.csv"
    trades = [buy(4, 2, anchor=sol_mint), sell(4, "2.000000003", anchor=sol_mint)]
    csv_path.write_text("\n".join(["header", *map(csv_line, trades)]))

    exit_code, summary = run("load-csv", csv_path)
    assert (exit_code, len(summary)) == (0, 7)
    assert run("lookup", "trader_pnl", "alice", "tok") == (
        0,
        [{"realizedPnlSol": "0.000000003", "realizedPnlUsd": "0.0000003"}],
    )
    assert run("lookup", "market_price", "unknown") == (1, [])
    assert run("sql", "SELECT count(*) AS trades FROM staged_trades") == (
        0,
        [{"trades": 2}],
    )


def test_anchors_are_persisted_in_output_dir(
    run, dataset_of, sample_dir, tmp_path, caplog
):
    csv_path = tmp_path / "swaps.csv"
    csv_path.write_text(f"header\n{csv_line(buy(1, 1))}")
    run("load-csv", csv_path)
    assert "No swap was staged" in caplog.text

    run("load-csv", csv_path, "--anchors", f"{dataset_of()}/anchors.parquet")
    _, (response,) = run("lookup", "market_price", "pool")
    assert response["priceSol"] == "2"
    with pytest.raises(SystemExit, match="2"):
        run(
            "lookup",
            "market_price",
            "pool",
            "--anchors",
            f"{sample_dir}/anchors.parquet",
        )


def test_run_passes_options_to_job(run, dataset_of):
    options = ("--check-times", "2026-03-02T03:00", "--max-age", 2)
    exit_code, checks = run(
        "run", "freshness_check", "--data", dataset_of(buy(1, 1)), *options
    )
    assert (exit_code, [check["is_stale"] for check in checks]) == (0, [True] * 4)


def test_watch_resumes_from_existing_build(run, dataset_of, tmp_path):
    data_dir = dataset_of(buy(1, 1))
    run("run", "build_all_models", "--data", data_dir)
    write_table(tmp_path / "feed" / "new.parquet", [sell(1, 3)])
    run("watch", tmp_path / "feed")
    _, (response,) = run("lookup", "trader_pnl", "alice", "tok", "--data", data_dir)
    assert response["realizedPnlSol"] == "2"


def test_streamed_trades_propagate_to_all_models_and_survive_rebuilds(
    run, dataset_of, tmp_path
):
    def query_trade_counts():
        count_exprs = "(SELECT count(*) FROM staged_trades) AS staged, sum(trade_count) AS in_positions"
        return run("sql", f"SELECT {count_exprs} FROM trader_pnl")[1]

    build_command = ("run", "build_all_models", "--data", dataset_of(buy(1, 1)))
    run(*build_command)
    write_table(tmp_path / "feed" / "new.parquet", [sell(1, 3)] * 4)
    watch_command = ("watch", tmp_path / "feed")
    for command in [watch_command, ("rebuild",), build_command, watch_command]:
        assert run(*command)[0] == 0
        assert query_trade_counts() == [{"staged": 5, "in_positions": 5}]
    exit_code, results = run("test")
    assert (exit_code, len(results)) == (0, 24)


def test_published_marts_are_served_until_next_publish(run, dataset_of):
    data_dir = dataset_of(buy(1, 1), inserts=[make_insert_row(3, buy(1, 1))])
    run("run", "trade_store_append", "--data", data_dir)
    run("publish")
    assert len(run("withdraw", 3)[1]) == 3
    assert run("lookup", "trader_stats", "alice", "--published")[1][0]["buys"] == 2
    run("publish")
    assert run("lookup", "trader_stats", "alice", "--published")[1][0]["buys"] == 1


def test_rebuild_fails_without_stored_trades(run):
    with pytest.raises(SystemExit, match="2"):
        run("rebuild")


@pytest.mark.parametrize(
    "arguments",
    [
        ("run", "trader_pnl", "--as-of", "2026-01-01"),
        ("lookup", "trader_pnl", "alice"),
        ("lookup", "pair_price", "tok", "other"),
        ("sql", "SELECT * FROM no_such_model"),
    ],
)
def test_invalid_arguments_are_rejected(run, dataset_of, arguments):
    with pytest.raises(SystemExit, match="2"):
        run(*arguments, "--data", dataset_of())
