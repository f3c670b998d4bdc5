"""Edge-case datasets sampled from small value sets to cover ties, boundaries and unusual values.

All data is synthetic, including the deliberately malformed timestamps and CSV lines.
"""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path
from random import Random

from swaptally.sources import schemas
from swaptally.sources.schemas import TRADE_COLUMNS
from tests.builders import (
    SOL,
    USDC,
    USDT,
    at,
    buy,
    make_csv_file_rows,
    csv_line,
    make_insert_row,
    swap,
    write_dataset,
)

SECONDS_PER_DAY = 86400
MAX_AMOUNT = Decimal("99999999999.999999999")
TOKENS = ["", "tok", "Tok", "tok ", "é", "池", *(f"t{i}" for i in range(8))]
TRADERS = ["", "bot", "Bot", *(f"w{i}" for i in range(30))]
MARKETS = ["", "m", "M", *(f"m{i}" for i in range(12))]
AMOUNTS = ["0.000000001", "0.1", "0.3", 1, 1, 1, 2, 2, 3, 99, 100, "12345678.123456789"]
RESERVES = [0, 2, 10, 10, 50, 50, 250, "7999999999.999999999"]
SPOT_PRICES = [0, "0.5", "0.99", 1, "1.01", 2, 4, "99999999999.999999999"]
SECOND_OFFSETS = [
    0,
    0,
    1,
    59,
    60,
    61,
    299,
    300,
    1800,
    1801,
    3599,
    3600,
    9000,
    10800,
    SECONDS_PER_DAY - 1,
]
DAY_OFFSETS = [0, 1, 2, 6, 7, 10, 30, 33, 39, 40]
MALFORMED_TIMESTAMPS = [
    "",
    "2026-03-05",
    "0000-00-00 01:02:03.5",
    "2026-02-30 00:00:00",
    "2026-3-5 1:02:03.77",
]
TIMESTAMP_SUFFIXES = ["", ".", ".5", ".000000001", ".000000002", ".1234567891", "Z"]
ENDPOINTS = ["market_price", "token_price", "pair_price", "trader_stats", "trader_pnl"]


def write_edge_case_dataset(folder: Path, seed: int = 1) -> str:
    rng = Random(seed)
    trades = [_random_trade(rng) for _ in range(700)]
    trades += [
        _random_trade(rng, token="tok", trader="bot", market="m") for _ in range(350)
    ]
    trades += rng.choices(trades, k=40) + [trades[-1]] * 30
    route = ["tok", "far1", "far2", "far3", "far4"]
    trades += [
        swap(source, 3, destination, 2) for source, destination in zip(route, route[1:])
    ]
    trades += [swap("island1", 1, "island2", 1, trader="loner", signature="")]
    # Buys at, within and beyond the thresholds for a plausible premium over the pool price.
    trades += [
        buy(4 * size, size * cost) for size in (1, 7, 250, 251) for cost in (1, 2, 3, 4)
    ] * 4
    rng.shuffle(trades)
    lines = [_random_csv_line(rng) for _ in range(200)]
    return write_dataset(
        folder,
        trades,
        inserts=[_random_insert(rng, trades) for _ in range(250)],
        lines=make_csv_file_rows("a b.csv", lines[:150])
        + make_csv_file_rows("dir/é.csv", lines[120:]),
        requests=[_random_request(rng, request_id) for request_id in range(400)],
        labels=[
            {"trader": name, "is_bot": rng.choice([True, False, None])}
            for name in TRADERS
        ],
    )


def write_extreme_dataset(folder: Path) -> str:
    """Write an edge-case dataset that also includes values at the limits of their data types."""
    rng = Random(2)
    limits_by_type = {
        schemas.DECIMAL: [
            MAX_AMOUNT,
            MAX_AMOUNT,
            MAX_AMOUNT,
            -MAX_AMOUNT,
            Decimal("1E9"),
            Decimal("1E-9"),
        ],
        schemas.INTEGER: [2**63 - 1, -(2**63)],
    }

    def make_extreme_trade() -> dict:
        trade = _random_trade(rng)
        for field in schemas.TRADES:
            if field.dataType in limits_by_type and rng.random() < 0.4:
                trade[field.name] = rng.choice(limits_by_type[field.dataType])
        if rng.random() < 0.1:
            trade["block_timestamp"] = rng.choice(
                ["0001-01-02 00:00:00", "9999-12-30 23:59:59"]
            )
        return trade

    trades = [make_extreme_trade() for _ in range(600)]
    return write_dataset(
        folder,
        trades + trades[:200],
        inserts=[_random_insert(rng, trades) for _ in range(100)],
        lines=make_csv_file_rows("swaps.csv", map(csv_line, trades[:100])),
        requests=[_random_request(rng, request_id) for request_id in range(100)],
        labels=[{"trader": name, "is_bot": rng.random() < 0.5} for name in TRADERS],
    )


def _random_offset_seconds(rng: Random) -> int:
    return rng.choice(DAY_OFFSETS) * SECONDS_PER_DAY + rng.choice(SECOND_OFFSETS)


def _random_trade(rng: Random, token: str | None = None, **overrides) -> dict:
    choice = rng.choice
    mints = [
        choice([SOL] * 5 + [USDC, USDC, USDT, "t0"]),
        token or choice([*TOKENS, SOL, USDC]),
    ]
    rng.shuffle(mints)
    amounts = [
        choice([0, -1]) if rng.random() < 0.02 else choice(AMOUNTS) for _ in mints
    ]
    timestamp = f"{at(_random_offset_seconds(rng))}{choice(TIMESTAMP_SUFFIXES)}"
    trader = overrides.get("trader") or choice(TRADERS)
    columns = {
        "signature": choice(
            ["", f"shared{rng.randrange(200)}", *(f"{trader}-{n}" for n in range(9))]
        ),
        "trader": trader,
        "slot": rng.randrange(3),
        "transaction_index": rng.randrange(-2, 14),
        "instruction_index": rng.randrange(4),
        "market": choice(MARKETS),
        "dex": choice(['"a"', "a", '"""a"""', '"A"', '"b", c', ""]),
        "spot_price_a_in_b": choice(SPOT_PRICES),
        "spot_price_b_in_a": choice(SPOT_PRICES),
        "sol_usd_price": choice([0, -1, 1, 1, 1, 2, 100, "123.456789012"]),
        "total_liquidity_a": choice(RESERVES),
        "total_liquidity_b": choice(RESERVES),
        "total_token_supply_a": choice([0, 7]),
        "block_timestamp": (
            choice(MALFORMED_TIMESTAMPS) if rng.random() < 0.04 else timestamp
        ),
    }
    return swap(mints[0], amounts[0], mints[1], amounts[1], **{**columns, **overrides})


def _random_insert(rng: Random, history: list[dict]) -> dict:
    new_trade = _random_trade(
        rng, token=f"new{rng.randrange(3)}", market=rng.choice(["m", "fresh"])
    )
    trade = rng.choice(
        [new_trade, rng.choice(history), _random_trade(rng), _random_trade(rng)]
    )
    null_fields = {name: None for name in TRADE_COLUMNS if rng.random() < 0.03}
    return make_insert_row(
        rng.choice([1, 2, 5]),
        {**trade, **null_fields},
        _random_offset_seconds(rng) + 0.25,
    )


def _random_csv_line(rng: Random) -> str:
    trade = _random_trade(rng)
    valid_line = csv_line(trade)
    edge_case_lines = [
        "",
        valid_line[:-9],
        valid_line + ",1",
        ",".join(TRADE_COLUMNS),
        csv_line(
            trade, amount_in=rng.choice(["", "3e-09", "n/a", '"1,5"', " 1", "1E11"])
        ),
        csv_line(trade, slot=rng.choice(["", "-1", "1.0", "007", "9" * 20])),
        csv_line(trade, dex=rng.choice(['a"b', '"a"b"', " bare ", "", '""'])),
    ]
    return rng.choice(edge_case_lines) if rng.random() < 0.3 else valid_line


def _random_request(rng: Random, request_id: int) -> dict:
    choice = rng.choice
    mints = [None, "unknown", SOL, SOL, USDC, *TOKENS]
    return {
        "request_id": request_id,
        "requested_at": at(_random_offset_seconds(rng) + choice([0, 0.999, -0.001])),
        "endpoint": choice([*ENDPOINTS * 4, None, "TOKEN_PRICE"]),
        "market": choice([None, "unknown", *MARKETS]),
        "mint": choice(mints),
        "mint_b": choice([SOL, choice(mints)]),
        "trader": choice([None, "unknown", *TRADERS]),
    }
