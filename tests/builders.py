"""Builders for small test inputs. All addresses and signatures are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swaptally.functions.anchors import Anchors
from swaptally.models.catalog import Models
from swaptally.models.staging import stage_trades
from swaptally.sources import schemas

SOL, USDC, USDT = "sol", "usdc", "usdt"
ANCHORS = Anchors({SOL: "WSOL", USDC: "USDC", USDT: "USDT"})
START_TIME = datetime(2026, 3, 2)


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def swap(source, amount_in, destination, amount_out, second=0, **columns) -> dict:
    row = {
        "signature": "sig",
        "trader": "alice",
        "slot": 1,
        "transaction_index": 0,
        "instruction_index": 0,
        "market": "pool",
        "dex": '"dex"',
        "source_mint": source,
        "destination_mint": destination,
        "source_vault": "vault-in",
        "destination_vault": "vault-out",
        "amount_in": amount_in,
        "amount_out": amount_out,
        "spot_price_a_in_b": "0.5",
        "spot_price_b_in_a": 2,
        "sol_usd_price": 100,
        "total_liquidity_a": 1000,
        "total_liquidity_b": 2000,
        "total_token_supply_a": 0,
        "total_token_supply_b": 1_000_000,
        "block_timestamp": f"{at(second):%Y-%m-%d %H:%M:%S.%f}000",
        **columns,
    }
    for field in schemas.TRADES:
        if field.dataType == schemas.DECIMAL and row[field.name] is not None:
            row[field.name] = Decimal(row[field.name])
    return row


def buy(tokens, cost, token="tok", anchor=SOL, **columns) -> dict:
    return swap(anchor, cost, token, tokens, **columns)


def sell(tokens, proceeds, token="tok", anchor=SOL, **columns) -> dict:
    return swap(token, tokens, anchor, proceeds, **columns)


def make_insert_row(batch_id: int, trade: dict, second: float = 0) -> dict:
    return {"batch_id": batch_id, "inserted_at": at(second), **trade}


def csv_line(trade: dict, **raw_fields: str) -> str:
    """Format a trade as a CSV line. `raw_fields` are written verbatim; other fields are quoted."""
    quoted = {
        name: '"' + str(value).replace('"', '""') + '"' for name, value in trade.items()
    }
    return ",".join({**quoted, **raw_fields}[name] for name in schemas.TRADE_COLUMNS)


def make_csv_file_rows(file_name: str, lines: Iterable[str]) -> list[dict]:
    all_lines = [",".join(schemas.TRADE_COLUMNS), *lines]
    return [
        {"file_name": file_name, "line_no": n, "line_text": text}
        for n, text in enumerate(all_lines, 1)
    ]


def create_df(
    spark: SparkSession, rows: Iterable, schema: StructType | str = schemas.TRADES
):
    """Create a DataFrame from dictionaries or tuples without starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(_to_arrow_table(records, schema), schema)


def build_staged_trades(spark: SparkSession, *trades: dict) -> DataFrame:
    return stage_trades(create_df(spark, trades), ANCHORS)


def build_models(spark: SparkSession, *trades: dict) -> Models:
    return Models(build_staged_trades(spark, *trades), ANCHORS)


def only(result: DataFrame):
    (row,) = result.collect()
    return row


def values(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [tuple(row) for row in result.select(*columns).orderBy(*columns).collect()]


def write_table(
    path: Path, rows: Iterable[dict], schema: StructType = schemas.TRADES
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_dataset(
    folder: Path, trades=(), inserts=(), lines=(), requests=(), labels=()
) -> str:
    anchors = [
        {"mint": mint, "symbol": symbol} for mint, symbol in ANCHORS.symbols.items()
    ]
    write_table(folder / "anchors.parquet", anchors, schemas.ANCHORS)
    write_table(folder / "trades.parquet", trades)
    write_table(folder / "trade_inserts.parquet", inserts, schemas.TRADE_INSERTS)
    write_table(folder / "trade_csv_lines.parquet", lines, schemas.CSV_LINES)
    write_table(folder / "api_requests.parquet", requests, schemas.API_REQUESTS)
    write_table(folder / "wallet_labels.parquet", labels, schemas.WALLET_LABELS)
    return str(folder)


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
