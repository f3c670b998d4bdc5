"""Explicit schemas for the input tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
DECIMAL = DecimalType(20, 9)
TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Raw swap columns, in CSV column order.
TRADES = _schema(
    signature=TEXT,
    trader=TEXT,
    slot=INTEGER,
    transaction_index=INTEGER,
    instruction_index=INTEGER,
    market=TEXT,
    dex=TEXT,
    source_mint=TEXT,
    destination_mint=TEXT,
    source_vault=TEXT,
    destination_vault=TEXT,
    amount_in=DECIMAL,
    amount_out=DECIMAL,
    spot_price_a_in_b=DECIMAL,
    spot_price_b_in_a=DECIMAL,
    sol_usd_price=DECIMAL,
    total_liquidity_a=DECIMAL,
    total_liquidity_b=DECIMAL,
    total_token_supply_a=DECIMAL,
    total_token_supply_b=DECIMAL,
    block_timestamp=TEXT,
)
TRADE_COLUMNS = tuple(TRADES.names)

# A transaction can contain several swaps, so its signature alone is not a unique key.
SWAP_KEY = ("signature", "instruction_index")

TRADE_INSERTS = StructType([*_schema(batch_id=INTEGER, inserted_at=TIME), *TRADES])

CSV_LINES = _schema(file_name=TEXT, line_no=INTEGER, line_text=TEXT)

API_REQUESTS = _schema(
    request_id=INTEGER,
    requested_at=TIME,
    endpoint=TEXT,
    market=TEXT,
    mint=TEXT,
    mint_b=TEXT,
    trader=TEXT,
)

ANCHORS = _schema(mint=TEXT, symbol=TEXT)

WALLET_LABELS = _schema(trader=TEXT, is_bot=BooleanType())
