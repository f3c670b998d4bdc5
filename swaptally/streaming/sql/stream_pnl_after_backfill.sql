SELECT * FROM {trader_pnl of trade_store_append}
