SELECT * FROM {trader_stats of trade_store_append}
