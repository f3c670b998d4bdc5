SELECT trader, token_mint, whole.trade_count, whole.total_volume_usd, recent.tokens_bought
FROM {trader_positions of trade_store_append} whole
LEFT JOIN {trader_positions of defaulted_inserts} recent USING (trader, token_mint)
