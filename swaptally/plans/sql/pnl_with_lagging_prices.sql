WITH positions AS {trader_positions of trade_store_append}, prices AS {token_prices}
SELECT * FROM {valued_positions}
