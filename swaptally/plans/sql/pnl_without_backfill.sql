WITH positions AS {trader_positions of defaulted_inserts},
    prices AS {token_prices of trade_store_append}
SELECT * FROM {valued_positions}
