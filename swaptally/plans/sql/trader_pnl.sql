WITH positions AS {trader_positions}, prices AS {token_prices}
SELECT * FROM {valued_positions}
