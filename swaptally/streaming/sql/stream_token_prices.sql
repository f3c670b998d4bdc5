SELECT * FROM {token_prices}
