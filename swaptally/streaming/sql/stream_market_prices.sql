SELECT * FROM {market_prices}
