SELECT * FROM {trader_positions}
