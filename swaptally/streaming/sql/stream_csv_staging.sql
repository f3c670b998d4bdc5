SELECT * FROM {staged_trades of csv_trade_load}
