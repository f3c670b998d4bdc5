SELECT * FROM {defaulted_inserts} WHERE batch_id = (SELECT min(batch_id) FROM trade_inserts)
