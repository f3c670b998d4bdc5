SELECT * FROM {trade_store_append}
EXCEPT ALL
SELECT * EXCLUDE (batch_id, inserted_at) FROM {first_insert_batch}
