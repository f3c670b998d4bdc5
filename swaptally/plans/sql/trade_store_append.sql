SELECT * FROM trades
UNION ALL
SELECT * EXCLUDE (batch_id, inserted_at) FROM {defaulted_inserts}
