-- The inserts that staging keeps, with their batch and arrival time.
SELECT batch_id, inserted_at, market, trader,
    if(source_mint IN (SELECT mint FROM anchors), destination_mint, source_mint) AS token_mint,
    try_strptime(left(block_timestamp, 19), '%Y-%m-%d %H:%M:%S') AS parsed,
    if(parsed::VARCHAR = left(block_timestamp, 19) AND isfinite(parsed), parsed, NULL) AS traded_at
FROM {defaulted_inserts}
WHERE least(amount_in, amount_out) > 0
    AND list_has_any([source_mint, destination_mint], (SELECT list(mint) FROM anchors))
