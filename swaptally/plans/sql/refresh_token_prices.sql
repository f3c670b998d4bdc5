SELECT *
FROM {token_prices of trade_store_append}
LEFT JOIN (
    SELECT token_mint, max(batch_id) AS last_batch_id FROM {insert_arrivals} GROUP BY ALL
) USING (token_mint)
