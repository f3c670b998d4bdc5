SELECT *
FROM {trader_pnl of trade_store_append}
LEFT JOIN (
    SELECT trader, token_mint, max(batch_id) AS last_batch_id FROM {insert_arrivals} GROUP BY ALL
) USING (trader, token_mint)
