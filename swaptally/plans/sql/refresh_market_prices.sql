SELECT *
FROM {market_prices of trade_store_append}
LEFT JOIN (
    SELECT market, max(batch_id) AS last_batch_id FROM {insert_arrivals} GROUP BY ALL
) USING (market)
