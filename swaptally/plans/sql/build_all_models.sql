WITH staged AS {staged_trades}
SELECT 'staged_trades' AS model, 'staging' AS layer, count(*) AS row_count,
    max(block_timestamp) AS newest
FROM staged
UNION ALL
SELECT unnest(['market_state', 'market_prices']), unnest(['intermediate', 'marts']),
    count(DISTINCT market), max(block_timestamp)
FROM staged
UNION ALL
SELECT unnest(['token_state', 'token_prices']), unnest(['intermediate', 'marts']),
    count(DISTINCT other_mint), max(block_timestamp)
FROM staged
UNION ALL
SELECT unnest(['trader_state', 'trader_pnl']), unnest(['intermediate', 'marts']),
    count(DISTINCT (trader, other_mint)), max(block_timestamp)
FROM staged
WHERE other_mint <> ''
