-- The time of every staged trade, and the latest one of every market, token and position.
WITH staged AS {staged_trades}
SELECT 'trade' AS grain, block_timestamp AS row_time FROM staged
UNION ALL
SELECT 'market', max(block_timestamp) FROM staged GROUP BY market
UNION ALL
SELECT 'token', max(block_timestamp) FROM staged GROUP BY other_mint
UNION ALL
SELECT 'position', max(block_timestamp) FROM staged WHERE other_mint <> ''
GROUP BY trader, other_mint
