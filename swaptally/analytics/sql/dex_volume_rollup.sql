WITH totals AS (
    SELECT
        CASE grouping(trade_date, dex, symbol)
            WHEN 0 THEN 'anchor' WHEN 1 THEN 'dex' WHEN 3 THEN 'day' ELSE 'all'
        END AS level,
        trade_date, dex, symbol, count(*) AS trades, count(DISTINCT trader) AS traders,
        count(DISTINCT market) AS markets, sum(volume_usd) AS volume_usd
    FROM (SELECT *, block_timestamp::DATE AS trade_date FROM {staged_trades})
    JOIN anchors ON mint = anchor_mint
    WHERE trade_date IS NOT NULL
    GROUP BY ROLLUP (trade_date, dex, symbol)
    HAVING count(*) > 0
), located AS (
    SELECT *, [part FOR part IN [trade_date::VARCHAR, dex, symbol] IF part IS NOT NULL] AS path
    FROM totals
)
SELECT child.* EXCLUDE (path),
    child.volume_usd::DOUBLE / nullif(parent.volume_usd, 0)::DOUBLE AS volume_share
FROM located child
LEFT JOIN located parent ON parent.path = array_pop_back(child.path) AND child.level <> 'all'
