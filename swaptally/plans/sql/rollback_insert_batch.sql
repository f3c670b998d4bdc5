WITH fed AS (
    SELECT mart, mart_key, holder AS trader, count(*) AS trades
    FROM (
        SELECT unnest(['market_prices', 'token_prices', 'trader_pnl']) AS mart,
            unnest([market, other_mint, other_mint]) AS mart_key,
            unnest(['', '', trader]) AS holder
        FROM {staged_trades of first_insert_batch}
    )
    GROUP BY ALL
)
SELECT mart, mart_key, trader, coalesce(trades, 0) AS withdrawn_trades,
    earlier.usd AS usd_before, later.usd AS usd_after, later.time AS time_after,
    later.mart IS NULL AS removed
FROM {mart_usd_values of trade_store_append} AS earlier
LEFT JOIN {mart_usd_values of trades_without_first_batch} AS later USING (mart, mart_key, trader)
LEFT JOIN fed USING (mart, mart_key, trader)
WHERE trades > 0 OR earlier.usd IS DISTINCT FROM later.usd
