SELECT token_mint, window_start,
    count(*) FILTER (buy) AS buys, count(*) FILTER (NOT buy) AS sells,
    coalesce(sum(volume_usd) FILTER (buy), 0) AS buy_volume_usd,
    coalesce(sum(volume_usd) FILTER (NOT buy), 0) AS sell_volume_usd,
    max(volume_usd) AS largest_trade_usd
FROM (
    SELECT *,
        time_bucket(INTERVAL 15 MINUTE, block_timestamp) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM {timed_trades}
)
GROUP BY ALL
