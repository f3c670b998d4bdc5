SELECT DISTINCT token_mint, block_timestamp,
    sum(volume_usd) OVER (history RANGE INTERVAL 299 SECOND PRECEDING) AS volume_5m,
    sum(volume_usd) OVER (history RANGE INTERVAL 3599 SECOND PRECEDING) AS volume_1h,
    sum(volume_usd) OVER (history RANGE INTERVAL 86399 SECOND PRECEDING) AS volume_24h,
    count(*) OVER (history RANGE INTERVAL 86399 SECOND PRECEDING) AS trades_24h,
    volume_24h::DOUBLE
        / (sum(token_amount) OVER (history RANGE INTERVAL 86399 SECOND PRECEDING))::DOUBLE
        AS vwap_24h
FROM {timed_trades}
WHERE volume_usd > 0
WINDOW history AS (PARTITION BY token_mint ORDER BY block_timestamp)
