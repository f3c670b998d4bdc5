WITH periods AS (
    SELECT token_mint, time_bucket(INTERVAL 5 MINUTE, block_timestamp) AS period_start,
        sum(volume_usd)::DOUBLE / sum(token_amount)::DOUBLE AS price_usd
    FROM {timed_trades}
    WHERE token_mint <> '' AND volume_usd > 0
    GROUP BY ALL
), compared AS (
    SELECT *, lag(period_start) OVER history AS previous_start,
        lag(price_usd) OVER history AS previous_price_usd,
        round(price_usd / previous_price_usd, 14) AS change
    FROM periods
    WINDOW history AS (PARTITION BY token_mint ORDER BY period_start)
)
SELECT token_mint, period_start, if(change > 1, 'jump', 'crash') AS alert,
    price_usd, previous_start, previous_price_usd
FROM compared
WHERE change >= 1.5 OR change <= 0.5
