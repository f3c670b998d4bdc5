WITH prices AS (
    SELECT token_mint, date_trunc('minute', block_timestamp) AS minute_start, market,
        sum(volume_usd) AS volume, volume::DOUBLE / sum(token_amount)::DOUBLE AS price,
        printf('%.12e', price)::DOUBLE AS level
    FROM {timed_trades}
    WHERE token_mint <> '' AND volume_usd > 0
    GROUP BY token_mint, minute_start, market
)
SELECT token_mint, minute_start, count(*) AS markets,
    first(market ORDER BY level, market) AS cheapest_market,
    first(market ORDER BY level DESC, market) AS dearest_market,
    min(price) AS low_price_usd, max(price) AS high_price_usd,
    max(price) / min(price) AS price_ratio, sum(volume) AS volume_usd
FROM prices
GROUP BY ALL
HAVING count(*) >= 2
