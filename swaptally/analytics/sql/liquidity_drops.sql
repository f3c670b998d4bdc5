WITH used AS (
    SELECT *,
        max(total_liquidity) OVER (
            PARTITION BY market ORDER BY block_timestamp
            RANGE BETWEEN INTERVAL 86400 SECOND PRECEDING AND INTERVAL 1 SECOND PRECEDING
        ) AS peak
    FROM {staged_trades}
    WHERE block_timestamp IS NOT NULL AND market <> ''
        AND least(total_liquidity_a, total_liquidity_b) > 0
), drops AS (
    SELECT market, block_timestamp AS dropped_at, peak AS peak_liquidity,
        total_liquidity AS low_liquidity
    FROM used
    WHERE 5 * total_liquidity <= peak
    QUALIFY row_number() OVER (PARTITION BY market ORDER BY block_timestamp, total_liquidity) = 1
)
SELECT drops.*, count(*) FILTER (trade_direction = 'buy') AS buys_after,
    coalesce(sum(volume_usd) FILTER (trade_direction = 'buy'), 0) AS bought_after_usd,
    coalesce(bool_or(2 * total_liquidity >= peak_liquidity), false) AS recovered
FROM drops LEFT JOIN used ON used.market = drops.market AND block_timestamp > dropped_at
GROUP BY ALL
