WITH hours AS (
    SELECT token_mint, date_trunc('hour', block_timestamp) AS hour_start,
        sum(volume_usd) AS volume_usd, count(DISTINCT trader) AS traders
    FROM {timed_trades}
    WHERE token_mint <> '' AND volume_usd > 0
    GROUP BY ALL
), compared AS (
    SELECT this.*, coalesce(previous.volume_usd, 0) AS previous_volume_usd,
        this.volume_usd - previous_volume_usd AS growth_usd
    FROM hours this
    LEFT JOIN hours previous
        ON previous.token_mint = this.token_mint
        AND previous.hour_start = this.hour_start - INTERVAL 1 HOUR
)
SELECT hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY growth_usd DESC, token_mint))::INTEGER
        AS trend_rank,
    token_mint, volume_usd, previous_volume_usd, growth_usd, traders
FROM compared
WHERE growth_usd > 0
QUALIFY trend_rank <= 10
