WITH traded AS (
    SELECT market, token_mint, anchor_mint, date_trunc('hour', block_timestamp) AS hour_start,
        first(price_in_anchor ORDER BY place, price_in_anchor) AS open_price,
        max(price_in_anchor) AS high_price,
        min(price_in_anchor) AS low_price,
        last(price_in_anchor ORDER BY place, price_in_anchor) AS close_price,
        count(*) AS trades, sum(token_amount) AS token_volume, sum(volume_usd) AS volume_usd
    FROM {timed_trades}
    GROUP BY ALL
), following AS (
    SELECT *, hour_start + to_hours(unnest(range(1, 25))) AS quiet_hour,
        lead(hour_start) OVER (PARTITION BY market, token_mint, anchor_mint ORDER BY hour_start)
            AS next_traded
    FROM traded
)
SELECT * FROM traded
UNION ALL
SELECT market, token_mint, anchor_mint, quiet_hour,
    close_price, close_price, close_price, close_price, 0, 0, 0
FROM following
WHERE quiet_hour < next_traded
