WITH judged AS (
    SELECT *, sum(token_amount) FILTER (buy) OVER burst AS bought,
        sum(token_amount) FILTER (NOT buy) OVER burst AS sold,
        trader <> '' AND 100 * abs(bought - sold) <= greatest(bought, sold) AS washed
    FROM {timed_trades}
    WHERE volume_usd > 0
    WINDOW burst AS (PARTITION BY market, token_mint, trader, date_trunc('minute', block_timestamp))
)
SELECT market, block_timestamp::DATE AS trade_date, sum(volume_usd) AS volume_usd,
    count(*) FILTER (washed) AS wash_trades,
    coalesce(sum(volume_usd) FILTER (washed), 0) AS wash_volume_usd,
    count(DISTINCT trader) FILTER (washed) AS wash_traders,
    wash_volume_usd::DOUBLE / sum(volume_usd)::DOUBLE AS wash_share
FROM judged
GROUP BY market, trade_date
