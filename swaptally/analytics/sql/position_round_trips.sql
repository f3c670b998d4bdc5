WITH numbered AS (
    SELECT *,
        row_number() OVER (ORDER BY place, buy DESC, token_amount, volume_usd NULLS FIRST) AS n
    FROM {timed_trades}
    WHERE token_mint <> ''
), balanced AS (
    SELECT *, sum(token_change) OVER (PARTITION BY trader, token_mint ORDER BY n) AS balance
    FROM numbered
), trips AS (
    SELECT *,
        count(*) FILTER (balance = token_change) OVER (PARTITION BY trader, token_mint ORDER BY n)
            AS trip_no
    FROM balanced
)
SELECT trader, token_mint, trip_no, min(block_timestamp) AS opened_at,
    max(block_timestamp) FILTER (balance = 0) AS closed_at,
    count(*) AS trades, max(abs(balance)) AS peak_tokens, sum(cash_change) AS net_usd
FROM trips
GROUP BY ALL
