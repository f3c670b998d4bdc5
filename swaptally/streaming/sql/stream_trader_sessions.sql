WITH paused AS (
    SELECT *,
        block_timestamp - lag(block_timestamp) OVER (PARTITION BY trader ORDER BY block_timestamp)
            > INTERVAL 1800 SECOND AS resumes
    FROM {staged_trades}
    WHERE block_timestamp IS NOT NULL AND trader <> ''
), numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY trader ORDER BY block_timestamp) AS n
    FROM paused
)
SELECT trader, min(block_timestamp) AS session_start, max(block_timestamp) AS session_end,
    count(*) AS trades,
    count(*) FILTER (trade_direction = 'buy') AS buys,
    count(*) FILTER (trade_direction = 'sell') AS sells,
    sum(volume_usd) AS volume_usd
FROM numbered
GROUP BY trader, n
