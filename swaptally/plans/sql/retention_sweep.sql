WITH models AS (
    SELECT model, grain, TIMESTAMP '2026-04-11' - to_days(days) AS cutoff
    FROM (
        VALUES ('staged_trades', 'trade', 7), ('market_state', 'market', 30),
            ('token_state', 'token', 30), ('trader_state', 'position', 30)
    ) AS retention (model, grain, days)
)
SELECT model, cutoff,
    count(*) FILTER (row_time >= cutoff) AS kept_rows,
    count(times.grain) - kept_rows AS removed_rows,
    min(row_time) FILTER (row_time >= cutoff) AS oldest_kept
FROM models LEFT JOIN {row_times} times ON times.grain = models.grain
GROUP BY model, cutoff
