WITH checks AS (
    SELECT *, unnest([TIMESTAMP '2026-04-11 06:00:00', TIMESTAMP '2026-04-12 06:00:00']) AS as_of
    FROM (
        VALUES ('staged_trades', 'trade'), ('market_prices', 'market'),
            ('token_prices', 'token'), ('trader_pnl', 'position')
    ) AS models (model, grain)
)
SELECT model, as_of, max(row_time) AS newest,
    date_diff('second', newest, as_of) AS age_seconds,
    coalesce(age_seconds > 86400, true) AS is_stale,
    count(times.grain) FILTER (coalesce(date_diff('second', row_time, as_of) > 86400, true))
        AS stale_rows
FROM checks LEFT JOIN {row_times} times ON times.grain = checks.grain
GROUP BY model, as_of
