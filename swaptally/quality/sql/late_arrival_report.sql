WITH arrivals AS (
    SELECT *, date_diff('second', traded_at, date_trunc('second', inserted_at)) AS delay
    FROM {insert_arrivals}
    WHERE traded_at IS NOT NULL
), known AS (
    SELECT market, NULL AS batch_id, max(block_timestamp) AS latest FROM {staged_trades}
    GROUP BY market
    UNION ALL
    SELECT market, batch_id, max(traded_at) FROM arrivals GROUP BY ALL
)
SELECT batch_id, count(*) AS trades, count(*) FILTER (delay > 3600) AS late_trades,
    max(delay) AS max_delay_seconds,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_seconds,
    count(*) FILTER (
        traded_at < (
            SELECT max(latest) FROM known
            WHERE known.market = arrivals.market
                AND coalesce(known.batch_id < arrivals.batch_id, true)
        )
    ) AS overtaken_trades
FROM arrivals
GROUP BY batch_id
