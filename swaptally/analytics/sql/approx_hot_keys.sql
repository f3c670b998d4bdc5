SELECT kind, hot_key, count(*) AS estimated_trades,
    (sum(count(*)) OVER (PARTITION BY kind))::BIGINT AS total_trades
FROM (
    UNPIVOT (SELECT market, other_mint AS token, trader FROM {staged_trades})
    ON COLUMNS(*) INTO NAME kind VALUE hot_key
)
GROUP BY kind, hot_key
QUALIFY 200 * estimated_trades >= total_trades
