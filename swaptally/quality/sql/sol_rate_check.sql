WITH swaps AS (
    SELECT block_timestamp, sol_usd_price,
        if(gave.symbol = 'WSOL', amount_in, amount_out)::DOUBLE AS sol,
        if(gave.symbol = 'WSOL', amount_out, amount_in)::DOUBLE AS usd
    FROM {staged_trades}
    JOIN anchors gave ON gave.mint = source_mint
    JOIN anchors got ON got.mint = destination_mint
    WHERE (gave.symbol = 'WSOL') <> (got.symbol = 'WSOL') AND block_timestamp IS NOT NULL
)
SELECT date_trunc('hour', block_timestamp) AS hour_start, count(*) AS swaps,
    sum(usd) / sum(sol) AS implied_rate,
    sum(sol * sol_usd_price) FILTER (sol_usd_price > 0) / sum(sol) FILTER (sol_usd_price > 0)
        AS reported_rate,
    count(*) FILTER (sol_usd_price <= 0) AS missing_rates,
    coalesce(round(abs(reported_rate / implied_rate - 1), 14) > 0.01, true) AS deviates
FROM swaps
GROUP BY hour_start
