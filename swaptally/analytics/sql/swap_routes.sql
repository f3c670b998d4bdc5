WITH legs AS (
    SELECT * FROM trades
    WHERE signature <> '' AND least(amount_in, amount_out) > 0
    QUALIFY row_number() OVER (
        PARTITION BY signature, trader, instruction_index
        ORDER BY source_mint, destination_mint, amount_in, amount_out
    ) = 1
), routes AS (
    SELECT signature, trader, count(*)::INTEGER AS legs,
        list(source_mint ORDER BY instruction_index) AS sources,
        list(destination_mint ORDER BY instruction_index) AS destinations,
        first(amount_in ORDER BY instruction_index) AS amount_in,
        last(amount_out ORDER BY instruction_index) AS amount_out
    FROM legs
    GROUP BY signature, trader
)
SELECT signature, trader, legs, sources[1:1] || destinations AS mints,
    CASE
        WHEN array_pop_back(mints) <> sources THEN 'unlinked'
        WHEN mints[1] = mints[-1] THEN 'cycle'
        ELSE 'route'
    END AS kind,
    amount_in, amount_out, if(kind = 'cycle', amount_out - amount_in, NULL)::DECIMAL(38, 9) AS gain
FROM routes
WHERE legs >= 2
