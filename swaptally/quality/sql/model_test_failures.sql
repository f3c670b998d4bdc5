WITH staged AS {staged_trades}, markets AS {market_prices}, tokens AS {token_prices},
pnl AS {trader_pnl},
tested (models, column_name, checks, value) AS (
    SELECT ['staged_trades'],
        unnest(['signature', 'trader', 'market', 'other_mint', 'volume_usd', 'block_timestamp']),
        ['not_null'],
        unnest([
            signature, trader, market, other_mint, volume_usd::VARCHAR, block_timestamp::VARCHAR
        ])
    FROM staged
    UNION ALL
    SELECT ['staged_trades'], 'anchor_mint', ['not_null', 'accepted_values'], anchor_mint
    FROM staged
    UNION ALL
    SELECT ['market_state', 'market_prices'], 'market', ['not_null', 'unique'], market FROM markets
    UNION ALL
    SELECT ['market_prices'], 'price_usd', ['not_null'], price_usd::VARCHAR FROM markets
    UNION ALL
    SELECT ['token_state', 'token_prices'], 'token_mint', ['not_null', 'unique'], token_mint
    FROM tokens
    UNION ALL
    SELECT ['token_state'], 'last_updated', ['not_null'], last_updated::VARCHAR FROM tokens
    UNION ALL
    SELECT ['token_prices'], 'price_usd', ['not_null'], price_usd::VARCHAR FROM tokens
    UNION ALL
    SELECT ['trader_state', 'trader_pnl'], 'trader', ['not_null'], trader FROM pnl
    UNION ALL
    SELECT ['trader_state'], 'other_mint', ['not_null'], token_mint FROM pnl
    UNION ALL
    SELECT ['trader_pnl'], 'token_mint', ['not_null'], token_mint FROM pnl
    UNION ALL
    SELECT ['trader_pnl'], 'position_status', ['accepted_values'], position_status FROM pnl
),
counted AS (
    SELECT model, column_name, check_name, value, count(*) AS occurrences
    FROM tested, unnest(models) AS m (model), unnest(checks) AS c (check_name)
    GROUP BY ALL
)
SELECT model, column_name, check_name,
    sum(CASE
        WHEN value IS NULL THEN if(check_name = 'not_null', occurrences, 0)
        WHEN check_name = 'unique' THEN (occurrences > 1)::INTEGER
        WHEN check_name = 'not_null' THEN 0
        WHEN column_name = 'anchor_mint' THEN (value NOT IN (SELECT mint FROM anchors))::INTEGER
        ELSE (value NOT IN ('OPEN', 'CLOSED'))::INTEGER
    END)::BIGINT AS failures
FROM counted
GROUP BY ALL
