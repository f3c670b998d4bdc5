WITH history AS {staged_trades}, stored AS {staged_trades of trade_store_append},
children (relation, parent, orphan_key) AS (
    SELECT 'trade_market', 'market', market FROM stored
    UNION ALL
    SELECT 'trade_token', 'token', other_mint FROM stored
    UNION ALL
    SELECT 'position_token', 'token', token_mint FROM {trader_positions of trade_store_append}
    UNION ALL
    SELECT 'token_market', 'market', best_market FROM {token_prices of trade_store_append}
),
parents (parent, orphan_key) AS (
    SELECT 'market', market FROM history UNION SELECT 'token', other_mint FROM history
)
SELECT relation, orphan_key, count(*) AS child_rows
FROM children ANTI JOIN parents USING (parent, orphan_key)
GROUP BY ALL
