WITH measured (model, amount, time) AS (
    SELECT 'trade_store', amount_in, NULL::TIMESTAMP FROM {trade_store_append}
    UNION ALL
    SELECT 'staged_trades', anchor_amount, block_timestamp
    FROM {staged_trades of trade_store_append}
    UNION ALL
    SELECT unnest(['market_state', 'market_prices']), unnest([total_liquidity, price_sol]),
        last_updated
    FROM {market_prices of trade_store_append}
    UNION ALL
    SELECT unnest(['token_state', 'token_prices']), unnest([max_liquidity, price_sol]),
        last_updated
    FROM {token_prices of trade_store_append}
    UNION ALL
    SELECT unnest(['trader_state', 'trader_pnl']), unnest([trade_count, realized_pnl_sol]),
        last_trade
    FROM {trader_pnl of trade_store_append}
)
SELECT model, count(*) AS row_count, sum(amount) AS control_total, max(time) AS newest
FROM measured
GROUP BY ALL
