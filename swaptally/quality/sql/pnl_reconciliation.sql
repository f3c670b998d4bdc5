SELECT trader, token_mint,
    CASE
        WHEN published.trade_count IS NULL THEN 'missing'
        WHEN actual.trade_count IS NULL THEN 'extra'
        WHEN published.realized_pnl_sol <> actual.realized_pnl_sol THEN 'pnl'
        WHEN published.trade_count <> actual.trade_count THEN 'count'
    END AS finding,
    published.trade_count AS stored_trades, actual.trade_count AS actual_trades,
    published.realized_pnl_sol AS stored_pnl, actual.realized_pnl_sol AS actual_pnl,
    coalesce(actual_pnl, 0) - coalesce(stored_pnl, 0) AS difference
FROM {trader_pnl} published
FULL JOIN {trader_pnl of trade_store_append} actual USING (trader, token_mint)
WHERE finding IS NOT NULL
