SELECT trader, token_mint, net_tokens, current_price, realized_pnl_sol,
    try(net_tokens * current_price) AS unrealized_pnl_sol,
    try(realized_pnl_sol::DECIMAL(38, 18) + unrealized_pnl_sol) AS total_pnl_sol,
    total_pnl_sol::DOUBLE * sol_usd_price::DOUBLE AS total_pnl_usd
FROM {trader_pnl} JOIN {token_prices} USING (token_mint)
WHERE position_status = 'OPEN'
