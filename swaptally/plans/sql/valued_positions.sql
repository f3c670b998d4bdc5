-- The including query provides the tables positions and prices.
SELECT trader, token_mint, trade_count, total_volume_usd, tokens_bought, tokens_sold,
    tokens_bought - tokens_sold AS net_tokens,
    avg_buy_price, avg_sell_price, price_in_anchor AS current_price,
    anchor_received - anchor_spent AS realized_pnl_sol,
    try(realized_pnl_sol * sol_usd_price) AS realized_pnl_usd,
    if(tokens_bought = tokens_sold, 'CLOSED', 'OPEN') AS position_status,
    first_trade, last_trade,
    if(
        avg_buy_price > 0 AND current_price > 0,
        ((current_price - avg_buy_price) * 1000000000)::HUGEINT * 1000000000
            // (avg_buy_price * 1000000000)::HUGEINT * 100,
        0
    )::DECIMAL(38, 0) * 0.000000001 AS return_percentage
FROM positions LEFT JOIN prices USING (token_mint)
