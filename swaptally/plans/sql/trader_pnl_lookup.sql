SELECT request_id, realized_pnl_sol AS "realizedPnlSol", realized_pnl_usd AS "realizedPnlUsd"
FROM api_requests asked JOIN {trader_pnl} pnl ON pnl.trader = asked.trader AND token_mint = mint
WHERE endpoint = 'trader_pnl'
