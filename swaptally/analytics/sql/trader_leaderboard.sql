WITH traders AS (
    SELECT trader, coalesce(sum(realized_pnl_usd), 0) AS realized_pnl_usd,
        coalesce(sum(total_volume_usd), 0) AS total_volume_usd,
        count(*) AS positions, count(*) FILTER (closed) AS closed_positions,
        avg((realized_pnl_sol > 0)::INTEGER) FILTER (closed) AS win_rate,
        first(token_mint ORDER BY coalesce(realized_pnl_usd, 0) DESC, token_mint) AS best_token
    FROM (SELECT *, position_status = 'CLOSED' AND tokens_bought > 0 AS closed FROM {trader_pnl})
    WHERE trader <> ''
    GROUP BY trader
)
SELECT (row_number() OVER (ORDER BY realized_pnl_usd DESC, trader))::INTEGER AS pnl_rank, *
FROM traders
QUALIFY pnl_rank <= 100
