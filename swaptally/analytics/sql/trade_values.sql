SELECT signature, instruction_index, trader, market, anchor_mint, anchor_amount,
    if(
        symbol = 'WSOL',
        anchor_amount,
        (
            (anchor_amount * 1000000000)::HUGEINT * 1000000000
            // nullif(sol_usd_price * 1000000000, 0)::HUGEINT
        )::DECIMAL(38, 0) * 0.000000001
    ) AS value_sol,
    volume_usd AS value_usd
FROM {staged_trades} JOIN anchors ON mint = anchor_mint
