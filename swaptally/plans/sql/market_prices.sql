WITH latest AS (
    SELECT * FROM {sequenced_trades}
    QUALIFY row_number() OVER (
        PARTITION BY market
        ORDER BY place DESC, source_mint DESC, destination_mint DESC, spot_price_a_in_b DESC,
            spot_price_b_in_a DESC, sol_usd_price DESC, total_liquidity DESC
    ) = 1
)
SELECT market, source_mint, destination_mint,
    spot_price_a_in_b AS price_a_in_b, spot_price_b_in_a AS price_b_in_a,
    sol_usd_price, total_liquidity, block_timestamp AS last_updated,
    if(got.symbol = 'WSOL', price_a_in_b, if(gave.symbol = 'WSOL', price_b_in_a, 0))::DECIMAL(38, 9)
        AS price_sol,
    if(
        'WSOL' IN (gave.symbol, got.symbol),
        try(price_sol * sol_usd_price),
        if(gave.symbol IS NULL, price_b_in_a, price_a_in_b)
    ) AS price_usd,
    try(total_liquidity * price_sol) AS market_cap_sol,
    total_liquidity::DOUBLE * price_usd::DOUBLE AS market_cap_usd
FROM latest
LEFT JOIN anchors gave ON gave.mint = source_mint
LEFT JOIN anchors got ON got.mint = destination_mint
