SELECT token_mint, market AS best_market, price_in_anchor, total_liquidity AS max_liquidity,
    sol_usd_price, max(block_timestamp) OVER (PARTITION BY token_mint) AS last_updated,
    price_in_anchor AS price_sol,
    try(price_sol * sol_usd_price) AS price_usd,
    try(total_liquidity * price_sol) AS market_cap_sol,
    total_liquidity::DOUBLE * price_usd::DOUBLE AS market_cap_usd
FROM {sequenced_trades}
WHERE token_mint IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY token_mint
    ORDER BY total_liquidity DESC, place DESC, market DESC, price_in_anchor DESC, sol_usd_price DESC
) = 1
