SELECT 'market_prices' AS mart, market AS mart_key,
    price_sol, price_usd, market_cap_sol, market_cap_usd, last_updated
FROM {market_prices}
UNION ALL
SELECT 'token_prices', token_mint,
    price_sol, price_usd, market_cap_sol, market_cap_usd, last_updated
FROM {token_prices}
