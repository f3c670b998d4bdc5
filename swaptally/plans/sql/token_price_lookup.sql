SELECT request_id, mint, best_market AS market,
    price_sol AS "priceSol", price_usd AS "priceUsd",
    market_cap_sol AS "marketCapSol", market_cap_usd AS "marketCapUsd"
FROM api_requests JOIN {token_prices} ON token_mint = mint
WHERE endpoint = 'token_price'
