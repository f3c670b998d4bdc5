SELECT request_id,
    if(source_mint IN (SELECT mint FROM anchors), destination_mint, source_mint) AS mint,
    market, price_sol AS "priceSol", price_usd AS "priceUsd",
    market_cap_sol AS "marketCapSol", market_cap_usd AS "marketCapUsd"
FROM api_requests JOIN {market_prices} USING (market)
WHERE endpoint = 'market_price'
