SELECT request_id,
    if(source_mint IN (SELECT mint FROM anchors), destination_mint, source_mint) AS mint,
    prices.market, price_sol AS "priceSol", price_usd AS "priceUsd",
    market_cap_sol AS "marketCapSol", market_cap_usd AS "marketCapUsd"
FROM api_requests asked
JOIN {market_prices} prices
    ON list_sort([asked.mint, mint_b]) = list_sort([source_mint, destination_mint])
WHERE endpoint = 'pair_price'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY total_liquidity DESC, prices.market) = 1
