SELECT least(source_mint, destination_mint) AS mint_a,
    greatest(source_mint, destination_mint) AS mint_b,
    count(*) OVER (PARTITION BY mint_a, mint_b) AS markets,
    market,
    if(source_mint IN (SELECT mint FROM anchors), destination_mint, source_mint) AS mint,
    total_liquidity, price_sol, price_usd, market_cap_sol, market_cap_usd
FROM {market_prices}
QUALIFY row_number() OVER (PARTITION BY mint_a, mint_b ORDER BY total_liquidity DESC, market) = 1
