WITH quotes AS (
    SELECT 'market_price' AS endpoint, market AS key_1, '' AS key_2,
        if(source_mint IN (SELECT mint FROM anchors), destination_mint, source_mint) AS mint, *
    FROM {market_prices of trade_store_append}
    UNION ALL BY NAME
    SELECT 'token_price' AS endpoint, token_mint AS key_1, '' AS key_2, token_mint AS mint,
        best_market AS market, *
    FROM {token_prices of trade_store_append}
    UNION ALL BY NAME
    SELECT 'pair_price' AS endpoint, mint_a AS key_1, mint_b AS key_2, *
    FROM {pair_prices of trade_store_append}
)
SELECT endpoint, key_1, key_2, mint, market, price_sol AS "priceSol", price_usd AS "priceUsd",
    market_cap_sol AS "marketCapSol", market_cap_usd AS "marketCapUsd"
FROM quotes
UNION ALL BY NAME
SELECT 'trader_stats' AS endpoint, trader AS key_1, '' AS key_2, buys, sells,
    volume_sol AS "volumeSol", volume_usd AS "volumeUsd"
FROM {trader_stats of trade_store_append}
UNION ALL BY NAME
SELECT 'trader_pnl' AS endpoint, trader AS key_1, token_mint AS key_2,
    realized_pnl_sol AS "realizedPnlSol", realized_pnl_usd AS "realizedPnlUsd"
FROM {trader_pnl of trade_store_append}
