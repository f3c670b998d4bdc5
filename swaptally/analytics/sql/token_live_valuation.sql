WITH quotes AS (
    SELECT *, (anchor_amount < token_amount) = (total_liquidity_a < total_liquidity_b) AS on_a,
        if(on_a, total_liquidity_a, total_liquidity_b)::DOUBLE
            * if(symbol = 'WSOL', sol_usd_price, 1)::DOUBLE AS liquidity_usd,
        volume_usd::DOUBLE / token_amount::DOUBLE AS price_usd,
        if(on_a, total_token_supply_b, total_token_supply_a) AS supply
    FROM {sequenced_trades} JOIN anchors ON mint = anchor_mint
    WHERE trade_direction IS NOT NULL AND volume_usd > 0
        AND least(total_liquidity_a, total_liquidity_b) > 0
    QUALIFY row_number() OVER (
        PARTITION BY token_mint, market
        ORDER BY place DESC, liquidity_usd DESC, price_usd DESC, supply DESC
    ) = 1
)
SELECT token_mint, market, count(*) OVER (PARTITION BY token_mint) AS markets,
    liquidity_usd, price_usd, supply, supply::DOUBLE * price_usd AS market_cap_usd,
    block_timestamp AS traded_at
FROM quotes
QUALIFY row_number() OVER (PARTITION BY token_mint ORDER BY liquidity_usd DESC, market) = 1
