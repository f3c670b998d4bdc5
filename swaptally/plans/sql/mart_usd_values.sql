SELECT 'market_prices' AS mart, market AS mart_key, '' AS trader, price_usd AS usd,
    last_updated AS time
FROM {market_prices}
UNION ALL
SELECT 'token_prices', token_mint, '', price_usd, last_updated FROM {token_prices}
UNION ALL
SELECT 'trader_pnl', token_mint, trader, realized_pnl_usd, last_trade FROM {trader_pnl}
