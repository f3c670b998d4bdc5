SELECT token_mint, date_trunc('week', block_timestamp)::DATE AS week_start,
    count(DISTINCT block_timestamp::DATE) AS active_days,
    count(*) AS trade_count,
    sum(volume_usd) AS volume_usd,
    (
        sum((price_in_anchor * 1000000000)::HUGEINT) FILTER (trade_direction = 'buy')
        // count_if(trade_direction = 'buy')
    )::DECIMAL(38, 0) * 0.000000001 AS avg_buy_price,
    min(block_timestamp) AS first_trade,
    max(block_timestamp) AS last_trade,
    max(total_liquidity) AS max_liquidity,
    last(market ORDER BY total_liquidity, place, market) AS best_market
FROM {sequenced_trades}
WHERE block_timestamp IS NOT NULL
GROUP BY ALL
