SELECT trader, other_mint AS token_mint,
    count(*) AS trade_count,
    sum(volume_usd) AS total_volume_usd,
    coalesce(sum(token_amount) FILTER (buy), 0) AS tokens_bought,
    coalesce(sum(anchor_amount) FILTER (buy), 0) AS anchor_spent,
    coalesce(sum(token_amount) FILTER (NOT buy), 0) AS tokens_sold,
    coalesce(sum(anchor_amount) FILTER (NOT buy), 0) AS anchor_received,
    min(block_timestamp) AS first_trade,
    max(block_timestamp) AS last_trade,
    (sum(units) FILTER (buy) // count_if(buy))::DECIMAL(38, 0) * 0.000000001 AS avg_buy_price,
    (sum(units) FILTER (NOT buy) // count_if(NOT buy))::DECIMAL(38, 0) * 0.000000001
        AS avg_sell_price
FROM (
    SELECT *, trade_direction = 'buy' AS buy, (price_in_anchor * 1000000000)::HUGEINT AS units
    FROM {staged_trades}
)
WHERE other_mint <> ''
GROUP BY ALL
