-- Buys and sells with a time, and their signed effect on the trader's tokens and cash.
SELECT *, trade_direction = 'buy' AS buy,
    if(buy, token_amount, -token_amount) AS token_change,
    coalesce(if(buy, -volume_usd, volume_usd), 0) AS cash_change
FROM {sequenced_trades}
WHERE trade_direction IS NOT NULL AND block_timestamp IS NOT NULL
