SELECT market, token_mint, anchor_mint, date_trunc('minute', block_timestamp) AS minute_start,
    first(price_in_anchor ORDER BY place, price_in_anchor) AS open_price,
    max(price_in_anchor) AS high_price,
    min(price_in_anchor) AS low_price,
    last(price_in_anchor ORDER BY place, price_in_anchor) AS close_price,
    count(*) AS trades, sum(token_amount) AS token_volume, sum(volume_usd) AS volume_usd
FROM {timed_trades}
GROUP BY ALL
