SELECT request_id, trade.market, anchor_mint, price_in_anchor, block_timestamp AS traded_at,
    date_diff('second', block_timestamp, date_trunc('second', requested_at)) AS age_seconds
FROM (SELECT * FROM api_requests WHERE endpoint = 'token_price')
LEFT JOIN {timed_trades} trade ON token_mint = mint AND block_timestamp <= requested_at
QUALIFY row_number() OVER (
    PARTITION BY request_id
    ORDER BY place DESC, trade.market DESC, anchor_mint DESC, price_in_anchor DESC
) = 1
