WITH flagged AS (
    SELECT *,
        coalesce(source_mint IN (SELECT mint FROM anchors), false) AS from_anchor,
        coalesce(destination_mint IN (SELECT mint FROM anchors), false) AS to_anchor
    FROM {source}
    WHERE least(amount_in, amount_out) > 0 AND amount_in + amount_out IS NOT NULL
), sided AS (
    SELECT *,
        if(from_anchor, source_mint, destination_mint) AS anchor_mint,
        if(from_anchor, destination_mint, source_mint) AS other_mint,
        if(from_anchor = to_anchor, NULL, if(from_anchor, 'buy', 'sell')) AS trade_direction,
        if(from_anchor, amount_in, amount_out) AS anchor_amount,
        if(other_mint IS NOT DISTINCT FROM source_mint, amount_in, amount_out) AS token_amount,
        (anchor_amount * 1000000000)::HUGEINT * 1000000000
            // (token_amount * 1000000000)::HUGEINT AS price_units,
        try_strptime(left(block_timestamp, 19), '%Y-%m-%d %H:%M:%S') AS parsed,
        regexp_extract(block_timestamp[20:], '^\.([0-9]+)', 1) AS fraction
    FROM flagged
)
SELECT signature, trader, slot, transaction_index, instruction_index, market,
    translate(dex, '"', '') AS dex,
    source_mint, destination_mint, anchor_mint, other_mint, trade_direction,
    amount_in, amount_out, anchor_amount, token_amount,
    if(trade_direction IS NULL, 0, price_units)::DECIMAL(38, 0) * 0.000000001 AS price_in_anchor,
    try(anchor_amount * if(symbol = 'WSOL', sol_usd_price, 1)) AS volume_usd,
    spot_price_a_in_b, spot_price_b_in_a, sol_usd_price, total_liquidity_a, total_liquidity_b,
    (total_liquidity_a + total_liquidity_b)::DECIMAL(38, 9) AS total_liquidity,
    total_token_supply_a, total_token_supply_b,
    if(parsed::VARCHAR = left(block_timestamp, 19) AND isfinite(parsed), parsed, NULL)
        AS block_timestamp,
    rpad(coalesce(fraction, ''), 9, '0')::INTEGER AS ts_nanos
FROM sided JOIN anchors ON mint = anchor_mint
