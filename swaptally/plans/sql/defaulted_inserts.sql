SELECT batch_id, inserted_at,
    coalesce(signature, '') AS signature,
    coalesce(trader, '') AS trader,
    coalesce(slot, 0) AS slot,
    coalesce(transaction_index, 0) AS transaction_index,
    coalesce(instruction_index, 0) AS instruction_index,
    coalesce(market, '') AS market,
    coalesce(dex, '') AS dex,
    coalesce(source_mint, '') AS source_mint,
    coalesce(destination_mint, '') AS destination_mint,
    coalesce(source_vault, '') AS source_vault,
    coalesce(destination_vault, '') AS destination_vault,
    coalesce(amount_in, 0) AS amount_in,
    coalesce(amount_out, 0) AS amount_out,
    coalesce(spot_price_a_in_b, 0) AS spot_price_a_in_b,
    coalesce(spot_price_b_in_a, 0) AS spot_price_b_in_a,
    coalesce(sol_usd_price, 0) AS sol_usd_price,
    coalesce(total_liquidity_a, 0) AS total_liquidity_a,
    coalesce(total_liquidity_b, 0) AS total_liquidity_b,
    coalesce(total_token_supply_a, 0) AS total_token_supply_a,
    coalesce(total_token_supply_b, 0) AS total_token_supply_b,
    coalesce(block_timestamp, strftime(inserted_at, '%Y-%m-%d %H:%M:%S.%f000')) AS block_timestamp
FROM trade_inserts
