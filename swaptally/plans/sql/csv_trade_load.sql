WITH split AS (
    SELECT line_text,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw,
        [if(f[1] = '"', replace(f[2:-2], '""', '"'), f) FOR f IN raw] AS fields,
        [if(f = '', '0', f) FOR f IN fields] AS numbers,
        [try_cast(regexp_extract(f, '^[0-9]+$') AS BIGINT) FOR f IN numbers[3:5]] AS integers,
        [
            try_cast(
                regexp_extract(f, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                AS DECIMAL(20, 9)
            ) FOR f IN numbers[12:20]
        ] AS decimals
    FROM trade_csv_lines
    WHERE line_no <> 1
)
SELECT
    fields[1] AS signature,
    fields[2] AS trader,
    integers[1] AS slot,
    integers[2] AS transaction_index,
    integers[3] AS instruction_index,
    fields[6] AS market,
    fields[7] AS dex,
    fields[8] AS source_mint,
    fields[9] AS destination_mint,
    fields[10] AS source_vault,
    fields[11] AS destination_vault,
    decimals[1] AS amount_in,
    decimals[2] AS amount_out,
    decimals[3] AS spot_price_a_in_b,
    decimals[4] AS spot_price_b_in_a,
    decimals[5] AS sol_usd_price,
    decimals[6] AS total_liquidity_a,
    decimals[7] AS total_liquidity_b,
    decimals[8] AS total_token_supply_a,
    decimals[9] AS total_token_supply_b,
    fields[21] AS block_timestamp
FROM split
WHERE len(raw) = 21 AND array_to_string(raw, ',') = line_text
    AND list_count(integers) = 3 AND list_count(decimals) = 9
