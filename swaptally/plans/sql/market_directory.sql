WITH claims AS (
    SELECT market, replace(dex, '"', '') AS dex,
        source_mint <> '' AND destination_mint <> '' AND source_mint <> destination_mint AS is_pair,
        if(is_pair, least(source_mint, destination_mint), NULL) AS mint_a,
        if(is_pair, greatest(source_mint, destination_mint), NULL) AS mint_b,
        if(source_mint = mint_a, source_vault, destination_vault) AS vault_a,
        if(source_mint = mint_a, destination_vault, source_vault) AS vault_b
    FROM trades
    WHERE market <> ''
), pairs AS (
    SELECT market, mint_a, mint_b, count(*) AS agreeing
    FROM claims
    WHERE is_pair
    GROUP BY market, mint_a, mint_b
    QUALIFY row_number() OVER (PARTITION BY market ORDER BY agreeing DESC, mint_a, mint_b) = 1
), votes AS (
    SELECT market, field, value, count(*) AS votes
    FROM (
        SELECT market, 'dex' AS field, dex AS value FROM claims
        UNION ALL
        SELECT market, unnest(['vault_a', 'vault_b']), unnest([vault_a, vault_b])
        FROM claims JOIN pairs USING (market, mint_a, mint_b)
    )
    WHERE value <> ''
    GROUP BY ALL
), winners AS (
    SELECT market,
        first(value ORDER BY votes DESC, value) FILTER (field = 'vault_a') AS vault_a,
        first(value ORDER BY votes DESC, value) FILTER (field = 'vault_b') AS vault_b,
        first(value ORDER BY votes DESC, value) FILTER (field = 'dex') AS dex
    FROM votes
    GROUP BY market
)
SELECT market, mint_a, mint_b, vault_a, vault_b, dex,
    list_has_any([mint_a, mint_b], (SELECT list(mint) FROM anchors)) AS anchored,
    swaps, naming - coalesce(agreeing, 0) AS conflicting_swaps,
    nullif(count(mint_a) OVER (PARTITION BY mint_a, mint_b), 0) AS pair_markets
FROM (SELECT market, count(*) AS swaps, count(mint_a) AS naming FROM claims GROUP BY market)
LEFT JOIN pairs USING (market)
LEFT JOIN winners USING (market)
