WITH used AS (
    SELECT *, min(block_timestamp) OVER (PARTITION BY token_mint) AS launched_at,
        date_diff('second', launched_at, block_timestamp) AS age
    FROM {timed_trades}
    WHERE trader <> '' AND token_mint <> ''
), buyers AS (
    SELECT token_mint, trader, launched_at, min(age) FILTER (buy) AS entry_seconds,
        sum(token_amount) FILTER (buy AND age <= 60) AS early_tokens, sum(cash_change) AS net_usd
    FROM used
    GROUP BY ALL
)
SELECT token_mint, trader, launched_at, entry_seconds, early_tokens,
    early_tokens::DOUBLE / (sum(early_tokens) OVER (PARTITION BY token_mint))::DOUBLE
        AS early_share,
    net_usd, count(*) OVER (PARTITION BY trader) AS launches
FROM buyers
WHERE entry_seconds <= 60
