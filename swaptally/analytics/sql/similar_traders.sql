WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY trader) AS size
    FROM (
        SELECT DISTINCT trader, other_mint FROM {staged_trades}
        WHERE trade_direction IS NOT NULL AND trader <> '' AND other_mint <> ''
    )
    QUALIFY size >= 5
)
SELECT a.trader AS trader_a, b.trader AS trader_b, count(*) AS shared_tokens,
    shared_tokens / (a.size + b.size - shared_tokens) AS similarity
FROM members a JOIN members b ON a.other_mint = b.other_mint AND a.trader < b.trader
GROUP BY a.trader, b.trader, a.size, b.size
HAVING similarity >= 0.5
