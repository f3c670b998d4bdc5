WITH RECURSIVE signers AS (
    SELECT DISTINCT signature, trader FROM trades WHERE trader <> ''
), links AS (
    SELECT DISTINCT a.trader, b.trader AS partner
    FROM signers a JOIN signers b USING (signature)
    WHERE signature <> ''
), reached AS (
    SELECT trader, trader AS origin FROM signers
    UNION
    SELECT partner, origin FROM reached JOIN links USING (trader)
)
SELECT trader, cluster_id, count(*) OVER owner AS cluster_size,
    coalesce(sum(pnl) OVER owner, 0) AS cluster_pnl_usd
FROM (SELECT trader, min(origin) AS cluster_id FROM reached GROUP BY trader)
LEFT JOIN (SELECT trader, sum(realized_pnl_usd) AS pnl FROM {trader_pnl} GROUP BY trader)
    USING (trader)
WINDOW owner AS (PARTITION BY cluster_id)
