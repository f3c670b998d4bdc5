WITH used AS (
    SELECT *, date_trunc('week', block_timestamp)::DATE AS week,
        min(week) OVER (PARTITION BY trader) AS cohort_week
    FROM {staged_trades}
    WHERE block_timestamp IS NOT NULL AND trader <> ''
), sizes AS (
    SELECT cohort_week, count(DISTINCT trader) AS cohort_size FROM used GROUP BY ALL
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, cohort_size,
    count(DISTINCT trader) AS active_traders, active_traders / cohort_size AS retention,
    sum(volume_usd) AS volume_usd
FROM used JOIN sizes USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_size
