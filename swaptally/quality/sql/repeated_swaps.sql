WITH stored AS (
    SELECT *, row(*COLUMNS(* EXCLUDE (batch_id, inserted_at, block_timestamp))) AS content
    FROM (SELECT * FROM trades UNION ALL BY NAME SELECT * FROM {defaulted_inserts})
)
SELECT signature, instruction_index, count(*) AS deliveries, count(batch_id) AS from_inserts,
    count(DISTINCT (content, block_timestamp)) AS versions,
    versions > 1 AND count(DISTINCT content) = 1 AS only_time_differs
FROM stored
WHERE signature <> ''
GROUP BY signature, instruction_index
HAVING count(*) > 1
