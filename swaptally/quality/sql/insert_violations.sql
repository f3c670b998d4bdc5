SELECT batch_id, 'not_null' AS check_name, subject, '' AS bad_value, count(*) AS failing_rows
FROM (
    UNPIVOT (SELECT batch_id, COLUMNS(* EXCLUDE (batch_id, inserted_at)) IS NULL FROM trade_inserts)
    ON COLUMNS(* EXCLUDE (batch_id)) INTO NAME subject VALUE is_null
)
WHERE is_null
GROUP BY ALL
UNION ALL
SELECT batch_id, 'unique', 'swap', signature || ':' || instruction_index AS swap, count(*)
FROM trade_inserts
WHERE swap IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
UNION ALL
SELECT batch_id, 'accepted_values', 'pair', source_mint || ':' || destination_mint, count(*)
FROM trade_inserts
WHERE source_mint NOT IN (SELECT mint FROM anchors)
    AND destination_mint NOT IN (SELECT mint FROM anchors)
GROUP BY ALL
