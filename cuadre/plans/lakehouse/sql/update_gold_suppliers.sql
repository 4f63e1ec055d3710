-- uses: current_purchases
SELECT nitprov, razonsocialprov,
       CASE WHEN old_count IS NULL THEN 'insert' WHEN new_count IS NULL THEN 'delete'
            ELSE 'update' END AS change,
       old_count, old_total, new_count, new_total
FROM (
    SELECT nitprov, razonsocialprov,
           nullif(count(*) FILTER (earlier), 0) AS old_count,
           (sum(coalesce(totalfact, 0)) FILTER (earlier))::DECIMAL(28, 2) AS old_total,
           nullif(count(*) FILTER (NOT earlier), 0) AS new_count,
           (sum(coalesce(totalfact, 0)) FILTER (NOT earlier))::DECIMAL(28, 2) AS new_total
    FROM (
        SELECT *, false AS earlier FROM current_purchases
        UNION ALL
        SELECT *, true FROM compra WHERE updated_at < TIMESTAMP '2025-10-01'
        QUALIFY row_number() OVER (PARTITION BY idcompra ORDER BY updated_at DESC) = 1
    )
    GROUP BY ALL
)
WHERE old_count IS DISTINCT FROM new_count OR old_total IS DISTINCT FROM new_total
