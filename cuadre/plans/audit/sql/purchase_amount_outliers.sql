-- uses: current_purchases
SELECT idcompra, nitprov, totalfact,
       amounts[(len(amounts) + 3) // 4] AS q1, amounts[(3 * len(amounts) + 3) // 4] AS q3,
       len(amounts) AS supplier_invoices
FROM current_purchases
JOIN (
    SELECT nitprov, list(totalfact ORDER BY totalfact) AS amounts FROM current_purchases
    WHERE totalfact > 0 GROUP BY nitprov HAVING count(*) >= 20
) USING (nitprov)
WHERE totalfact > q3 + 3 * (q3 - q1)::DECIMAL(28, 2)
