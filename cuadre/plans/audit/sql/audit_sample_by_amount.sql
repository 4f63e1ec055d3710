-- uses: current_purchases
SELECT *, ((cumulative * 100)::HUGEINT // 50000000
           - ((cumulative - totalfact) * 100)::HUGEINT // 50000000)::BIGINT AS hits
FROM (
    SELECT idcompra, nitprov, totalfact,
           (sum(totalfact) OVER (ORDER BY idcompra))::DECIMAL(28, 2) AS cumulative
    FROM current_purchases WHERE totalfact > 0
)
WHERE hits > 0
