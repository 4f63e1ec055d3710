-- uses: company_purchases
WITH small AS (
    SELECT * FROM company_purchases WHERE totalfact > 0 AND totalfact < 50000
)
SELECT idempresa, nitprov, fecha, min(fechaprov) AS desde, count(*) AS facturas,
       sum(totalfact)::DECIMAL(28, 2) AS total
FROM (SELECT DISTINCT idempresa, nitprov, fechaprov AS fecha FROM small)
JOIN small USING (idempresa, nitprov)
WHERE fechaprov BETWEEN fecha - 6 AND fecha
GROUP BY ALL
HAVING total >= 50000
