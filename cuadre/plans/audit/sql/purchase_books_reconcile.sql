-- uses: current_purchases
SELECT idpuntoventa, nitprov, numfact, coalesce(a.entries, 0) AS rows_compra,
       coalesce(b.entries, 0) AS rows_estandar,
       a.total::DECIMAL(28, 2) AS total_compra, b.total::DECIMAL(28, 2) AS total_estandar,
       CASE WHEN b.entries IS NULL THEN 'only_compra' WHEN a.entries IS NULL THEN 'only_estandar'
            WHEN a.entries <> b.entries THEN 'count_differs'
            WHEN a.total <> b.total THEN 'amount_differs' END AS problem
FROM (
    SELECT idpuntoventa, nitprov, numfact, count(*) AS entries, sum(coalesce(totalfact, 0)) AS total
    FROM current_purchases GROUP BY ALL
) a
FULL JOIN (
    SELECT idpuntoventa, nitprov, numfact, count(*) AS entries, sum(coalesce(totalfact, 0)) AS total
    FROM compraestandar GROUP BY ALL
) b USING (idpuntoventa, nitprov, numfact)
WHERE problem IS NOT NULL AND nitprov IS NOT NULL AND numfact IS NOT NULL
  AND idpuntoventa IN (SELECT idpuntoventa FROM compraestandar)
