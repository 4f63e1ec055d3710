-- uses: company_purchases
SELECT idempresa, year(fechaprov)::INT AS anio, count(*) AS facturas,
       count(DISTINCT nitprov) AS suppliers
FROM company_purchases
WHERE fechaprov IS NOT NULL AND nitprov IS NOT NULL AND idempresa IS NOT NULL
GROUP BY CUBE (idempresa, anio)
