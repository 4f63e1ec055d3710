-- uses: invoiced_months, filings
SELECT idempresa, periodo, ventas_declaradas, compras_declaradas,
       coalesce(ventas, 0) AS ventas_facturadas, coalesce(compras, 0) AS compras_facturadas,
       CASE WHEN ventas_declaradas IS NULL THEN 'undeclared'
            WHEN abs(ventas_declaradas - ventas_facturadas) <= 1
                AND abs(compras_declaradas - compras_facturadas) <= 1 THEN 'agrees'
            ELSE 'differs' END AS status
FROM invoiced_months
FULL JOIN (
    SELECT idempresa, periodo, coalesce(ventas, 0) AS ventas_declaradas,
           coalesce(compras, 0) AS compras_declaradas
    FROM filings WHERE in_force
) USING (idempresa, periodo)
