-- uses: invoiced_months, current_companies, spanish_months
WITH years AS (
    SELECT idempresa,
           (year(periodo) + if(month(periodo) > coalesce(named_month, 12), 1, 0))::INT AS gestion,
           coalesce(named_month, 12) AS mes_cierre,
           sum(ventas)::DECIMAL(28, 2) AS ventas, sum(compras)::DECIMAL(28, 2) AS compras
    FROM invoiced_months
    JOIN current_companies USING (idempresa)
    LEFT JOIN spanish_months ON lower(mescierre) = month_name
    GROUP BY ALL
)
SELECT y.*, (y.ventas - y.compras)::DECIMAL(28, 2) AS margen,
       (y.ventas - earlier.ventas)::DOUBLE / earlier.ventas::DOUBLE AS growth
FROM years y
LEFT JOIN years earlier
    ON earlier.idempresa = y.idempresa AND earlier.gestion = y.gestion - 1 AND earlier.ventas > 0
