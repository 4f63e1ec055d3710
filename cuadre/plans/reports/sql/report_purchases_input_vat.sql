-- uses: company_purchases
SELECT *, (sum(credito_fiscal) OVER (PARTITION BY idempresa, nitprov, proveedor, anio
                                     ORDER BY mes))::DECIMAL(28, 2) AS credito_acumulado
FROM (
    SELECT idempresa, nitprov, proveedor, year(fechaprov)::INT AS anio,
           month(fechaprov)::INT AS mes, count(*) AS facturas,
           coalesce(sum(totalfact), 0)::DECIMAL(28, 2) AS total_compras,
           coalesce(sum(importexecto), 0)::DECIMAL(28, 2) AS total_exento,
           coalesce(sum(totalice), 0)::DECIMAL(28, 2) AS total_ice,
           coalesce(sum(creditofiscal), 0)::DECIMAL(28, 2) AS credito_fiscal
    FROM (
        SELECT *, min(razonsocialprov)
                      OVER (PARTITION BY nitprov, lower(strip_accents(razonsocialprov)))
                      AS proveedor
        FROM company_purchases
        WHERE COLUMNS(['fechaprov', 'nitprov', 'razonsocialprov', 'idempresa']) IS NOT NULL
    )
    GROUP BY ALL
)
