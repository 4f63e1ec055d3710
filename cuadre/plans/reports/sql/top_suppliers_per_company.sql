-- uses: company_purchases
SELECT idempresa, anio, row_number() OVER (that_year ORDER BY total DESC, nitprov)::INT AS puesto,
       nitprov, facturas, total,
       CASE WHEN sum(total) OVER that_year > 0
            THEN total::DOUBLE / (sum(total) OVER that_year)::DOUBLE END AS share
FROM (
    SELECT idempresa, year(fechaprov)::INT AS anio, nitprov, count(*) AS facturas,
           coalesce(sum(totalfact), 0)::DECIMAL(28, 2) AS total
    FROM company_purchases
    WHERE fechaprov IS NOT NULL AND nitprov IS NOT NULL AND idempresa IS NOT NULL
    GROUP BY ALL
)
WINDOW that_year AS (PARTITION BY idempresa, anio)
QUALIFY puesto <= 5
