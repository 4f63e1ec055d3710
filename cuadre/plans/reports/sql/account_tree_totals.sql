-- uses: current_purchases
SELECT CASE WHEN nivel > 0 THEN array_to_string(parts[:nivel], '.') END AS codigo,
       year(fechaprov)::INT AS anio, nivel::INT AS nivel, count(*) AS facturas,
       coalesce(sum(totalfact), 0)::DECIMAL(28, 2) AS total,
       coalesce(sum(creditofiscal), 0)::DECIMAL(28, 2) AS credito_fiscal
FROM (
    SELECT *, string_split(cod, '.') AS parts,
           unnest(coalesce(generate_series(1, len(parts)), [0])) AS nivel
    FROM current_purchases LEFT JOIN cuenta USING (idcuenta)
)
GROUP BY ALL
