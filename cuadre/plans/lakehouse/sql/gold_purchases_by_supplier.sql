-- uses: current_purchases
SELECT nitprov, razonsocialprov,
       coalesce(sum(totalfact), 0)::DOUBLE AS total_compras_facturadas,
       coalesce(sum(importeneto), 0)::DOUBLE AS total_importe_neto,
       coalesce(sum(creditofiscal), 0)::DOUBLE AS total_credito_fiscal,
       count(*) AS cantidad_facturas
FROM current_purchases
GROUP BY ALL
