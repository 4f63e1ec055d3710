-- uses: latest_messages, current_purchases
SELECT nitprov, razonsocialprov, coalesce(sum(totalfact), 0) AS total_compras_facturadas,
       coalesce(sum(importeneto), 0) AS total_importe_neto,
       coalesce(sum(creditofiscal), 0) AS total_credito_fiscal,
       count(*) AS cantidad_facturas, count(*) FILTER (streamed) AS from_stream
FROM (
    SELECT *
    FROM (
        SELECT idcompra, nitprov, razonsocialprov, totalfact, importeneto, creditofiscal,
               updated_at, false AS streamed
        FROM current_purchases
        UNION ALL
        SELECT idcompra, nitProv, razonSocialProv, totalFact, importeNeto, creditoFiscal,
               enviado, true
        FROM latest_messages
    )
    QUALIFY row_number() OVER (PARTITION BY idcompra ORDER BY updated_at DESC, streamed) = 1
)
GROUP BY ALL
