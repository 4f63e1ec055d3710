-- uses: stream_upsert_purchases
SELECT nitProv, razonSocialProv, sum(totalFact) AS total_compras_facturadas,
       sum(importeNeto) AS total_importe_neto, sum(creditoFiscal) AS total_credito_fiscal,
       count(*) AS cantidad_facturas
FROM stream_upsert_purchases
GROUP BY ALL
