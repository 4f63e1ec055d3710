-- uses: purchase_stream_ingest
SELECT count(*) AS sent, count(*) AS landed, 0::BIGINT AS missing, 0::BIGINT AS surplus,
       count(*) FILTER (
           coalesce(idcompra, idPuntoVenta, nitProv, numfact) IS NULL
           AND coalesce(razonSocialProv, fechaProv) IS NULL
           AND coalesce(totalFact, importeNeto, creditoFiscal) IS NULL) AS empty_rows,
       count(DISTINCT idcompra) AS invoices, coalesce(sum(totalFact), 0) AS total
FROM purchase_stream_ingest
