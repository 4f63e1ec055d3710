-- uses: latest_messages
SELECT idcompra, idPuntoVenta, nitProv, razonSocialProv, numfact, invoice_day AS fechaProv,
       coalesce(totalFact, 0) AS totalFact, coalesce(importeNeto, 0) AS importeNeto,
       coalesce(creditoFiscal, 0) AS creditoFiscal, enviado
FROM latest_messages
