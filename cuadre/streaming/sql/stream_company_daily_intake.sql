-- uses: decoded_messages
SELECT idempresa, enviado::DATE AS dia, count(*) AS messages,
       count(*) FILTER (enviado::DATE - invoice_day > 30) AS late_messages,
       coalesce(sum(totalFact), 0) AS total
FROM decoded_messages LEFT JOIN puntoventa USING (idpuntoventa)
GROUP BY ALL
