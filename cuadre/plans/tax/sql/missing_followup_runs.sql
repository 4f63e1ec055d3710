-- uses: filings
WITH owed AS (
    SELECT idempresa,
           unnest(generate_series(min(periodo), DATE '2025-12-01', INTERVAL 1 MONTH))::DATE
               AS periodo
    FROM filings GROUP BY idempresa
), missing AS (
    SELECT *, year(periodo) * 12 + month(periodo)
              - row_number() OVER (PARTITION BY idempresa ORDER BY periodo) AS run
    FROM owed ANTI JOIN filings USING (idempresa, periodo)
)
SELECT idempresa, min(periodo) AS desde, max(periodo) AS hasta, count(*)::INT AS meses,
       hasta = DATE '2025-12-01' AS still_open
FROM missing
GROUP BY idempresa, run
