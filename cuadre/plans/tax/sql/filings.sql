-- uses: read_followups
SELECT *, try(make_date(ano, written_month, 1)) AS periodo,
       idsgto = max(idsgto) OVER (PARTITION BY idempresa, ano, written_month) AS in_force
FROM read_followups
WHERE idempresa IS NOT NULL AND ano BETWEEN 1000 AND 9999 AND written_month BETWEEN 1 AND 12
