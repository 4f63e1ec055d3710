-- uses: filings
SELECT idempresa, count(*) AS open_count, min(periodo) AS oldest,
       sum(if(age <= 3, debt, 0))::DECIMAL(31, 5) AS owed_0_3,
       sum(if(age BETWEEN 4 AND 6, debt, 0))::DECIMAL(31, 5) AS owed_4_6,
       sum(if(age BETWEEN 7 AND 12, debt, 0))::DECIMAL(31, 5) AS owed_7_12,
       sum(if(age > 12, debt, 0))::DECIMAL(31, 5) AS owed_over_12,
       sum(debt)::DECIMAL(31, 5) AS owed
FROM (
    SELECT *, coalesce(total, 0)::DECIMAL(31, 5) - coalesce(pago, 0) AS debt,
           date_diff('month', periodo, DATE '2026-03-01') AS age
    FROM filings
)
WHERE in_force AND cancelado IS DISTINCT FROM 1 AND debt > 0 AND age >= 0
GROUP BY idempresa
