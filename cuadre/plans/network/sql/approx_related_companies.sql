-- uses: company_purchases
WITH bought AS (
    SELECT idempresa, nitprov, count(*) OVER (PARTITION BY idempresa) AS suppliers
    FROM company_purchases
    WHERE idempresa IS NOT NULL AND nitprov IS NOT NULL
    GROUP BY idempresa, nitprov
    QUALIFY suppliers >= 10
)
SELECT a.idempresa AS empresa_a, b.idempresa AS empresa_b, count(*) AS shared,
       count(*) / (a.suppliers + b.suppliers - count(*)) AS similarity
FROM bought a JOIN bought b ON a.nitprov = b.nitprov AND a.idempresa < b.idempresa
GROUP BY a.idempresa, a.suppliers, b.idempresa, b.suppliers
HAVING similarity >= 0.5
