WITH numbers AS (
    SELECT idpuntoventa, numfact, count(*) AS uses,
           lead(numfact) OVER (PARTITION BY idpuntoventa ORDER BY numfact) AS next_used
    FROM ventaestandar
    WHERE idpuntoventa IS NOT NULL AND numfact IS NOT NULL
    GROUP BY idpuntoventa, numfact
)
SELECT idpuntoventa, 'gap' AS kind, numfact + 1 AS desde, next_used - 1 AS hasta,
       next_used - numfact - 1 AS cantidad
FROM numbers WHERE next_used - numfact > 1
UNION ALL
SELECT idpuntoventa, 'reused', numfact, numfact, uses FROM numbers WHERE uses > 1
