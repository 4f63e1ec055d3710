-- uses: company_purchases
SELECT idempresa, facturas, sum((observed - expected) ^ 2 / expected) AS chi_square,
       first(digit ORDER BY observed - expected DESC, digit)::INT AS top_digit,
       chi_square > 20.09 AS suspicious
FROM (
    SELECT *, coalesce(seen[digit::TEXT], 0) AS observed,
           facturas * log10(1 + 1 / digit) AS expected
    FROM (
        SELECT idempresa, count(*) AS facturas, histogram(left(totalfact::TEXT, 1)) AS seen,
               unnest(range(1, 10)) AS digit
        FROM company_purchases
        WHERE totalfact >= 1 AND idempresa IS NOT NULL
        GROUP BY idempresa HAVING count(*) >= 50
    )
)
GROUP BY idempresa, facturas
