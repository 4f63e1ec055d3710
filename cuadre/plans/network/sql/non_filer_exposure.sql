-- uses: company_supplies, current_followups
WITH RECURSIVE supplies AS (
    SELECT seller, buyer FROM company_supplies WHERE anio = 2025
), walks AS (
    SELECT seller AS idempresa, 0 AS steps, seller AS start FROM supplies
    ANTI JOIN current_followups ON idempresa = seller AND ano = 2025
    UNION
    SELECT buyer, steps + 1, start FROM walks JOIN supplies ON seller = idempresa
    WHERE steps < (SELECT count(DISTINCT buyer) FROM supplies)
)
SELECT idempresa, steps AS hops, start AS origin
FROM walks
QUALIFY row_number() OVER (PARTITION BY idempresa ORDER BY steps, start) = 1
