-- uses: company_supplies
WITH RECURSIVE reaches AS (
    SELECT seller, buyer FROM company_supplies
    UNION
    SELECT r.seller, s.buyer FROM reaches r JOIN company_supplies s ON s.seller = r.buyer
)
SELECT r.buyer AS idempresa, min(r.seller) AS ring_id, count(*) AS ring_size,
       count(direct.seller) AS ring_suppliers
FROM reaches r
JOIN reaches back ON back.seller = r.buyer AND back.buyer = r.seller
LEFT JOIN (SELECT DISTINCT seller, buyer FROM company_supplies) direct
    ON direct.seller = r.seller AND direct.buyer = r.buyer
GROUP BY r.buyer
