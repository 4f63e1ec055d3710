-- uses: plain_supplier_names
WITH RECURSIVE reaches AS (
    SELECT nitprov, nitprov AS other FROM supplier_mentions WHERE nitprov IS NOT NULL
    UNION
    SELECT nitprov, b.nit
    FROM reaches
    JOIN plain_supplier_names a ON a.nit = other
    JOIN plain_supplier_names b USING (name)
)
SELECT nitprov, min(other) AS group_nit, count(*) AS group_size FROM reaches GROUP BY nitprov
