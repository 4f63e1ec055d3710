-- uses: plain_supplier_names
-- One edit leaves either the first or the last four characters of a long enough name intact.
SELECT *, levenshtein(name_a, name_b)::INT AS distance
FROM (
    SELECT a.nit AS nit_a, a.name AS name_a, b.nit AS nit_b, b.name AS name_b
    FROM plain_supplier_names a JOIN plain_supplier_names b ON left(a.name, 4) = left(b.name, 4)
    WHERE a.nit < b.nit AND abs(length(a.name) - length(b.name)) <= 1
    UNION
    SELECT a.nit, a.name, b.nit, b.name
    FROM plain_supplier_names a JOIN plain_supplier_names b ON right(a.name, 4) = right(b.name, 4)
    WHERE a.nit < b.nit AND abs(length(a.name) - length(b.name)) <= 1
)
WHERE distance <= 1
