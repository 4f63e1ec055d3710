-- uses: supplier_name_near_matches
SELECT *
FROM (
    SELECT nit_a AS nitprov, name_a AS name, nit_b AS candidate_nit,
           name_b AS candidate_name, distance
    FROM supplier_name_near_matches
    UNION ALL
    SELECT nit_b, name_b, nit_a, name_a, distance FROM supplier_name_near_matches
)
QUALIFY row_number() OVER (
    PARTITION BY nitprov ORDER BY candidate_nit, distance, name, candidate_name) = 1
