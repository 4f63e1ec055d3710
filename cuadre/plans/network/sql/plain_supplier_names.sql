-- uses: supplier_mentions
SELECT DISTINCT nitprov AS nit,
       regexp_replace(lower(strip_accents(razonsocialprov)), '[^a-z0-9]', '', 'g') AS name
FROM supplier_mentions
WHERE nitprov IS NOT NULL AND length(name) >= 8
