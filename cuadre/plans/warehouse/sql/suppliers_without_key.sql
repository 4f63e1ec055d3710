-- uses: supplier_mentions
SELECT nitprov AS nit_proveedor, min(razonsocialprov) AS razon_social
FROM supplier_mentions
WHERE nitprov IS NOT NULL AND razonsocialprov IS NOT NULL
GROUP BY nitprov, lower(strip_accents(razonsocialprov))
