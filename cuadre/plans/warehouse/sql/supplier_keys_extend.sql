SELECT row_number() OVER (ORDER BY load_number, nit_proveedor, name_key) AS id_proveedor,
       nit_proveedor, razon_social, load_number
FROM (
    SELECT nitprov AS nit_proveedor, lower(strip_accents(razonsocialprov)) AS name_key,
           razonsocialprov AS razon_social,
           if(updated_at < TIMESTAMP '2025-01-01', 1, 2) AS load_number
    FROM compra
    WHERE nitprov IS NOT NULL AND razonsocialprov IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY nit_proveedor, name_key
                               ORDER BY load_number, razon_social) = 1
)
