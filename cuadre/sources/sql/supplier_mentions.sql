-- uses: current_purchases
SELECT nitprov, razonsocialprov FROM current_purchases
UNION
SELECT nitprov, razonsocialprov FROM compraestandar
