-- uses: current_purchases
SELECT * FROM current_purchases LEFT JOIN puntoventa USING (idpuntoventa)
