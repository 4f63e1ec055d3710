SELECT * FROM ventaestandar LEFT JOIN puntoventa USING (idpuntoventa)
