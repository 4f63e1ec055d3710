-- uses: named_people
SELECT * EXCLUDE (salario) FROM named_people
UNION ALL
SELECT 1, 'Sin Responsable Asignado', '0', 'Sin Cargo', 'Sin Área', 'Indefinido', 'Boliviano(a)'
WHERE 1 NOT IN (SELECT idpersona FROM persona)
