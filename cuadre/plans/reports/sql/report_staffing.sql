-- uses: named_people
SELECT area, relacion_laboral, cargo, count(*) AS personas, count(salario) AS con_salario,
       coalesce(sum(salario), 0)::DECIMAL(28, 2) AS masa_salarial
FROM named_people
GROUP BY ALL
