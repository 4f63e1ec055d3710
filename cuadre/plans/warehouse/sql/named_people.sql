SELECT idpersona AS id_personal,
       coalesce(fullname, paterno || ' ' || coalesce(materno, '') || ' ' || p.nombre)
           AS nombre_completo,
       ci,
       coalesce(job.nombre, 'Sin Cargo') AS cargo,
       coalesce(unit.nombre, 'Sin Área') AS area,
       coalesce(terms.nombre, 'Indefinido') AS relacion_laboral,
       coalesce(country.nombre, 'Boliviano(a)') AS nacionalidad,
       salario
FROM persona p
LEFT JOIN catalogo job ON job.lista = 'af_cargo' AND job.idcatalogo = p.cargo
LEFT JOIN catalogo unit ON unit.lista = 'af_area' AND unit.idcatalogo = p.area
LEFT JOIN catalogo terms ON terms.lista = 'af_laboral' AND terms.idcatalogo = p.relacionlab
LEFT JOIN catalogo country
    ON country.lista = 'af_nacionalidades' AND country.idcatalogo = p.nacionalidad
