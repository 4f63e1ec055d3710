SELECT idcatalogo AS id_entidad, nombre, sigla, nit FROM catalogo WHERE lista = 'entidad'
