SELECT * FROM ${base_build} WHERE coordenadas_validas
