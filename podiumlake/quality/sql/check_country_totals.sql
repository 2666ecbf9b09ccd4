SELECT id_pais, nombre, total_medallas, list_sum([*COLUMNS('^medallas_')])::BIGINT AS suma_calculada,
    suma_calculada = total_medallas AS consistent
FROM dim_pais
