SELECT table_name AS tabla, key_value AS id
FROM table_keys
WHERE NOT starts_with(id, 'Q') AND (
    tabla IN ('silver_atleta', 'silver_evento')
    OR (tabla IN ('silver_pais', 'silver_deporte', 'silver_disciplina') AND id <> 'N/A')
)
