SELECT * EXCLUDE (discipline, sport)
FROM silver_evento AS events (id_evento, nombre_evento, enlace_evento, discipline)
LEFT JOIN silver_disciplina AS disciplines (id_disciplina, nombre_disciplina, sport) ON id_disciplina = discipline
LEFT JOIN silver_deporte AS sports (id_deporte, nombre_deporte) ON id_deporte = sport
