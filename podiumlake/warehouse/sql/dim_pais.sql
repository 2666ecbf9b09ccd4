SELECT members.*, ifnull(COLUMNS('.*medallas.*'), 0) AS "\0"
FROM silver_pais AS members (id_pais) LEFT JOIN country_medal_counts USING (id_pais)
