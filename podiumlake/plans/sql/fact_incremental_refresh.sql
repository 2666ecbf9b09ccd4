{fact_medalla over merged_source}
