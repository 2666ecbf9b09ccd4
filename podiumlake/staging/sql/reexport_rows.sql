{stage_csv_load over stage_reexports as stage_lines}
