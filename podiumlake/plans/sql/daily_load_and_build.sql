{dim_pais over source_after_announced_changes}
