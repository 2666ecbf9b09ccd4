{silver_atleta over source_and_upserts}
