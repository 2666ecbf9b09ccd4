{country_medal_counts over merged_source}
