"""Explicit schemas for the raw inputs. Schema inference is never used."""

# The columns of the medal source, in file order. All are strings.
SOURCE_COLUMNS = (
    "medalist_wikidata_id",
    "medalist_link",
    "medalist_name",
    "medal",
    "delegation_wikidata_id",
    "delegation_link",
    "delegation_name",
    "country_medal_wikidata_id",
    "country_medal",
    "country_medal_code2",
    "country_medal_code3",
    "country_medal_ioc_country_code",
    "country_medal_nuts_code",
    "date_of_birth",
    "place_of_birth_wikidata_id",
    "place_of_birth",
    "place_of_birth_located_in_wikidata_id",
    "place_of_birth_located_in",
    "place_of_birth_coordinates",
    "lat",
    "lon",
    "sex_or_gender_wikidata_id",
    "sex_or_gender",
    "event_wikidata_id",
    "event_link",
    "event_name",
    "event_part_of_wikidata_id",
    "event_part_of",
    "event_sport_wikidata_id",
    "event_sport",
    "event_part_of_sport_wikidata_id",
    "event_part_of_sport",
    "sport_wikidata_id",
    "sport",
    "nuts1_id",
    "nuts1_name",
    "nuts2_id",
    "nuts2_name",
    "nuts3_id",
    "nuts3_name",
    "nuts2_population",
    "nuts3_population",
    "nuts2_gdp",
    "nuts3_gdp",
    "nuts0_id",
    "nuts0_name",
)

# The natural key of a medal: athlete and event.
SOURCE_KEY = ("medalist_wikidata_id", "event_wikidata_id")

_SOURCE_FIELDS = ", ".join(f"{column} string" for column in SOURCE_COLUMNS)

# Timestamps have no time zone and represent UTC.
INPUT_SCHEMAS = {
    "medal_source": _SOURCE_FIELDS,
    "medal_feed": (
        "change_id bigint, file_id bigint, load_date date, changed_at timestamp_ntz, "
        f"change_type string, {_SOURCE_FIELDS}"
    ),
    "stage_files": (
        "file_id bigint, file_name string, dataset string, load_date date, "
        "arrived_at timestamp_ntz, declared_rows bigint, size_bytes bigint"
    ),
    "stage_lines": "file_name string, line_no bigint, line_text string",
    "stage_reexports": "file_name string, line_no bigint, line_text string",
    "event_fixes": (
        "fix_id bigint, event_wikidata_id string, discipline_wikidata_id string, fixed_at timestamp_ntz"
    ),
    "source_rules": (
        "rule_id bigint, column_name string, rule_kind string, allowed_values array<string>, "
        "bounds struct<min_value: double, max_value: double>, prefix_text string, severity string"
    ),
    "report_selections": (
        "selection_id bigint, country_names array<string>, sport_names array<string>, "
        "discipline_names array<string>, age_bands array<string>, medal_types array<string>"
    ),
}
