"""Reference counts for each spelling variant of a country, delegation, sport, discipline or region.

The five small silver tables depend only on which variants occur, not on how often, so they can be built
from these counts instead of the accepted rows. The counts can be updated incrementally from added and
removed rows, without scanning unchanged rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from podiumlake.warehouse.silver import COUNTRY_COLUMNS, REGION_COLUMNS

SMALL_TABLES = (
    "silver_pais",
    "silver_delegacion",
    "silver_deporte",
    "silver_disciplina",
    "silver_region_nuts",
)

# Each small table reads the source columns of one grouping set. Columns outside a row's grouping set are null.
_GROUPS = (
    (
        "delegation_wikidata_id",
        "delegation_name",
        "delegation_link",
        *COUNTRY_COLUMNS.values(),
    ),
    ("event_part_of_wikidata_id", "event_part_of", "sport_wikidata_id", "sport"),
    REGION_COLUMNS,
)
_COLUMNS = [column for group in _GROUPS for column in group]


def count_spellings(accepted: DataFrame) -> DataFrame:
    """Return each spelling variant with its accepted row count in ``uses``."""
    return accepted.groupingSets(_GROUPS, *_COLUMNS).agg(count("*").alias("uses"))


def update_spellings(
    counts: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Update the counts incrementally from removed and added rows, dropping variants that are no longer used."""
    decrements = count_spellings(removed).withColumn("uses", -col("uses"))
    combined = counts.unionByName(decrements).unionByName(count_spellings(added))
    return (
        combined.groupBy(*_COLUMNS).agg(F.sum("uses").alias("uses")).where("uses > 0")
    )
