"""KPI cards for many saved filter selections, computed in one pass over the fact table.

A bitmap index avoids joining fact rows to selections. Each selection is assigned one bit of a 64-bit mask,
and each filter value maps to the mask of the selections that list it. The mask for each distinct combination
of the five fields is the bitwise AND of five lookups. These masks are joined to the fact table once, and an
athlete's mask is the bitwise OR over their rows. Rows and athletes are aggregated per distinct mask, and only
those few aggregates are exploded into selections. More than 64 selections require multiple *pages* of masks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    try_divide,
    when,
)

from podiumlake.functions.columns import named, safe_ratio
from podiumlake.operators.frames import union_all
from podiumlake.operators.joins import lookup
from podiumlake.operators.ranking import add_row_number
from podiumlake.reports.measures import fact_with_fields, measures
from podiumlake.sources.readers import read_input
from podiumlake.sources.scratch import materialize, materialize_with_metrics
from podiumlake.sources.store import Store
from podiumlake.warehouse.tables import Tables

# Maps each list column of a selection to the field it filters.
FILTER_LISTS = {
    "country_names": "country_name",
    "sport_names": "nombre_deporte",
    "discipline_names": "nombre_disciplina",
    "age_bands": "grupo_edad",
    "medal_types": "tipo_medalla",
}

_BITS = 64
_COUNTS = ("total_medals", "female_medals", "male_medals", "gold_medals")
_SUMS = (*_COUNTS, "years", "dated")


class _SelectionIndex:
    """Bitmap index from each field value to the selections that match it."""

    def __init__(self, selections: DataFrame) -> None:
        self.slots = add_row_number(
            selections, [asc("selection_id")], "slot"
        ).selectExpr(
            "*",
            f"int((slot - 1) div {_BITS}) as page",
            f"int((slot - 1) % {_BITS}) as bit",
        )
        stack_args = ", ".join(
            f"'{field}', {name}" for name, field in FILTER_LISTS.items()
        )
        # A selection with no filter on a field is indexed under null, which no list entry can match.
        entries = (
            self.slots.selectExpr(
                "page",
                "bit",
                f"stack({len(FILTER_LISTS)}, {stack_args}) as (field, entries)",
            )
            .selectExpr("*", "explode_outer(entries) as value")
            .where("value is not null or coalesce(array_size(entries), 0) = 0")
        )
        masks = entries.groupBy("field", "page", "value").agg(
            expr("bit_or(shiftleft(1L, bit)) as mask")
        )
        self._masks, metrics = materialize_with_metrics(
            masks, last_page=coalesce(F.max("page"), lit(0))
        )
        self.pages = list(range(metrics["last_page"] + 1))

    def mark(self, df: DataFrame, fields: list[str]) -> DataFrame:
        """Replicate each row per ``page`` and add the ``mask`` of the selections it matches on ``fields``."""
        df = df.withColumns(
            {"page": explode(lit(self.pages)), "mask": lit(-1).cast("long")}
        )
        wildcard_masks = (
            expr(f"bit_or(if(field = '{field}', mask, 0)) as _any_{field}")
            for field in fields
        )
        df = lookup(
            df,
            self._masks.where("value is null").groupBy("page").agg(*wildcard_masks),
            "page",
        )
        for field in fields:
            field_masks = self._masks.where(col("field") == field)
            value_masks = field_masks.selectExpr(
                "page", f"value as {field}", "mask as _listed"
            )
            mask = expr(f"mask & (coalesce(_any_{field}, 0) | coalesce(_listed, 0))")
            df = (
                lookup(df, value_masks, ["page", field])
                .withColumn("mask", mask)
                .drop("_listed", f"_any_{field}")
            )
        return df

    def unfold(self, by_mask: DataFrame) -> DataFrame:
        """For each selection, sum the rows of ``by_mask`` that have its bit set."""
        sum_cols = [name for name in by_mask.columns if name not in ("page", "mask")]
        by_bit = (
            by_mask.selectExpr("*", f"explode(sequence(0, {_BITS - 1})) as bit")
            .where("bit_get(mask, bit) = 1")
            .groupBy("page", "bit")
            .agg(*(F.sum(name).alias(name) for name in sum_cols))
        )
        return lookup(self.slots, by_bit, ["page", "bit"]).fillna(0, sum_cols)


def kpis_per_selection(tables: Tables, selections: DataFrame) -> DataFrame:
    """Compute each selection's KPIs over the fact rows that match all five of its filter lists."""
    index = _SelectionIndex(selections)
    fields = list(FILTER_LISTS.values())
    aggregates = (
        *measures(*_COUNTS),
        F.sum("edad").alias("years"),
        count("edad").alias("dated"),
    )
    facts = materialize(
        fact_with_fields(tables, [*fields, "sexo"])
        .groupBy("id_atleta", *fields)
        .agg(*aggregates)
    )
    combinations = facts.groupBy(*fields).agg(
        *(F.sum(name).alias(name) for name in _SUMS)
    )
    masks_df = materialize(index.mark(combinations, fields))

    page_aggs = {
        f"page_{page}": bit_or(when(col("page") == page, col("mask")))
        for page in index.pages
    }
    with_masks = lookup(
        facts,
        masks_df.groupBy(*fields).agg(*named(page_aggs)),
        fields,
        "inner",
        nulls_match=True,
    )
    athlete_masks = with_masks.groupBy("id_atleta").agg(
        array(*map(bit_or, page_aggs)).alias("masks")
    )
    by_mask = athlete_masks.select(posexplode("masks").alias("page", "mask")).groupBy(
        "page", "mask"
    )
    athlete_counts = by_mask.agg(count("*").alias("unique_athletes"))
    country_names = tables["dim_pais"].selectExpr("nombre as country_name").distinct()
    country_counts = index.mark(country_names, ["country_name"]).selectExpr(
        "page", "mask", "1 as countries"
    )

    ratios = {
        "gold_share": safe_ratio("gold_medals", "total_medals"),
        "mean_age": try_divide("years", "dated"),
    }
    return index.unfold(
        union_all(
            [masks_df.drop(*fields), athlete_counts, country_counts], fill_missing=True
        )
    ).select(
        "selection_id",
        "total_medals",
        "female_medals",
        "male_medals",
        "unique_athletes",
        *named(ratios),
        "countries",
    )


def report_cross_filter(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Recompute the KPI cards for each saved selection, as when a user cross-filters the dashboard.

    A selection has filter lists for countries, sports, disciplines, age bands and medal types; a null or empty
    list applies no filter. The ``countries`` card is computed from the dimension, so only the country list affects it.
    """
    return kpis_per_selection(
        Tables.open(spark, data_dir, store),
        read_input(spark, data_dir, "report_selections"),
    )
