"""Data quality jobs that run the full check suite on the stored warehouse, or one kind of check in detail.

Given a store, they validate its existing tables without modifying them. Otherwise they validate tables
derived from the source.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    when,
)

from podiumlake.functions.columns import total
from podiumlake.operators.frames import union_all
from podiumlake.plans.build import ensure_stored
from podiumlake.quality import evaluation, suite
from podiumlake.quality.checks import Check
from podiumlake.sources.store import Store, store_or_scratch
from podiumlake.warehouse.tables import MODELS, Tables, tables_in

_CHECK_METADATA_COLUMNS = ("table_name", "column_name", "severity")


def store_check_results(
    tables: Tables, store: Store, checks: Sequence[Check] = suite.CHECKS
) -> DataFrame:
    """Run the checks, write the violations and the report to the quality layer, and return the report.

    Pass the report to :func:`podiumlake.quality.evaluation.raise_on_errors` to fail on errors.
    """
    violations = evaluation.with_check_metadata(
        evaluation.find_violations(tables, checks), checks
    )
    violations = store.table("quality", "check_findings").replace(
        violations.drop("parent_table")
    )
    return store.table("quality", "check_report").replace(
        evaluation.summarize_violations(violations, checks)
    )


def warehouse_test_report(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    fail_on_error: bool = False,
) -> DataFrame:
    """Run every declared check on the stored warehouse and report failures and status per check.

    Passing checks are included, and violations are written to ``quality/check_findings`` for inspection.
    Tables missing from the store are built first. With ``fail_on_error``, a failing error-level check
    raises after the report has been written; warnings never raise.
    """
    store = store_or_scratch(spark, store)
    report = store_check_results(ensure_stored(spark, data_dir, store), store)
    if fail_on_error:
        evaluation.raise_on_errors(report)
    return report


def null_counts(tables: Tables) -> DataFrame:
    """Return the checked row count and null count for each required column."""
    checks = suite.checks_of_kind("not_null")
    metrics = evaluation.with_check_metadata(
        evaluation.compute_row_check_metrics(tables, checks), checks
    )
    return metrics.select(*_CHECK_METADATA_COLUMNS, "checked_rows", "failures")


def find_duplicate_keys(
    tables: Tables, table_names: Collection[str] = MODELS
) -> DataFrame:
    """Return the duplicate keys in the given tables, or in all tables by default."""
    checks = [
        check for check in suite.checks_of_kind("unique") if check.table in table_names
    ]
    duplicates = evaluation.with_check_metadata(
        evaluation.compute_key_check_metrics(tables, checks).where("failed"), checks
    )
    return duplicates.selectExpr(
        "table_name",
        "column_name",
        "key[0] as key_value",
        "get(key, 1) as second_value",
        "occurrences",
    )


def find_unaccepted_values(tables: Tables) -> DataFrame:
    """Return the invalid values and failing row count for each accepted-values check."""
    checks = suite.checks_of_kind("accepted_values")
    counts = []
    for index, check in enumerate(checks):
        # Passing rows are grouped under null, so the same scan also gives the total row count.
        bad_value = when(expr(check.unlisted), col(*check.columns).cast("string"))
        counts.append(
            tables[check.table]
            .groupBy(lit(index).alias("check_no"), bad_value.alias("value"))
            .count()
        )
    report = evaluation.aggregate_per_check(
        union_all(counts),
        checks,
        checked_rows=F.sum("count"),
        failures=count("value"),
        failing_rows=total(when(col("value").isNotNull(), col("count"))),
        bad_values=sort_array(collect_list("value")),
    )
    bad_values = coalesce("bad_values", array()).alias("bad_values")
    return report.select(
        *_CHECK_METADATA_COLUMNS, "checked_rows", "failures", "failing_rows", bad_values
    )


def orphan_counts(tables: Tables) -> DataFrame:
    """Return the checked and orphaned row counts for each foreign key."""
    checks = suite.checks_of_kind("relationships")
    report = evaluation.aggregate_per_check(
        evaluation.compute_key_check_metrics(tables, checks),
        checks,
        checked_rows=F.sum("occurrences"),
        failures=total(when(col("failed"), col("occurrences"))),
    )
    return report.select(
        "table_name",
        "column_name",
        "parent_table",
        "severity",
        "checked_rows",
        "failures",
    )


def find_implausible_birth_dates(tables: Tables) -> DataFrame:
    """Return the athletes whose birth date is outside the plausible range."""
    reason = when(
        col("fecha_nacimiento") < suite.EARLIEST_BIRTH, "too_early"
    ).otherwise("too_late")
    athletes = evaluation.get_failing_rows(tables, suite.BIRTH_DATE_RANGE)
    return athletes.select(
        "wikidata_id_atleta", "nombre", "fecha_nacimiento", reason.alias("problem")
    )


def find_invalid_coordinates(tables: Tables) -> DataFrame:
    """Return the birthplaces whose latitude or longitude is out of range."""
    return evaluation.get_failing_rows(tables, suite.COORDINATE_RANGE).select(
        "wikidata_id_lugar", "latitud", "longitud"
    )


def country_totals(countries: DataFrame) -> DataFrame:
    """Compare the total in each country dimension row with the sum of its three medal counts."""
    return countries.selectExpr(
        "id_pais",
        "nombre",
        "total_medallas",
        f"{suite.SUM_OF_TYPES} as suma_calculada",
        f"not ({suite.COUNTRY_TOTALS.fails_when}) as consistent",
    )


def layer_row_counts(tables: Tables) -> DataFrame:
    """Compare each layer's medal row count with that of its upstream layer."""
    checks = suite.checks_of_kind("row_count")
    return evaluation.with_check_metadata(
        evaluation.compute_count_check_metrics(tables, checks), checks
    ).selectExpr(
        "table_name",
        "parent_table",
        "parent_rows",
        "table_rows",
        "abs(table_rows - parent_rows) as diferencia",
        "table_rows = parent_rows as passed",
    )


def find_malformed_ids(tables: Tables) -> DataFrame:
    """Return the table name and id of each row whose id lacks the entity prefix."""
    violations = {
        check.table: evaluation.get_failing_rows(tables, check)
        for check in suite.checks_of_kind("id_format")
    }
    return union_all(
        df.selectExpr(f"'{table}' as tabla", f"{MODELS[table].key} as id")
        for table, df in violations.items()
    )


def _ensure_silver_and_gold_stored(
    spark: SparkSession, data_dir: str, store: Store | None
) -> Tables:
    """Materialize silver and gold so that checks across all their tables avoid repeated recomputation."""
    return ensure_stored(
        spark, data_dir, store_or_scratch(spark, store), tables_in("silver", "gold")
    )


def check_not_null(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Count the nulls in every required column, from the source to gold.

    Returns one row per column with its severity, the table's row count as ``checked_rows`` and the null
    count as ``failures``. The ``NA`` marker and empty strings do not count as null.
    """
    return null_counts(_ensure_silver_and_gold_stored(spark, data_dir, store))


def check_unique_keys(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """List the duplicate keys in silver and gold tables, which would cause join fan-out.

    Returns one row per table and duplicate key with its ``occurrences``. ``second_value`` is set only for
    the medals' composite key (athlete, event). Null keys are covered by :func:`check_not_null`.
    """
    return find_duplicate_keys(_ensure_silver_and_gold_stored(spark, data_dir, store))


def check_accepted_values(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Validate medal types and region levels against their accepted values.

    For each checked column, ``bad_values`` is the sorted list of distinct invalid values, ``failures``
    counts them and ``failing_rows`` counts the rows that contain one. Nulls pass.
    """
    return find_unaccepted_values(Tables.open(spark, data_dir, store))


def check_relationships(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Count the orphaned rows for every foreign key in silver and gold.

    ``checked_rows`` counts the rows with a non-null foreign key, and ``failures`` counts those with no
    match in the ``parent_table``.
    """
    return orphan_counts(_ensure_silver_and_gold_stored(spark, data_dir, store))


def check_birth_date_range(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """List the athletes born before 1900 or after 2008, with ``problem`` set to ``too_early`` or ``too_late``."""
    return find_implausible_birth_dates(Tables.open(spark, data_dir, store))


def check_coordinate_range(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """List the birthplaces with a latitude outside [-90, 90] or a longitude outside [-180, 180]."""
    return find_invalid_coordinates(Tables.open(spark, data_dir, store))


def check_country_totals(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Report whether the total in each stored country dimension row is ``consistent`` with its medal counts."""
    return country_totals(
        ensure_stored(spark, data_dir, store_or_scratch(spark, store), ["dim_pais"])[
            "dim_pais"
        ]
    )


def check_row_counts(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Detect dropped or duplicated medals, with one row each for bronze to silver and silver to gold.

    Silver has fewer rows than bronze if some lack an athlete or event id. Gold has more than silver if a
    dimension has duplicate keys.
    """
    return layer_row_counts(Tables.open(spark, data_dir, store))


def check_id_format(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """List as ``(tabla, id)`` the country, athlete, event, sport and discipline ids that do not start with ``Q``.

    Unknown members are exempt. :mod:`podiumlake.quality.repairs` suggests corrected ids.
    """
    return find_malformed_ids(Tables.open(spark, data_dir, store))
