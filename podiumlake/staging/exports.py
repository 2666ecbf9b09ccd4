"""Load CSV exports, supplied as one row per line, into the all-string source table.

Every file has its own header. Lines are joined to their header and parsed independently, so one large
file parallelizes as well as many small ones, and a malformed line never affects the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    get,
    isnull,
    lit,
    regexp_replace,
    size,
    transform,
    when,
)

from podiumlake.functions.csv import (
    BYTE_ORDER_MARK,
    field_value,
    split_raw_fields,
    strip_carriage_return,
)
from podiumlake.operators.concurrency import run_concurrently
from podiumlake.operators.joins import lookup
from podiumlake.sources.readers import read_input
from podiumlake.sources.schemas import SOURCE_COLUMNS
from podiumlake.sources.scratch import materialize
from podiumlake.sources.store import Store, store_or_scratch
from podiumlake.sources.table import Table


def read_headers(
    lines: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Return the field count (``width``) and column ``positions`` (-1 if absent) of each file with a valid header."""
    header = regexp_replace(
        strip_carriage_return(col("line_text")), f"^{BYTE_ORDER_MARK}", ""
    )
    positions = transform(
        lit(list(columns)), lambda name: array_position("names", name).cast("int") - 1
    )
    return (
        lines.where((col("line_no") == 1) & (header != ""))
        .select(
            "file_name", transform(split_raw_fields(header), field_value).alias("names")
        )
        .where("names is not null")
        .select("file_name", size("names").alias("width"), positions.alias("positions"))
    )


def _validate_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the non-empty data lines with their ``fields`` and a rejection ``reason``, which is null if valid."""
    data_lines = lines.where((col("line_no") > 1) & ~col("line_text").isin("", "\r"))
    # Exploding a one-element array keeps Spark from parsing the line again for every use of its fields.
    fields = explode(array(split_raw_fields(strip_carriage_return(col("line_text")))))
    reason = (
        when(isnull("width"), "no_header")
        .when(isnull("fields"), "bad_quoting")
        .when(size("fields") < col("width"), "too_few_fields")
        .when(size("fields") > col("width"), "too_many_fields")
    )
    return (
        lookup(data_lines, headers, "file_name")
        .withColumn("fields", fields)
        .withColumn("reason", reason)
    )


def parse_valid_lines(
    lines: DataFrame, headers: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Parse the well-formed lines into ``columns``, preceded by the file name and line number."""
    values = transform(
        "positions", lambda position: field_value(get("fields", position))
    )
    return (
        _validate_lines(lines, headers)
        .where("reason is null")
        .select("file_name", "line_no", values.alias("values"))
        .selectExpr(
            "file_name",
            "line_no",
            *(f"values[{index}] as {name}" for index, name in enumerate(columns)),
        )
    )


def find_malformed_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the raw text and rejection reason of each non-empty data line that fails validation."""
    validated = _validate_lines(lines, headers)
    return validated.where("reason is not null").select(
        "file_name", "line_no", "line_text", "reason"
    )


def quarantine_exports(
    lines: DataFrame, headers: DataFrame, store: Store, kind: str = "export"
) -> DataFrame:
    """Append the malformed lines of new files to the quarantine table and return that table."""
    table = store.table("landing", f"{kind}_quarantine")
    table.append_missing(find_malformed_lines(lines, headers), "file_name")
    return table.read()


def export_table(store: Store, kind: str = "export") -> Table:
    """Return the landing table for one kind of export: the medal source columns plus file name and line number."""
    return store.table("landing", f"{kind}_rows")


def load_exports(lines: DataFrame, store: Store, kind: str = "export") -> DataFrame:
    """Append the valid lines of new files to the export table, quarantine the rest, and return the table.

    Each file is appended atomically, so a table never contains a partially loaded file.
    """
    # Materializing the headers gives Spark their size, so the join need not shuffle the lines if there are few files.
    headers = materialize(read_headers(lines))
    table = export_table(store, kind)
    run_concurrently(
        store.spark,
        lambda: table.append_missing(parse_valid_lines(lines, headers), "file_name"),
        lambda: quarantine_exports(lines, headers, store, kind),
    )
    return table.read()


def stage_csv_load(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Parse the staged CSV exports into the 46 source columns, each row with its file and line number.

    Columns are matched by header name; undeclared ones are dropped and missing ones are null. All values remain
    untrimmed strings. Malformed lines are quarantined, and previously loaded files are skipped.
    """
    return load_exports(
        read_input(spark, data_dir, "stage_lines"), store_or_scratch(spark, store)
    )


def stage_csv_quarantine(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Quarantine every staged CSV line that cannot be loaded, so that errors can be reported to the sender.

    The ``reason`` is ``no_header``, ``bad_quoting``, ``too_few_fields`` or ``too_many_fields``.
    """
    lines = read_input(spark, data_dir, "stage_lines")
    return quarantine_exports(
        lines, materialize(read_headers(lines)), store_or_scratch(spark, store)
    )
