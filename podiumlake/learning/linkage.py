"""Record linkage between medal rows without a valid athlete id and known athletes.

A *match rule* is a set of fields. It links a row if all labelled rows that match on those fields belong to
one athlete; if they belong to several, the match is ambiguous and the rule abstains. Matching uses key
lookups instead of pairwise comparisons, so a very common name costs no more than a rare one.

Rules are applied in priority order, and the first unambiguous match wins. Each rule's confidence is estimated by
leave-one-out validation on rows that have ids. A rule is therefore scored only on the rows it decides, including
the common case of an athlete with a single row, for whom any link is a false positive. Duplicate ids for the
same person count as one athlete. The confidence determines whether a link is accepted or needs review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    regexp_substr,
    struct,
    substring_index,
    to_json,
    when,
)

from podiumlake.functions.cleaning import MISSING_MARKER, null_if_missing, safe_date
from podiumlake.functions.columns import named
from podiumlake.functions.names import normalize_name
from podiumlake.graphs.athletes import find_duplicate_groups
from podiumlake.learning.splits import (
    HOLDOUT,
    TRAIN,
    UNLABELLED,
    in_split,
    assign_split,
)
from podiumlake.operators.dedupe import top_n_per_key
from podiumlake.operators.joins import lookup, with_membership_flag
from podiumlake.quality.suite import WELL_FORMED_ID
from podiumlake.sources.scratch import materialize
from podiumlake.sources.store import Store, store_or_scratch
from podiumlake.sources.table import Table
from podiumlake.warehouse.standing import LINK_KEY_COLUMNS, persist_athlete_links
from podiumlake.warehouse.tables import Tables

_TRAILING_DIGITS_PATTERN = r"\d++(?= *$)"

MATCH_RULES = (
    ("id_digits",),
    ("name", "birth_date", "birthplace"),
    ("name", "birth_date"),
    ("name", "birthplace"),
    ("name", "country", "sport"),
    ("last_word", "birth_date", "country"),
    ("birth_date", "birthplace", "sport", "sex"),
)

# Propose links that are more likely correct than not; auto-accept those at or above ACCEPT_THRESHOLD.
PROPOSE_THRESHOLD = 0.5
ACCEPT_THRESHOLD = 0.9

_LINK_COLUMNS = ("linked_id", "match_rule", "confidence", "decision")
_MATCH_FIELDS = {
    "name": "medalist_name",
    "birthplace": "place_of_birth_wikidata_id",
    "country": "country_medal_wikidata_id",
    "sport": "sport_wikidata_id",
    "sex": "sex_or_gender",
}


def build_medal_records(accepted: DataFrame) -> DataFrame:
    """Return deduplicated medal rows with their match fields, ``known_id``, ``split`` and ``record_id``.

    ``id_digits`` is extracted from the id, even if malformed, or else from the URL. It is masked for holdout records.
    """
    digits = [
        regexp_substr(column, lit(_TRAILING_DIGITS_PATTERN))
        for column in ("medalist_wikidata_id", "medalist_link")
    ]
    fields = {
        name: null_if_missing(column, (MISSING_MARKER, ""))
        for name, column in _MATCH_FIELDS.items()
    }
    fields |= {"birth_date": safe_date("date_of_birth"), "id_digits": coalesce(*digits)}
    raw_id = col("medalist_wikidata_id")
    return (
        accepted.groupBy(*LINK_KEY_COLUMNS, *named(fields))
        .agg(count("*").alias("source_rows"))
        .withColumn("record_id", md5(to_json(struct(*LINK_KEY_COLUMNS, *fields))))
        .withColumns(
            {
                "name": normalize_name("name"),
                "known_id": when(raw_id.rlike(WELL_FORMED_ID), raw_id),
            }
        )
        .withColumns(
            {
                "last_word": substring_index("name", " ", -1),
                "split": assign_split("record_id", "known_id"),
            }
        )
        .withColumn("id_digits", when(~in_split(HOLDOUT), col("id_digits")))
    )


def _with_canonical_ids(records: DataFrame, athletes: DataFrame) -> DataFrame:
    """Replace ``known_id`` with the canonical id for athletes that have multiple ids."""
    duplicate_groups = find_duplicate_groups(
        athletes.where(col("wikidata_id_atleta").rlike(WELL_FORMED_ID))
    )
    joined = lookup(
        records,
        duplicate_groups.selectExpr("wikidata_id_atleta as known_id", "canonical_id"),
        "known_id",
    )
    return joined.withColumn("known_id", coalesce("canonical_id", "known_id")).drop(
        "canonical_id"
    )


def _build_match_keys(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per record and rule whose fields are all populated, with the hash of those fields as ``key``."""
    key_exprs = []
    for fields in MATCH_RULES:
        all_populated = " and ".join(f"string({field}) != ''" for field in fields)
        key_exprs.append(f"if({all_populated}, xxhash64({', '.join(fields)}), null)")
    keyed = records.selectExpr(
        *passthrough_cols,
        f"posexplode(array({', '.join(key_exprs)})) as (rule_no, key)",
    )
    return keyed.where("key is not null")


def build_match_index(labelled: DataFrame) -> DataFrame:
    """Count all athletes (``known_athletes``) and training-set athletes (``athletes``) per rule and match key.

    ``athlete`` is a representative id, taken from the training set where possible. ``repeated`` counts the athletes
    with multiple training records for the key, and ``repeated_athlete`` is one of them.
    """
    grouped = _build_match_keys(labelled, "known_id", "split").groupBy(
        "key", "rule_no", "known_id"
    )
    per_athlete = grouped.agg(count_if(in_split(TRAIN)).alias("records"))
    return per_athlete.groupBy("key", "rule_no").agg(
        expr("count(*) as known_athletes"),
        expr("count_if(records > 0) as athletes"),
        expr("count_if(records > 1) as repeated"),
        expr("min_by(known_id, records = 0) as athlete"),
        expr("min(if(records > 1, known_id, null)) as repeated_athlete"),
    )


def fit_rules(train_df: DataFrame, index: DataFrame) -> DataFrame:
    """Count each rule's correct and incorrect links under leave-one-out validation and estimate its ``confidence``.

    A left-out record is linked correctly if its key has other records and all belong to the same athlete as it does.
    It is linked incorrectly if it was its athlete's only record for the key and exactly one other athlete remains.
    """
    decisive_keys = index.where(
        "athletes = 2 and repeated < 2 or athletes = 1 and repeated = 1"
    )
    matches = lookup(
        _build_match_keys(train_df, "record_no", "known_id"),
        decisive_keys,
        ["key", "rule_no"],
        "inner",
    ).where("athletes = 1 or not known_id <=> repeated_athlete")
    # Training records always have id_digits (rule 0), so score the other rules as if that field were missing too.
    first_matches = matches.groupBy("record_no", col("rule_no") == 0).agg(
        F.min("rule_no").alias("rule_no"),
        min_by(col("athletes") == 1, "rule_no").alias("is_right"),
    )
    correct = count_if("is_right")
    incorrect = count_if(~col("is_right"))
    # Laplace smoothing: with no observations, a rule's confidence is 0.5.
    metrics = {
        "right_links": correct,
        "wrong_links": incorrect,
        "confidence": (correct + 1) / (correct + incorrect + 2),
    }
    rule_names = lit(["+".join(fields) for fields in MATCH_RULES])
    return (
        first_matches.groupBy("rule_no")
        .agg(*named(metrics))
        .withColumn("match_rule", rule_names[col("rule_no")])
    )


def link_records(
    records: DataFrame, index: DataFrame, rules: DataFrame, accept_threshold: float
) -> DataFrame:
    """Add ``linked_id``, ``match_rule``, ``confidence`` and ``decision``, which are null for unlinked records."""
    unambiguous_keys = index.where(
        "athletes = 1 or known_athletes = 1"
    ).withColumnRenamed("athlete", "linked_id")
    candidates = lookup(
        _build_match_keys(records, "record_no", "split"),
        unambiguous_keys,
        ["key", "rule_no"],
        "inner",
    )
    matches = candidates.where(
        when(in_split(HOLDOUT), col("athletes")).otherwise(col("known_athletes")) == 1
    )
    first_matches = top_n_per_key(
        matches, "record_no", [asc("rule_no")], 1, "_position"
    )
    decision = when(col("confidence") >= accept_threshold, "accept").otherwise("review")
    eligible_rules = rules.where(col("confidence") > PROPOSE_THRESHOLD).withColumn(
        "decision", decision
    )
    return lookup(
        records,
        lookup(first_matches, eligible_rules, "rule_no", "inner").select(
            "record_no", *_LINK_COLUMNS
        ),
        "record_no",
    )


def evaluate_holdout(links: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute holdout precision and recall. Recall covers only records whose athlete is in the training set."""
    true_positives = "count_if(linked_id = known_id)"
    return with_membership_flag(
        links.where(in_split(HOLDOUT)), train_df, "known_id", "findable"
    ).selectExpr(
        "count(*) as held_out",
        "count(linked_id) as linked",
        f"try_divide({true_positives}, count(linked_id)) as precision",
        f"try_divide({true_positives}, count_if(findable)) as recall",
    )


def link_athletes(
    tables: Tables, store: Store, accept_threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Fit the rules, store them with the links and holdout metrics, and return the links.

    Holdout records are matched against the training set, and unlabelled records against all labelled records.
    """
    records = _with_canonical_ids(
        build_medal_records(tables["bronze_accepted"]), tables["silver_atleta"]
    )
    # Each record is shuffled once per rule, so use a compact surrogate key instead of its MD5 digest.
    records = materialize(
        records.withColumn("record_no", monotonically_increasing_id()), dense=True
    )
    train_df = records.where(in_split(TRAIN))
    index = materialize(
        build_match_index(records.where(~in_split(UNLABELLED))), dense=True
    )
    rules = store.table("models", "linkage_rules").replace(fit_rules(train_df, index))
    linked = link_records(
        records.where(~in_split(TRAIN)), index, rules, accept_threshold
    )
    output_cols = (
        "record_id",
        "split",
        *LINK_KEY_COLUMNS,
        "known_id",
        "source_rows",
        *_LINK_COLUMNS,
    )
    links = get_athlete_links(store).replace(linked.select(*output_cols))
    store.table("models", "linkage_quality").replace(evaluate_holdout(links, train_df))
    return links


def get_athlete_links(store: Store) -> Table:
    """Return the table holding the most recently proposed links."""
    return store.table("models", "athlete_links")


def adopt_accepted_links(store: Store) -> None:
    """Persist accepted links for unlabelled records as corrections, so their medals load into the fact table."""
    persist_athlete_links(
        get_athlete_links(store).read().where(in_split(UNLABELLED)), store
    )


def athlete_record_linkage(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Propose a known athlete for each medal row without a valid id, so it can be loaded into the fact table.

    These records have ``split`` set to ``missing``; ``holdout`` records have their id masked for evaluation.
    Each ``linked_id`` comes with its ``match_rule``, ``confidence`` and ``decision`` (``accept`` or ``review``).
    Most athletes have a single medal, so most records remain unlinked.
    The warehouse is not modified until :func:`adopt_accepted_links` is called.
    """
    return link_athletes(
        Tables.open(spark, data_dir, store), store_or_scratch(spark, store)
    )
