"""Apply all dataset validation, deduplication and leakage rules to a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlassay.functions.grounding import ground
from sqlassay.functions.model_output import looks_like_sql
from sqlassay.functions.sql_text import sql_form
from sqlassay.functions.text import digest
from sqlassay.operators.ordering import with_row_number_by_id
from sqlassay.operators.partitioning import (
    salted_lookup_join,
    repartition_if_small,
    with_columns_evaluated_once,
)
from sqlassay.operators.records import (
    FIELDS,
    HELD_OUT_SPLITS,
    record_rejection_reason,
    with_example_digest,
)
from sqlassay.sources.json_files import SPLIT_FOLDERS
from sqlassay.sources.workspace import materialize_to_parquet

# Reasons for dropping a record, in order of precedence.
DROP_REASONS = INVALID, NO_SPLIT, DUPLICATE, OVERLAP = (
    "invalid",
    "no_split",
    "duplicate",
    "overlap",
)


def audit_records(records: DataFrame) -> DataFrame:
    """Return each record's ``example_id``, ``split_name`` and ``dropped`` reason, or ``position`` and ``sql_flag`` if kept.

    A duplicate is an exact copy of an earlier record in the same split. An overlap is a held-out record that also
    appears in the training split, ignoring case, padding and instruction. ``sql_flag`` is the grounding verdict of a
    SQL answer that fails grounding.

    The text columns are scanned once. All later steps use their digests.
    """
    split = F.col("split_name")
    is_sql = looks_like_sql("output_text") | sql_form("output_text")["well_formed"]
    has_split = F.coalesce(split.isin(*SPLIT_FOLDERS), F.lit(False))
    validation_error = F.when(record_rejection_reason().isNotNull(), INVALID).when(
        ~has_split, NO_SPLIT
    )
    validated = with_example_digest(
        with_columns_evaluated_once(
            repartition_if_small(records, "example_id"), dropped=validation_error
        ),
        "example",
    )
    verdict = F.when(
        F.isnull("dropped") & is_sql, ground("output_text", "schema_text")["verdict"]
    )
    content_digest = digest("split_name", *FIELDS).alias("content")
    validated = materialize_to_parquet(
        validated.select(
            "example_id",
            split,
            "dropped",
            "example",
            content_digest,
            verdict.alias("verdict"),
        )
    )

    valid = validated.filter(F.isnull("dropped"))
    first_ids = valid.groupBy("content", "example").agg(
        F.min("example_id").alias("first_id")
    )
    train_digests = (
        valid.filter(split == "train")
        .select("example", F.lit(True).alias("trained"))
        .distinct()
    )
    content_lookup = salted_lookup_join(
        first_ids, train_digests, ["example"], probe=valid
    ).drop("example")
    is_duplicate = F.col("example_id") > F.col("first_id")
    is_leaked = split.isin(*HELD_OUT_SPLITS) & F.col("trained")
    drop_reason = (
        F.when(is_duplicate, DUPLICATE).when(is_leaked, OVERLAP).alias("dropped")
    )
    audited = materialize_to_parquet(
        salted_lookup_join(valid, content_lookup, ["content"], "inner").select(
            "example_id", split, drop_reason, "verdict"
        )
    )

    retained = with_row_number_by_id(
        audited.filter(F.isnull("dropped")), "example_id", ["split_name"]
    )
    retained = retained.select(
        "example_id",
        split,
        "dropped",
        "position",
        F.nullif("verdict", F.lit("ok")).alias("sql_flag"),
    )
    rejected = (
        validated.select(*audited.columns)
        .union(audited)
        .filter(F.isnotnull("dropped"))
        .drop("verdict")
    )
    return retained.unionByName(rejected, allowMissingColumns=True)
