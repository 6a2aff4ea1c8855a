"""Compare query results of any size as bags (multisets) and as ordered lists."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sqlassay.functions.expressions import value_where
from sqlassay.functions.model_output import sql_candidate
from sqlassay.functions.result_values import cell_keys, saved_row_key, typed_row_key
from sqlassay.functions.sql_text import orders_result
from sqlassay.operators.ordering import with_global_row_number, with_row_number_by_id
from sqlassay.operators.partitioning import (
    salted_lookup_join,
    repartition_if_small,
    repartition_if_tiny,
    with_columns_evaluated_once,
)
from sqlassay.operators.scoring import VARIANTS, explode_variants
from sqlassay.sources.workspace import materialize_to_parquet, materialize_and_count

DEFAULT_MAX_ROWS = 10_000
RESULT_SIDES = ("gold", *VARIANTS)
RUN_KEY_COLUMNS = ("question_id", "side")

# Questions above MAX_ROWS_PER_TASK are compared in blocks. Up to MAX_BROADCAST_RUNS large-group keys are broadcast.
MAX_ROWS_PER_TASK = 200_000
MAX_BROADCAST_RUNS = 50_000

_HASH_HALVES = ("high", "low")
_MAX_PLAIN_KEY_BYTES = 64
_MIN_ROW_NO = -(2**63)


class _SizeSplit(NamedTuple):
    large_keys: DataFrame
    large_rows: Callable[[], DataFrame]
    small_rows: Callable[[], DataFrame]


def build_bag_profile(result_rows: DataFrame) -> DataFrame:
    """Return the first row number, multiplicity and width of each distinct row in each saved result."""
    return (
        _with_row_key(result_rows)
        .groupBy(*RUN_KEY_COLUMNS, "row_key")
        .agg(
            F.min("row_no").alias("first_row_no"),
            F.count("*").alias("multiplicity"),
            F.max("width").alias("width"),
        )
        .drop("row_key")
    )


def compare_saved_bags(query_runs: DataFrame, result_rows: DataFrame) -> DataFrame:
    """Count gold, actual, missing and extra rows for each prediction whose run and gold run both finished."""
    row_counts = _count_rows_by_side(
        _with_row_key(result_rows), RESULT_SIDES, "question_id"
    )
    variant_stats = (
        F.struct(*_bag_diff_aggregates(variant)).alias(variant) for variant in VARIANTS
    )
    differences = row_counts.groupBy("question_id").agg(*variant_stats)
    return _with_bags_equal(_unpack_finished_pairs(query_runs, differences))


def compare_saved_lists(query_runs: DataFrame, result_rows: DataFrame) -> DataFrame:
    """Return the mismatch count and first mismatch position for each prediction whose run and gold run both finished.

    Most questions are numbered and compared after a single shuffle; only very large ones are split into blocks.
    """

    def compute_mismatches(numbered_rows: DataFrame) -> DataFrame:
        by_question = _align_rows_by_position(
            numbered_rows, RESULT_SIDES, "question_id"
        ).groupBy("question_id")
        return by_question.agg(
            *(
                F.struct(*_list_diff_aggregates(variant)).alias(variant)
                for variant in VARIANTS
            )
        )

    size_split = _split_by_size(result_rows, ["question_id"], MAX_ROWS_PER_TASK)
    position = (
        F.row_number()
        .over(Window.partitionBy(*RUN_KEY_COLUMNS).orderBy("row_no"))
        .cast("long")
    )
    small_rows = (
        _hash_row_keys(_with_row_key(size_split.small_rows()))
        .repartition("question_id")
        .withColumn("place", position)
    )
    large_rows = with_row_number_by_id(
        _hash_row_keys(_with_row_key(size_split.large_rows())),
        "row_no",
        RUN_KEY_COLUMNS,
        "place",
    )
    return _with_lists_equal(
        _unpack_finished_pairs(
            query_runs,
            compute_mismatches(small_rows).union(compute_mismatches(large_rows)),
        )
    )


def diagnose_saved_bags(query_runs: DataFrame, result_rows: DataFrame) -> DataFrame:
    """Return the ``cause`` and ``wrong_columns`` for each finished prediction whose bag of rows differs from gold.

    The cause is the first match among ``no_rows``, ``column_count``, ``repeats`` (the same distinct rows),
    ``subset``, ``superset``, ``column_order``, ``some_columns`` and ``other_rows``. A column (1-based) is wrong if its
    bag of values differs. Rows with the same count on every side cancel out, so only the remaining rows are exploded.
    """
    rows = repartition_if_tiny(result_rows, "question_id", F.shiftright("row_no", 10))
    row_counts = materialize_to_parquet(
        rows.groupBy("question_id", cell_keys("cells").alias("values")).agg(
            *_side_count_aggregates(RESULT_SIDES)
        )
    )
    mismatched_rows = row_counts.filter(
        F.greatest(*RESULT_SIDES) != F.least(*RESULT_SIDES)
    )

    # Position 0 holds a hash of the whole row that ignores column order.
    hash_and_values = F.array_prepend(
        "values", F.sha2(F.concat_ws(",", F.sort_array("values")), 256)
    )
    value_counts = mismatched_rows.select(
        "question_id",
        *RESULT_SIDES,
        F.posexplode(hash_and_values).alias("position", "value"),
    )
    value_counts = value_counts.groupBy("question_id", "position", "value").agg(
        *(F.sum(side).alias(side) for side in RESULT_SIDES)
    )
    mismatched_positions = value_counts.groupBy("question_id").agg(
        *(
            F.collect_set(
                F.when(F.col(variant) != F.col("gold"), F.col("position"))
            ).alias(variant)
            for variant in VARIANTS
        )
    )
    has_row = {side: F.col(side) > 0 for side in RESULT_SIDES}
    question_stats = row_counts.groupBy("question_id").agg(
        *(
            F.max(F.when(has_row[side], F.size("values"))).alias(f"{side}_width")
            for side in RESULT_SIDES
        ),
        *(
            F.bool_or(F.col(variant) != F.col("gold")).alias(f"{variant}_differs")
            for variant in VARIANTS
        ),
        *(
            F.bool_or(has_row[variant] & ~has_row["gold"]).alias(f"{variant}_adds")
            for variant in VARIANTS
        ),
        *(
            F.bool_or(has_row["gold"] & ~has_row[variant]).alias(f"{variant}_lacks")
            for variant in VARIANTS
        ),
    )

    def diagnose_variant(variant: str) -> Column:
        width, differs, has_extra, has_missing = (
            F.col(f"{variant}_{stat}") for stat in ("width", "differs", "adds", "lacks")
        )
        wrong_columns = F.sort_array(F.array_remove(variant, 0))
        cause = (
            F.when(width.isNull(), "no_rows")
            .when(width != F.col("gold_width"), "column_count")
            .when(~has_extra & ~has_missing, "repeats")
            .when(~has_extra, "subset")
            .when(~has_missing, "superset")
            .when(~F.array_contains(variant, 0), "column_order")
            .when(F.size(wrong_columns).between(1, width - 1), "some_columns")
            .otherwise("other_rows")
        )
        return F.when(
            differs,
            F.struct(cause.alias("cause"), wrong_columns.alias("wrong_columns")),
        ).alias(variant)

    diagnoses = question_stats.join(mismatched_positions, "question_id").select(
        "question_id", *map(diagnose_variant, VARIANTS)
    )
    return _unpack_finished_pairs(query_runs, diagnoses).filter(F.isnotnull("cause"))


def with_gold_order(questions: DataFrame) -> DataFrame:
    """Add ``ordered``: whether the gold query sorts its result, or null if the gold SQL is not a single query."""
    candidates = repartition_if_small(questions, "question_id").withColumn(
        "gold_query", sql_candidate("gold_sql")
    )
    return with_columns_evaluated_once(
        candidates, ordered=orders_result("gold_query")
    ).drop("gold_query")


def compute_execution_outcomes(
    questions: DataFrame,
    query_runs: DataFrame,
    result_rows: DataFrame,
    max_rows: int = DEFAULT_MAX_ROWS,
) -> DataFrame:
    """Check whether each variant's saved run returned the gold result, for every question that has a run.

    The ``outcome`` is the first match among ``gold_failed``, ``run_failed``, ``too_many_rows``, ``wrong_rows``,
    ``wrong_order`` and ``correct``; row order matters only if the gold query sorts. Runs over ``max_rows`` are
    classified by row count alone, so the rows collected per run never exceed that limit.

    All runs of a question are shuffled to the same partition: they mostly contain the same rows, which compress well
    together, and they can be compared without another shuffle.
    """
    size_split = _split_by_size(result_rows, RUN_KEY_COLUMNS, max_rows)
    # collect_list skips nulls, so replace a null row_no with a sentinel that sorts first and stays aligned with its key.
    rows = (
        _with_row_key(size_split.small_rows())
        .drop("width")
        .withColumn("row_no", F.coalesce("row_no", F.lit(_MIN_ROW_NO)))
    )
    runs_and_rows = (
        query_runs.select(*RUN_KEY_COLUMNS, F.isnull("error_text").alias("finished"))
        .unionByName(
            size_split.large_keys.withColumn("oversized", F.lit(True)),
            allowMissingColumns=True,
        )
        .unionByName(rows, allowMissingColumns=True)
    )

    def build_side_aggregates(side: str) -> list[Column]:
        finished, oversized = (
            value_where(flag, side=side) for flag in ("finished", "oversized")
        )
        matches_side = F.col("side") == side
        collected_lists = (
            F.collect_list(F.when(matches_side, F.col(name))).alias(name)
            for name in ("row_no", "row_key")
        )
        row_keys = F.when(
            finished, F.sort_array(F.arrays_zip(*collected_lists))["row_key"]
        )
        return [
            finished.alias(f"{side}_finished"),
            oversized.alias(f"{side}_oversized"),
            row_keys.alias(side),
        ]

    def build_run_summary(side: str) -> Column:
        flags = (
            F.col(f"{side}_{flag}").alias(flag) for flag in ("finished", "oversized")
        )
        return F.struct(*flags, *result_digests(side)).alias(side)

    def classify_outcome(variant: str) -> Column:
        gold, actual = F.col("gold"), F.col(variant)
        return (
            F.when(
                ~gold["finished"].eqNullSafe(True)
                | gold["oversized"]
                | F.isnull("ordered"),
                "gold_failed",
            )
            .when(~actual["finished"].eqNullSafe(True), "run_failed")
            .when(actual["oversized"], "too_many_rows")
            .when(~gold["bag_digest"].eqNullSafe(actual["bag_digest"]), "wrong_rows")
            .when(
                F.col("ordered") & (gold["list_digest"] != actual["list_digest"]),
                "wrong_order",
            )
            .otherwise("correct")
        )

    side_aggregates = (
        column for side in RESULT_SIDES for column in build_side_aggregates(side)
    )
    aggregated = runs_and_rows.groupBy("question_id").agg(
        F.count("finished").alias("runs"), *side_aggregates
    )
    run_summaries = aggregated.filter(F.col("runs") > 0).select(
        "question_id", *map(build_run_summary, RESULT_SIDES)
    )
    question_runs = with_gold_order(questions).join(run_summaries, "question_id")
    outcomes = question_runs.select(
        "question_id",
        "db_id",
        explode_variants(lambda variant: [classify_outcome(variant).alias("outcome")]),
    )
    return outcomes.withColumn("execution_correct", F.col("outcome") == "correct")


def result_digests(row_keys: str) -> list[Column]:
    """Return SHA-256 digests of a bounded array of row keys: ``list_digest`` is order-sensitive, ``bag_digest`` is not."""
    return [
        F.sha2(F.concat_ws(";", F.size(row_keys), row_keys), 256).alias("list_digest"),
        F.sha2(F.concat_ws(";", F.size(row_keys), F.sort_array(row_keys)), 256).alias(
            "bag_digest"
        ),
    ]


def rename_columns_by_position(result: DataFrame) -> DataFrame:
    """Rename columns to ``c0``, ``c1``, etc., since results are compared by position and may have duplicate names."""
    return result.toDF(*(f"c{index}" for index in range(len(result.columns))))


def as_row_keys(result: DataFrame) -> DataFrame:
    """Encode a result of any schema as a single ``row_key`` column."""
    result = rename_columns_by_position(result)
    return result.select(typed_row_key(result.schema).alias("row_key"))


def compare_bags(gold: DataFrame, actual: DataFrame) -> DataFrame:
    """Return one row with the row counts of both results and the numbers of missing and extra rows in ``actual``."""
    row_counts = _count_rows_by_side(
        _union_sides(as_row_keys(gold), as_row_keys(actual)), ("gold", "actual")
    )
    return _with_bags_equal(row_counts.agg(*_bag_diff_aggregates("actual")))


def compare_lists(gold: DataFrame, actual: DataFrame) -> DataFrame:
    """Return one row with the mismatch count and first mismatch position between two sorted results."""
    numbered_results = (
        with_global_row_number(_hash_row_keys(as_row_keys(result)), name="place")[0]
        for result in (gold, actual)
    )
    return _with_lists_equal(
        _align_rows_by_position(
            _union_sides(*numbered_results), ("gold", "actual")
        ).agg(*_list_diff_aggregates("actual"))
    )


def _with_row_key(result_rows: DataFrame) -> DataFrame:
    """Replace the cells of each saved row with ``row_key`` (its canonical text) and ``width`` (its cell count)."""
    rows = repartition_if_tiny(result_rows, "question_id", F.shiftright("row_no", 10))
    width = F.coalesce(F.array_size("cells"), F.lit(0))
    return rows.select(
        *RUN_KEY_COLUMNS,
        "row_no",
        saved_row_key("cells").alias("row_key"),
        width.alias("width"),
    )


def _split_by_size(
    result_rows: DataFrame, keys: Sequence[str], max_rows: int
) -> _SizeSplit:
    """Separate groups with more than ``max_rows`` rows from the rest. The count reads only the key columns."""
    rows = result_rows.filter(F.col("side").isin(*RESULT_SIDES))
    large_keys, large_key_count = materialize_and_count(
        rows.groupBy(*keys).count().filter(F.col("count") > max_rows).drop("count")
    )

    def join_large_keys(how: str) -> DataFrame:
        can_broadcast = large_key_count <= MAX_BROADCAST_RUNS
        return (
            rows.join(F.broadcast(large_keys), list(keys), how)
            if can_broadcast
            else salted_lookup_join(rows, large_keys, keys, how)
        )

    return _SizeSplit(
        large_keys,
        lambda: join_large_keys("left_semi"),
        lambda: join_large_keys("left_anti"),
    )


def _union_sides(gold: DataFrame, actual: DataFrame) -> DataFrame:
    return gold.withColumn("side", F.lit("gold")).union(
        actual.withColumn("side", F.lit("actual"))
    )


def _count_rows_by_side(
    rows: DataFrame, sides: Sequence[str], *group: str
) -> DataFrame:
    """Count each row key per side. Long keys are shuffled as digests, prefixed with a byte no plain key contains."""
    digest = F.concat(F.lit(b"\xff"), F.unhex(F.sha2("row_key", 256)))
    key = F.when(F.octet_length("row_key") > _MAX_PLAIN_KEY_BYTES, digest).otherwise(
        F.col("row_key").cast("binary")
    )
    return rows.groupBy(*group, key.alias("row_key")).agg(
        *_side_count_aggregates(sides)
    )


def _side_count_aggregates(sides: Sequence[str]) -> list[Column]:
    return [F.count_if(F.col("side") == side).alias(side) for side in sides]


def _bag_diff_aggregates(side: str) -> list[Column]:
    gold, actual = F.col("gold"), F.col(side)
    return [
        F.sum(gold).alias("gold_rows"),
        F.sum(actual).alias("actual_rows"),
        F.sum(F.greatest(gold - actual, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(actual - gold, F.lit(0))).alias("extra_rows"),
    ]


def _with_bags_equal(differences: DataFrame) -> DataFrame:
    return differences.fillna(0).withColumn(
        "bags_equal", (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0)
    )


def _hash_row_keys(keyed_rows: DataFrame) -> DataFrame:
    """Replace ``row_key`` with a 128-bit hash, which suffices for same-position comparison and shuffles much faster."""
    return keyed_rows.withColumns(
        {half: F.xxhash64(F.lit(half), "row_key") for half in _HASH_HALVES}
    ).drop("row_key")


def _align_rows_by_position(
    numbered_rows: DataFrame, sides: Sequence[str], *group: str
) -> DataFrame:
    side_hashes = (
        F.array(*(value_where(half, side=side) for half in _HASH_HALVES)).alias(side)
        for side in sides
    )
    return numbered_rows.groupBy(*group, "place").agg(*side_hashes)


def _list_diff_aggregates(side: str) -> list[Column]:
    mismatch_position = F.when(F.col("gold") != F.col(side), F.col("place"))
    return [
        F.count(mismatch_position).alias("mismatches"),
        F.min(mismatch_position).alias("first_mismatch"),
    ]


def _with_lists_equal(differences: DataFrame) -> DataFrame:
    return differences.fillna({"mismatches": 0}).withColumn(
        "lists_equal", F.col("mismatches") == 0
    )


def _unpack_finished_pairs(
    query_runs: DataFrame, variant_stats: DataFrame
) -> DataFrame:
    """Flatten each variant's struct in ``variant_stats`` into a row, where both its run and the gold run finished."""
    finished_flags = (
        value_where(F.isnull("error_text"), side=side).alias(f"{side}_finished")
        for side in RESULT_SIDES
    )
    questions = (
        query_runs.groupBy("question_id").agg(*finished_flags).filter("gold_finished")
    )
    variant_rows = explode_variants(
        lambda variant: [
            F.col(f"{variant}_finished").alias("finished"),
            F.col(variant).alias("figures"),
        ]
    )
    paired = questions.join(variant_stats, "question_id", "left").select(
        "question_id", variant_rows
    )
    return paired.filter("finished").select("question_id", "variant_name", "figures.*")
