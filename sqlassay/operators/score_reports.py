"""Aggregate the output of ``scoring.score_records`` to show where a model improves and whether that generalises."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlassay.errors import require
from sqlassay.functions.expressions import true_rate, value_where
from sqlassay.functions.grounding import ground
from sqlassay.functions.schema_text import schema_catalog
from sqlassay.functions.text import casefold, digest, normalise_answer, strip
from sqlassay.operators.graph import compute_hop_distances
from sqlassay.operators.ordering import top_per_group
from sqlassay.operators.partitioning import (
    salted_lookup_join,
    repartition_if_tiny,
    with_columns_evaluated_once,
)
from sqlassay.operators.scoring import METRICS, VARIANTS
from sqlassay.sources.small_tables import create_small_df
from sqlassay.sources.workspace import materialize_to_parquet

# A HyperLogLog sketch with 2 ** 14 registers estimates distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def compare_variant_metrics(
    scores: DataFrame, *group_cols: str, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Per group and metric, compute both variants' rates and count the examples the adapter gained and lost."""

    def pivot_variants(metric: str) -> Column:
        values = (
            value_where(metric, variant_name=variant).alias(variant)
            for variant in VARIANTS
        )
        return F.struct(F.lit(metric).alias("metric"), *values)

    pairs = F.array(*map(pivot_variants, metrics))
    paired = (
        scores.groupBy("example_id", *group_cols)
        .agg(pairs.alias("pairs"))
        .select(*group_cols, F.inline("pairs"))
    )
    base, adapter = map(F.col, VARIANTS)
    return paired.groupBy(*group_cols, "metric").agg(
        F.count(base).alias("examples"),
        true_rate(base).alias("base_rate"),
        true_rate(adapter).alias("adapter_rate"),
        F.count_if(adapter & ~base).alias("gained"),
        F.count_if(base & ~adapter).alias("lost"),
    )


def bootstrap_gain_intervals(
    scores: DataFrame, metrics: Sequence[str], resamples: int = 10_000, seed: int = 42
) -> DataFrame:
    """Estimate the adapter's mean gain per metric with a 95% paired bootstrap confidence interval.

    An example's difference is +1, -1 or 0, so resampling the examples is a multinomial draw from three counts.
    Spark reduces the scores to those counts, and the cost of resampling doesn't grow with the data.
    """
    require(resamples >= 1, "At least one resample is needed.")
    counts = {
        row.metric: row
        for row in compare_variant_metrics(scores, metrics=metrics).collect()
    }

    def compute_interval(metric: str) -> tuple:
        if metric not in counts or counts[metric].examples == 0:
            return metric, 0, None, None, None
        sample_size = counts[metric].examples
        gained = counts[metric].gained
        lost = counts[metric].lost
        probabilities = (
            np.array([gained, lost, sample_size - gained - lost]) / sample_size
        )
        draws = np.random.default_rng(seed).multinomial(
            sample_size, probabilities, resamples
        )
        return (
            metric,
            sample_size,
            (gained - lost) / sample_size,
            *np.percentile((draws[:, 0] - draws[:, 1]) / sample_size, [2.5, 97.5]),
        )

    schema = "metric string, examples bigint, gain double, low double, high double"
    return create_small_df(scores.sparkSession, map(compute_interval, metrics), schema)


def compute_train_test_gap(scores: DataFrame, *group_cols: str) -> DataFrame:
    """Per group and variant, compute the exact match rates of the train and test splits and the gap between them."""
    match_by_split = {
        split: F.when(F.col("split_name") == split, F.col("exact_match"))
        for split in ("train", "test")
    }
    rates = scores.groupBy(*group_cols, "variant_name").agg(
        *(
            F.count(match).alias(f"{split}_examples")
            for split, match in match_by_split.items()
        ),
        *(
            true_rate(match).alias(f"{split}_match_rate")
            for split, match in match_by_split.items()
        ),
    )
    return rates.withColumn("gap", F.col("train_match_rate") - F.col("test_match_rate"))


def exact_match_by_overlap(scores: DataFrame, training_records: DataFrame) -> DataFrame:
    """Compute exact match rates grouped by whether the schema and the gold answer each occur in ``training_records``."""
    schema_key = digest(strip(casefold("schema_text"))).alias("schema_key")
    training_keys = training_records.select(
        schema_key, digest(normalise_answer("output_text")).alias("answer_key")
    )

    def build_seen_lookup(key: str, flag: str) -> DataFrame:
        return training_keys.select(key).distinct().withColumn(flag, F.lit(True))

    match_counts = materialize_to_parquet(
        _count_matches(scores, schema_key, digest("expected_form").alias("answer_key"))
    )
    schema_flagged = salted_lookup_join(
        match_counts, build_seen_lookup("schema_key", "schema_seen"), ["schema_key"]
    )
    by_answer = _compute_match_rates(schema_flagged, "schema_seen", "answer_key")
    flagged = by_answer.join(
        build_seen_lookup("answer_key", "answer_seen"), "answer_key", "left"
    ).fillna(False)
    return _compute_match_rates(flagged, "schema_seen", "answer_seen")


def compute_schema_distances(records: DataFrame) -> DataFrame:
    """Return the shortest distance from each ``schema_key`` to a training schema, omitting unreachable schemas.

    Two schemas are at distance 1 if they define the same table with the same columns. The graph is bipartite (schemas
    to tables), so a table shared by many schemas costs one edge per schema instead of one per pair. Tables shared by
    exactly the same set of schemas are deduplicated, so a chain of schemas stays a simple path however many tables
    its neighbours share.
    """
    in_training = F.bool_or(F.col("split_name").eqNullSafe("train")).alias("trained")
    distinct_schemas = repartition_if_tiny(
        records.groupBy("schema_text").agg(in_training), "schema_text"
    )
    table_keys = F.transform(
        schema_catalog("schema_text")["tables"],
        lambda table: digest(table["name"], F.to_json(F.sort_array(table["columns"]))),
    )
    schemas = materialize_to_parquet(
        distinct_schemas.select(
            _exact_schema_key(), "trained", table_keys.alias("tables")
        )
    )

    schema_tables = schemas.select(
        "schema_key", "trained", F.explode("tables").alias("node")
    )
    schema_set_hash = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(half), "schema_key")) for half in range(2))
    ).alias("users")
    table_usage = schema_tables.groupBy("node").agg(
        F.count("*").alias("schemas"),
        F.count_if("trained").alias("trained"),
        schema_set_hash,
    )
    shared_tables = table_usage.filter(
        (F.col("schemas") > 1) & (F.col("trained") < F.col("schemas"))
    )
    linking_tables = materialize_to_parquet(
        shared_tables.groupBy("users", "schemas", "trained").agg(
            F.min("node").alias("node")
        )
    )
    edges = salted_lookup_join(
        schema_tables.filter(~F.col("trained")).drop("trained"),
        linking_tables,
        ["node"],
        "left_semi",
    )
    hops = compute_hop_distances(
        linking_tables.filter(F.col("trained") > 0).select("node"), edges
    )

    # Paths start at a table and alternate between tables and schemas, so schemas are at odd hop counts.
    non_training_distances = hops.filter(F.col("hops") % 2 == 1).select(
        "node", ((F.col("hops") + 1) / 2).cast("int")
    )
    return (
        schemas.filter("trained")
        .select("schema_key", F.lit(0).alias("distance"))
        .union(non_training_distances)
    )


def exact_match_by_distance(scores: DataFrame, records: DataFrame) -> DataFrame:
    """Compute exact match rates by distance (see ``compute_schema_distances``), using -1 for unreachable schemas."""
    counts_with_distance = _count_matches(scores, _exact_schema_key()).join(
        compute_schema_distances(records), "schema_key", "left"
    )
    return _compute_match_rates(
        counts_with_distance.fillna({"distance": -1}), "distance"
    )


def find_hallucinated_names(scores: DataFrame, limit: int = 20) -> DataFrame:
    """Per variant and identifier kind, return the top ``limit`` names used in answers but missing from their schema."""
    grounded = with_columns_evaluated_once(
        scores.filter("gold_is_sql"), grounding=ground("candidate", "schema_text")
    )
    violations = grounded.select("variant_name", F.inline("grounding.violations"))
    counts = violations.groupBy("variant_name", "kind", "name").agg(
        F.count("*").alias("examples")
    )
    return top_per_group(
        counts, limit, ["variant_name", "kind"], [F.desc("examples"), "name"], "place"
    )


def estimate_answer_diversity(scores: DataFrame, *group_cols: str) -> DataFrame:
    """Per group and variant, estimate the number of distinct gold and predicted answers with HyperLogLog."""

    def estimate_distinct_count(text_col: str) -> Column:
        # Hash first because the sketch skips empty strings, which must count as a value here.
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(text_col), _SKETCH_BITS)
        )

    return scores.groupBy(*group_cols, "variant_name").agg(
        F.count("*").alias("examples"),
        estimate_distinct_count("expected_form").alias("distinct_gold"),
        estimate_distinct_count("actual_form").alias("distinct_predicted"),
    )


def _exact_schema_key() -> Column:
    return digest("schema_text").alias("schema_key")


def _count_matches(scores: DataFrame, *keys: Column) -> DataFrame:
    """Count examples and exact matches per variant and key. Aggregating before a join avoids skew from hot keys."""
    counts = F.count("*").alias("examples"), F.count_if("exact_match").alias(
        "exact_matches"
    )
    return scores.groupBy("variant_name", *keys).agg(*counts)


def _compute_match_rates(counts: DataFrame, *group_cols: str) -> DataFrame:
    sums = (
        F.sum(count_col).alias(count_col) for count_col in ("examples", "exact_matches")
    )
    rate = F.col("exact_matches") / F.col("examples")
    return (
        counts.groupBy("variant_name", *group_cols)
        .agg(*sums)
        .withColumn("exact_match_rate", rate)
    )
