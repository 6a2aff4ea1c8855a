"""Tests for physical plan properties that determine query cost at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from sqlassay.operators import encoding


def test_encoding_with_large_vocabulary_scans_examples_once(spark, as_if_large):
    rows_read = spark.sparkContext.accumulator(0)
    examples_df = spark.sql(
        "SELECT id example_id, 'train' split_name, 'Do' prompt, hex(id) target FROM range(200)"
    )
    instrumented_df = examples_df.withColumn(
        "target",
        F.udf(lambda text: rows_read.add(1) or text).asNondeterministic()("target"),
    )
    assert (
        len(
            encoding.encode(
                instrumented_df, encoding.build_vocabulary(examples_df)
            ).collect()
        )
        == rows_read.value
        == 200
    )
