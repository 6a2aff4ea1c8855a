"""Queries that turn records into training data. The ``*_SQL`` constants are DuckDB reference queries for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlassay.functions.text import token_count
from sqlassay.jobs import training
from sqlassay.operators import encoding
from sqlassay.operators.quantiles import approximate_percentiles
from sqlassay.operators.records import filter_valid_records, with_prompts
from sqlassay.sources.tables import read_table
from sqlassay.sources.workspace import new_scratch_path

_TOKEN_PATTERN = r"[^\t-\r\x1c-\x1f\x85\pZ]+"
VALID_EXAMPLES = f"""
examples AS (
    SELECT example_id, split_name, output_text AS target,
           concat_ws(chr(10), '### Instruction:', instruction, '', '### Request:', input_text, '',
                     '### Schema:', schema_text, '', '### SQL:', '') AS prompt,
           regexp_extract_all(prompt, '{_TOKEN_PATTERN}') AS prompt_tokens,
           regexp_extract_all(output_text, '{_TOKEN_PATTERN}') AS target_tokens
    FROM instruction_records
    WHERE regexp_matches(instruction, '{_TOKEN_PATTERN}') AND regexp_matches(input_text, '{_TOKEN_PATTERN}')
      AND regexp_matches(schema_text, '{_TOKEN_PATTERN}') AND regexp_matches(output_text, '{_TOKEN_PATTERN}')
      AND length(output_text) <= 20000
)"""

FORMAT_PROMPTS_SQL = (
    f"WITH {VALID_EXAMPLES} SELECT example_id, prompt, target FROM examples"
)


def format_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prompt and target for every valid record."""
    return _load_examples(spark, data_dir).select("example_id", "prompt", "target")


TOKEN_VOCABULARY_SQL = f"""
WITH {VALID_EXAMPLES}
SELECT token, 99 + row_number() OVER (ORDER BY count(*) DESC, token) AS token_id, count(*) AS occurrences
FROM (SELECT unnest(prompt_tokens || target_tokens) AS token FROM examples)
GROUP BY token
"""


def token_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each whitespace-delimited token in the prompts and targets, with its ID and occurrence count."""
    return encoding.build_vocabulary(_load_examples(spark, data_dir)).entries


def build_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode training and validation records as token arrays with masked prompts; write them and the vocabulary."""
    return training.encode_records(
        _read_records(spark, data_dir), new_scratch_path(spark, "examples")
    ).rows


def pad_training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the encoded examples into batches of two and pad each batch to its longest example."""
    _, encoded = training.encode_training_splits(_read_records(spark, data_dir))
    return encoding.pad_batches(encoded)


def source_to_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from raw source to padded batches on disk, and return token totals per split."""
    source = read_table(spark, data_dir, "source_rows")
    return training.build_training_set(source, new_scratch_path(spark, "batches")).rows


def training_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each dataset for training and compute its optimizer and warm-up step counts."""
    return training.plan_training(read_table(spark, data_dir, "record_lines"))


def baseline_answer_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a bigram model on the answers, save it with its vocabulary, and return training and validation loss."""
    return training.train_baseline(
        _read_records(spark, data_dir), new_scratch_path(spark, "baseline")
    ).rows


TRUNCATION_REPORT_SQL = f"""
WITH {VALID_EXAMPLES}, budgets AS (
    SELECT split_name, 1 + len(prompt_tokens) AS p, len(target_tokens) AS a,
           least(p, 1022) AS k, least(a, 1023 - k) AS m
    FROM examples
)
SELECT split_name, count(*) AS records,
       count(*) FILTER (k < p) AS prompts_cut, count(*) FILTER (m < a) AS answers_cut,
       sum(p - k)::BIGINT AS prompt_tokens_lost, sum(a - m)::BIGINT AS answer_tokens_lost,
       sum(m + 1)::BIGINT AS label_tokens
FROM budgets
GROUP BY split_name
"""


def truncation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split, how many prompts and answers the maximum length cuts and how many tokens that costs."""
    prompt_tokens_lost, answer_tokens_lost = (
        F.col(f"{part}_ids") - F.col(f"{part}_kept") for part in ("prompt", "answer")
    )
    budgets = encoding.with_token_budget(_load_examples(spark, data_dir))
    return budgets.groupBy("split_name").agg(
        F.count("*").alias("records"),
        F.count_if(prompt_tokens_lost > 0).alias("prompts_cut"),
        F.count_if(answer_tokens_lost > 0).alias("answers_cut"),
        F.sum(prompt_tokens_lost).alias("prompt_tokens_lost"),
        F.sum(answer_tokens_lost).alias("answer_tokens_lost"),
        F.sum(F.col("answer_kept") + 1).alias("label_tokens"),
    )


def token_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of prompt and target token counts, to help choose length limits."""
    text_cols = ["prompt", "target"]
    lengths = _load_examples(spark, data_dir).select(
        *(token_count(name).cast("long").alias(name) for name in text_cols)
    )
    return approximate_percentiles(
        lengths.unpivot([], text_cols, "text_kind", "tokens"),
        "text_kind",
        "tokens",
        "records",
    )


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "instruction_records")


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_prompts(filter_valid_records(_read_records(spark, data_dir)))
