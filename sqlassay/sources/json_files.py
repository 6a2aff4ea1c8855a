"""Read and write instruction records as JSON Lines, and read benchmark questions from a JSON array."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sqlassay.errors import DataError
from sqlassay.functions.expressions import map_lookup
from sqlassay.sources import files
from sqlassay.sources.outputs import resolve_input
from sqlassay.sources.quoted_files import read_json_array
from sqlassay.sources.small_tables import create_small_df
from sqlassay.sources.workspace import pinned, materialize_to_parquet

# Maps each JSON record key to its table column.
RECORD_COLUMNS = {
    "instruction": "instruction",
    "input": "input_text",
    "schema": "schema_text",
    "output": "output_text",
}
SPLIT_FOLDERS = {"train": "train", "validation": "val", "test": "test"}
# Subfolders of a run for dataset splits and for an unsplit corpus.
SPLITS_FOLDER, CORPUS_FOLDER = "splits", "corpus"

_JSON_LINES_GLOB = "*.{jsonl,json}"
_SPARK_PART_FILE_PATTERN = (
    r"/part-\d{5,}-\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}[^/]*$"
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines file, or all such files under a folder, into the ``record_lines`` schema.

    A folder of Spark part files is treated as one file, and splits from ``write_splits`` appear as ``train.jsonl``
    and so on. A job's output folder resolves to its current run. ``dataset`` is the file's parent folder, and
    ``line_no`` is 1-based and counts blank lines. Files are read in parallel chunks, with line offsets derived from
    cumulative line counts. A zero-byte file yields one null line so that it can be reported as empty. Spark ignores
    files whose names start with an underscore, so these raise ``DataError`` instead of being silently skipped.
    """
    path = resolve_input(spark, path, SPLITS_FOLDER, CORPUS_FOLDER)
    if hidden_files := files.glob_recursive(spark, path, f"_{_JSON_LINES_GLOB}"):
        raise DataError(
            f"Rename these files, whose leading underscore hides them from Spark: {', '.join(hidden_files)}"
        )
    pattern = _JSON_LINES_GLOB if files.is_folder(spark, path) else "*"
    text_df = spark.read.text(path, recursiveFileLookup=True, pathGlobFilter=pattern)
    lines = pinned(
        text_df.select(
            F.col("_metadata.file_path").alias("uri"),
            F.col("_metadata.file_block_start").alias("offset"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    file_window = Window.partitionBy("dataset", "file_name").orderBy(
        F.length("uri"), "uri", "offset"
    )
    chunks = materialize_to_parquet(
        lines.groupBy("uri", "offset")
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select("*", *_source_file_columns(_decode_uri("uri")))
        .withColumn("shift", F.sum("lines").over(file_window) - F.col("last_serial"))
    )
    numbered_lines = lines.join(chunks, ["uri", "offset"]).select(
        "dataset",
        "file_name",
        (F.col("serial") + F.col("shift")).alias("line_no"),
        "line_text",
    )
    input_files = create_small_df(
        spark, [(unquote(uri),) for uri in text_df.inputFiles()], "path string"
    )
    empty_files = input_files.select(*_source_file_columns(F.col("path"))).subtract(
        chunks.select("dataset", "file_name")
    )
    return numbered_lines.unionByName(empty_files, allowMissingColumns=True)


def write_records(records: DataFrame, folder: str) -> None:
    """Write records as UTF-8 JSON Lines with the keys instruction, input, schema and output."""
    records.select(*_record_json_columns()).write.json(folder, ignoreNullFields=False)


def write_splits(
    records: DataFrame,
    folder: str,
    order: str,
    splits: tuple[str, ...] = tuple(SPLIT_FOLDERS),
) -> None:
    """Write records partitioned by ``split_name`` in one pass. Every split in ``splits`` gets a folder, even if empty.

    Each part file is sorted by ``order``. If the records are range-partitioned, reading the part files in name order
    gives the global sort order.
    """
    sorted_df = records.withColumn(
        "split", map_lookup(SPLIT_FOLDERS, "split_name")
    ).sortWithinPartitions("split", order)
    sorted_df.select("split", *_record_json_columns()).write.partitionBy("split").json(
        folder, ignoreNullFields=False
    )
    for name in splits:
        files.make_folder(records.sparkSession, get_split_folder(folder, name))


def get_split_folder(folder: str, split: str) -> str:
    """Return the partition folder that ``write_splits`` uses for a split."""
    return files.join_path(folder, f"split={SPLIT_FOLDERS[split]}")


def read_questions(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON array of objects with db_id, question_id, question, evidence and SQL as ``bench_questions``."""
    schema = (
        "question_id bigint, db_id string, question string, evidence string, SQL string"
    )
    return read_json_array(spark, path, schema).withColumnRenamed("SQL", "gold_sql")


def _record_json_columns() -> list[Column]:
    return [F.col(column).alias(key) for key, column in RECORD_COLUMNS.items()]


def _decode_uri(uri: str) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _source_file_columns(location: Column) -> list[Column]:
    file_path = F.regexp_replace(
        F.regexp_replace(location, _SPARK_PART_FILE_PATTERN, ""),
        r"/split=(\w+)$",
        "/$1.jsonl",
    )
    folder = F.regexp_replace(file_path, "^file:/*(?=/)|/[^/]*$", "")
    return [
        folder.alias("dataset"),
        F.substring_index(file_path, "/", -1).alias("file_name"),
    ]
