"""Reference implementations of corpus and training data preparation. A function named after a query returns its expected rows."""

from __future__ import annotations

import functools
import hashlib
import json
import math
from collections import Counter, defaultdict
from types import SimpleNamespace

from tests.brute_force import names, text
from tests.helpers import load

RECORD_FIELDS = ("instruction", "input", "schema", "output")
INSTRUCTION = "Generate a read-only SQL query using the request and database schema. Return only SQL."


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def fields(record):
    return record.instruction, record.input_text, record.schema_text, record.output_text


def shuffle_sort_key(row_id, seed=42):
    return hashlib.md5(f"{seed}:{row_id}".encode()).hexdigest(), row_id


def screen_source_rows(data_dir):
    for row in load(data_dir, "source_rows"):
        texts = row.question, row.context, row.answer
        if any(map(text.blank, texts)):
            reason = "blank_field"
        elif any(len(value) > limit for value, limit in zip(texts, (2000, 4000, 8000))):
            reason = "too_long"
        else:
            reason = None if text.form(row.answer).single_query else "not_query"
        record = (
            [None] * 4 if reason else [INSTRUCTION, *(value.strip() for value in texts)]
        )
        yield row.source_id, not reason, reason, *record


def prepare_full_splits(data_dir, max_rows=None):
    accepted = sorted(
        (row for row in screen_source_rows(data_dir) if row[1]),
        key=lambda row: shuffle_sort_key(row[0]),
    )
    deduplicated = [
        group[0]
        for group in group_by_key(
            accepted, lambda row: tuple(map(str.casefold, row[4:]))
        ).values()
    ][:max_rows]
    train_size = min(len(deduplicated) - 2, int(0.8 * len(deduplicated)))
    splits = (
        ["train"] * train_size
        + ["validation"] * max(1, int(0.1 * len(deduplicated)))
        + ["test"] * len(deduplicated)
    )
    return [
        (row[0], position, split, *row[3:])
        for position, (row, split) in enumerate(zip(deduplicated, splits), 1)
    ]


def prepare_sample_splits(data_dir):
    return prepare_full_splits(data_dir, 1000)


def validate_line(line):
    """Validate a JSONL line and return its rejection reason, error detail and four field values."""
    try:
        value = json.loads(line, parse_constant=int)
    except ValueError:
        return "invalid_json", None, None
    if type(value) is not dict:
        return "not_object", None, None
    missing_fields = [key for key in sorted(RECORD_FIELDS) if key not in value]
    empty_fields = [
        key
        for key in sorted(RECORD_FIELDS)
        if value.get(key) is None or text.blank(str(value[key]))
    ]
    if empty_fields:
        return (
            ("missing_fields", ",".join(missing_fields), None)
            if missing_fields
            else ("empty_field", empty_fields[0], None)
        )
    if type(value["output"]) is not str:
        return "output_not_string", None, None
    return (
        ("output_too_long", None, None)
        if value["output"][20000:]
        else (None, None, [value[key] for key in RECORD_FIELDS])
    )


def as_text(value):
    return (
        value
        if isinstance(value, str)
        else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    )


def ingest_record_lines(data_dir):
    for line in load(data_dir, "record_lines"):
        if not text.blank(line.line_text):
            reason, detail, values = validate_line(line.line_text)
            yield line.dataset, line.file_name, line.line_no, reason, detail, *(
                map(as_text, values) if values else [None] * 4
            )


def _iter_validated_files(data_dir):
    for file_key, lines in group_by_key(
        load(data_dir, "record_lines"), lambda line: (line.dataset, line.file_name)
    ).items():
        results = sorted(
            (line.line_no, *validate_line(line.line_text))
            for line in lines
            if not text.blank(line.line_text)
        )
        invalid_lines = [
            (line_no, reason) for line_no, reason, _, _ in results if reason
        ]
        valid_lines = [
            (line_no, json.dumps(values, sort_keys=True))
            for line_no, reason, _, values in results
            if not reason
        ]
        yield file_key, len(lines) - len(results), valid_lines, invalid_lines


def validate_dataset_files(data_dir):
    for file_key, _, valid_lines, invalid_lines in _iter_validated_files(data_dir):
        contents = [content for _, content in valid_lines]
        duplicates = [
            (line_no, None, index)
            for index, (line_no, content) in enumerate(valid_lines)
            if content in contents[:index]
        ]
        if invalid_lines:
            verdict = "bad_line", *invalid_lines[0], None
        elif duplicates:
            verdict = "duplicate", *duplicates[0]
        else:
            verdict = "ok" if valid_lines else "empty", None, None, None
        yield *file_key, *verdict, len(valid_lines)


def stream_ingest_records(data_dir):
    for file_key, blank_count, valid_lines, invalid_lines in _iter_validated_files(
        data_dir
    ):
        yield *file_key, blank_count, len(valid_lines), len(invalid_lines), *(
            invalid_lines[0] if invalid_lines else (None, None)
        )


def training_dry_run(data_dir):
    for dataset, files in group_by_key(
        validate_dataset_files(data_dir), lambda file: file[0]
    ).items():
        verdicts = {file[1]: (file[2], file[6]) for file in files}
        train, validation = (
            verdicts.get(name, ("missing", 0)) for name in ("train.jsonl", "val.jsonl")
        )
        ready = train[0] == validation[0] == "ok"
        steps = math.ceil(math.ceil(train[1] / 2) / 8)
        plan = (
            (train[1], validation[1], steps, math.ceil(steps / 20))
            if ready
            else [None] * 4
        )
        yield dataset, train[0], validation[0], ready, *plan


def load_valid_records(data_dir, *splits):
    records = sorted(
        load(data_dir, "instruction_records"), key=lambda record: record.example_id
    )
    valid_records = [
        record
        for record in records
        if not any(map(text.blank, fields(record))) and not record.output_text[20000:]
    ]
    return [
        record for record in valid_records if not splits or record.split_name in splits
    ]


def split_overlap(data_dir):
    def content_key(record):
        return tuple(value.strip().casefold() for value in fields(record)[1:])

    train_by_content = group_by_key(load_valid_records(data_dir, "train"), content_key)
    for record in load_valid_records(data_dir, "validation", "test"):
        train_ids = [
            match.example_id for match in train_by_content[content_key(record)]
        ]
        yield record.example_id, record.split_name, len(train_ids), min(
            train_ids, default=None
        ), not train_ids


def release_clean_corpus(data_dir):
    valid_ids = {record.example_id for record in load_valid_records(data_dir)}
    leaked_ids = {row[0] for row in split_overlap(data_dir) if not row[-1]}
    seen = set()
    split_sizes = Counter()
    for record in sorted(
        load(data_dir, "instruction_records"), key=lambda record: record.example_id
    ):
        dedup_key = (record.split_name, *fields(record))
        sql = record.output_text
        drop_conditions = {
            "invalid": record.example_id not in valid_ids,
            "no_split": record.split_name not in ("train", "validation", "test"),
            "duplicate": dedup_key in seen,
            "overlap": record.example_id in leaked_ids,
        }
        seen.add(dedup_key)
        if drop_reason := next(filter(drop_conditions.get, drop_conditions), None):
            yield record.example_id, record.split_name, drop_reason, None, None
            continue
        split_sizes[record.split_name] += 1
        flag = (
            names.verdict(sql, record.schema_text)
            if text.is_sql(sql) or text.form(sql).well_formed
            else "ok"
        )
        yield record.example_id, record.split_name, None, split_sizes[
            record.split_name
        ], (None if flag == "ok" else flag)


def prompt(instruction, request, schema):
    sections = zip(
        ("Instruction", "Request", "Schema", "SQL"), (instruction, request, schema, "")
    )
    return "\n\n".join(f"### {heading}:\n{body}" for heading, body in sections)


def encode(records, max_length=1024):
    """Encode the training and validation records using a vocabulary built from all records."""
    tokenized = [
        (prompt(*fields(record)[:3]).split(), record.output_text.split())
        for record in records
    ]
    counts = Counter(
        token
        for prompt_tokens, answer_tokens in tokenized
        for token in prompt_tokens + answer_tokens
    )
    vocab = {
        token: token_id
        for token_id, token in enumerate(
            sorted(counts, key=lambda token: (-counts[token], token)), 100
        )
    }
    for record, (prompt_tokens, answer_tokens) in zip(records, tokenized):
        if record.split_name in ("train", "validation"):
            prompt_ids = [98, *map(vocab.get, prompt_tokens)][: max_length - 2]
            input_ids = [
                *(prompt_ids + [vocab[token] for token in answer_tokens])[
                    : max_length - 1
                ],
                99,
            ]
            labels = [
                -100 if position < len(prompt_ids) else token_id
                for position, token_id in enumerate(input_ids)
            ]
            yield record.example_id, record.split_name, len(prompt_ids), input_ids, [
                1
            ] * len(input_ids), labels


def pad_examples(examples, batch_size=2):
    for split, rows in group_by_key(examples, lambda example: example[1]).items():
        for index, (example_id, _, _, *arrays) in enumerate(rows):
            batch_no, slot = divmod(index, batch_size)
            pad_length = max(
                len(row[3]) for row in rows[index - slot : index - slot + batch_size]
            ) - len(arrays[0])
            padded = (
                array + [pad_value] * pad_length
                for array, pad_value in zip(arrays, (0, 0, -100))
            )
            yield example_id, split, batch_no, slot, pad_length, *padded


@functools.cache
def build_training_examples(data_dir):
    return list(encode(load_valid_records(data_dir)))


def pad_training_batches(data_dir):
    return pad_examples(build_training_examples(data_dir))


def source_to_training_set(data_dir):
    columns = (
        "example_id",
        "split_name",
        "instruction",
        "input_text",
        "schema_text",
        "output_text",
    )
    records = [
        SimpleNamespace(**dict(zip(columns, row[1:])))
        for row in prepare_full_splits(data_dir)
    ]
    for split, rows in group_by_key(
        pad_examples(encode(records)), lambda row: row[1]
    ).items():
        _, _, batch_numbers, _, pad_lengths, _, masks, labels = zip(*rows)
        answer_token_count = sum(label != -100 for row in labels for label in row)
        yield split, len(rows), len(set(batch_numbers)), sum(
            map(sum, masks)
        ), answer_token_count, sum(pad_lengths)


def baseline_answer_loss(data_dir):
    examples_by_split = group_by_key(
        build_training_examples(data_dir), lambda example: example[1]
    )
    bigrams_by_split = {
        split: [
            (prev_token, label)
            for row in rows
            for prev_token, label in zip(row[3], row[5][1:])
            if label != -100
        ]
        for split, rows in examples_by_split.items()
    }
    bigram_counts = Counter(bigrams_by_split.get("train", []))
    context_counts = Counter(prev_token for prev_token, _ in bigram_counts.elements())
    num_labels = 1 + len({label for _, label in bigram_counts})
    for split, bigrams in bigrams_by_split.items():
        total_loss = -sum(
            math.log(
                (bigram_counts[bigram] + 1) / (context_counts[bigram[0]] + num_labels)
            )
            for bigram in bigrams
        )
        yield split, len(examples_by_split[split]), len(bigrams), total_loss / len(
            bigrams
        )
