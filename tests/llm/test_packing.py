"""Test tokenization and best-fit bin packing against reference implementations, and the round trip through both."""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sqlassay.errors import DataError
from sqlassay.llm import tokens
from sqlassay.llm.packing import BestFitPacker, assemble_sequences, pack_pieces
from sqlassay.llm.queries import packed_sequences
from sqlassay.sources.small_tables import create_small_df
from tests.helpers import assert_same_rows, load
from tests.llm.corpora import EDGE_CASE_TEXTS, create_edge_case_documents


def encode_texts(texts, tokenizer_file):
    encodings = Tokenizer.from_file(str(tokenizer_file)).encode_batch(
        list(texts), add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def split_token_ids(ids, max_length):
    ends = range(len(ids), 0, -max_length)[::-1]
    return [
        (max(end - max_length, 0), ids[max(end - max_length, 0) : end]) for end in ends
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_BYTES", 100_000)
    rng = random.Random(1)
    tokenizer_file = tokens.default_tokenizer_file().with_name(name)
    fragments = [
        *"     \n\n\t\r\x1c\x85\xa0\u2003\u3000'.<1é道😀\0",
        "the",
        "s",
        "ll",
        "<|endoftext|>",
        "\n\n",
    ]
    encoder = tokens.CachingEncoder(tokenizer_file.read_text(encoding="utf-8"))
    for _ in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(3000)
        ]
        ids, offsets = encoder.encode(pa.array(["sliced off", *texts])[1:])
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == encode_texts(texts, tokenizer_file)


@pytest.mark.parametrize("open_bins", [1, 3, 1000])
def test_bitset_packer_matches_list_based_best_fit(open_bins):
    rng, packer, free_capacities, sequence_lengths = (
        random.Random(2),
        BestFitPacker(50, open_bins),
        [],
        {},
    )
    for length in rng.choices(range(1, 51), k=2000):
        capacity = min(
            (capacity for capacity in free_capacities if capacity >= length), default=50
        )
        if capacity < 50:
            free_capacities.remove(capacity)
        if capacity > length:
            free_capacities = [
                *sorted(free_capacities, reverse=True)[: open_bins - 1],
                capacity - length,
            ]
        sequence_id, offset = packer.place(length)
        assert offset == 50 - capacity == sequence_lengths.get(sequence_id, 0)
        sequence_lengths[sequence_id] = offset + length


def test_edge_case_documents_round_trip_through_packing(spark):
    tokenizer_file = tokens.default_tokenizer_file()
    packed_df = pack_pieces(
        tokens.tokenize_into_pieces(
            create_edge_case_documents(spark), tokenizer_file, 500
        ),
        500,
        open_bins=4,
        shard_size=100,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    actual = {}
    for row in packed_df.orderBy("piece").collect():
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        actual.setdefault(row.doc_id, []).append((row.start, ids.tolist()))
    expected = encode_texts(
        (text or "" for text in EDGE_CASE_TEXTS.values()), tokenizer_file
    )
    assert actual == {
        doc_id: split_token_ids([*ids, 0], 500)
        for doc_id, ids in zip(EDGE_CASE_TEXTS, expected)
    }
    assert max(map(len, sequences.values())) == 500
    assert (
        pack_pieces(
            tokens.tokenize_into_pieces(
                create_edge_case_documents(spark).limit(0), tokenizer_file
            )
        ).collect()
        == []
    )


def test_tie_breaking_is_independent_of_partitioning(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "id % 7 + 1 AS length", "'old' AS offset"
    )
    pieces_df = pieces_df.withColumns(
        {name: F.lit(name) for name in ("shard", "wave", "row")}
    )
    packed_dfs = (
        pack_pieces(df, 16, 8, 500)
        for df in (pieces_df, pieces_df.repartition(5).sortWithinPartitions("length"))
    )
    assert_same_rows(next(packed_dfs), next(packed_dfs).collect())


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_invalid_piece_length_raises_data_error(spark, length):
    with pytest.raises(DataError):
        pack_pieces(
            create_small_df(
                spark, [(1, 0, length)], "doc_id long, piece int, length long"
            )
        )


def test_query_packs_all_tokens_near_optimally(spark, medium_dir):
    docs = load(medium_dir, "documents")
    rows = packed_sequences(spark, medium_dir).collect()
    expected = [
        (
            doc.doc_id,
            piece_index,
            start,
            len(piece_ids),
            zlib.crc32(np.array(piece_ids, "<u4").tobytes()),
        )
        for doc, ids in zip(
            docs,
            encode_texts((doc.text for doc in docs), tokens.default_tokenizer_file()),
        )
        for piece_index, (start, piece_ids) in enumerate(
            split_token_ids([*ids, 0], 2048)
        )
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    assert (
        len({row.sequence_id for row in rows})
        <= math.ceil(sum(row.length for row in rows) / 2048) + 1
    )
