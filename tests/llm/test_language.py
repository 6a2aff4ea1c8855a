"""Test the CRF against exhaustive enumeration, and language identification on held-out and code-switched text."""

from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
import pytest

from sqlassay.llm import crf
from sqlassay.llm.arrays import splitmix64
from sqlassay.llm.language import identify_languages, train_language_model
from sqlassay.llm.queries import document_languages
from sqlassay.llm.words import Words, letters
from sqlassay.sources.small_tables import create_small_df
from tests.helpers import load
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    create_edge_case_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, 60, language), language)
        for doc_id, language in enumerate(list(SYLLABLES) * 60)
    ]
    edge_case_rows = [
        (900, None, "en"),
        (901, "", "fi"),
        (902, "unlabelled", None),
        (None, "on the", "en"),
    ]
    return train_language_model(
        create_small_df(
            spark, rows + edge_case_rows, "doc_id long, text string, lang string"
        )
    )


@pytest.mark.parametrize("block", [1, 2, 48])
def test_crf_marginals_and_gradient_match_brute_force(monkeypatch, block):
    monkeypatch.setattr(crf, "_BLOCK", block)
    rng = np.random.default_rng(0)
    types = np.array([0, 1, 2, 1, 0, 2, 2])
    is_first = np.arange(7) % 5 == 0
    labels = rng.integers(3, size=7)
    batch = crf.SequenceBatch(
        types, is_first, np.array([0, 1, 2, 3, 3]), np.array([0, 1, 2, 0, 1])
    )
    crf_model = crf.Crf(rng.normal(size=(3, 4)), 3 * rng.normal(size=(3, 3)))

    def count_features(labelling):
        features = np.zeros((3, 4))
        transitions = np.zeros((3, 3))
        for position, label in enumerate(labelling):
            features[label, batch.features[batch.feature_types == types[position]]] += 1
            transitions[labelling[position - 1], label] += not is_first[position]
        return np.concatenate([features, transitions], axis=1)

    labellings = np.array(list(itertools.product(range(3), repeat=7)))
    all_counts = np.array([count_features(labelling) for labelling in labellings])
    probabilities = np.exp((all_counts * np.hstack(crf_model)).sum(axis=(1, 2)))
    probabilities /= probabilities.sum()
    assert np.allclose(
        crf_model.marginals(batch),
        [probabilities @ (labellings == label) for label in range(3)],
    )
    assert np.allclose(
        np.hstack(crf_model.gradient(batch, labels)),
        count_features(labels) - np.tensordot(probabilities, all_counts, 1),
    )


def test_segments_code_switched_text_by_language(spark, model):
    rng, texts, char_labels = random.Random(2), [], []
    for _ in range(30):
        languages = rng.choices(list(SYLLABLES), k=6)
        segments = [
            (language, generate_text(rng, rng.randint(5, 40), language))
            for language in languages
        ]
        texts.append(" ".join(text for _, text in segments))
        char_labels.append(
            [language for language, text in segments for _ in text + " "]
        )
    correct_chars = 0
    for row in identify_languages(documents(spark, texts), model).collect():
        correct_chars += sum(
            char_labels[row.doc_id][start : end + 1].count(language)
            for start, end, language in row.segments
        )
    assert correct_chars > 0.99 * sum(map(len, char_labels))


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(3)
    parts = generate_text(rng, 40_000, "en"), generate_text(rng, 60_000, "fi")
    (row,) = identify_languages(documents(spark, [" ".join(parts)]), model).collect()
    english_letters, finnish_letters = (sum(map(str.isalpha, part)) for part in parts)
    assert (row.lang_pred, row.score) == (
        "fi",
        pytest.approx(finnish_letters / (english_letters + finnish_letters), abs=0.02),
    )


def test_unspaced_script_is_weighted_by_letter_count(spark):
    rng = random.Random(4)

    def generate_ideographs(count):
        return "".join(chr(0x4E00 + rng.randrange(300)) for _ in range(count))

    rows = [("，".join(map(generate_ideographs, [12] * 8)), "zh") for _ in range(40)]
    rows += [(generate_text(rng, 60), "en") for _ in range(40)]
    train_df = create_small_df(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, text string, lang string",
    )
    texts = [
        f"{generate_ideographs(300)} {generate_text(rng, 14)}",
        f"{generate_ideographs(10)} {generate_text(rng, 14)}",
    ]
    result_df = identify_languages(
        documents(spark, texts), train_language_model(train_df, excerpt_chars=80)
    )
    assert [row.lang_pred for row in sorted(result_df.collect())] == ["zh", "en"]


def test_scores_match_brute_force(spark, model):
    def hash_to_bucket(text, bits):
        return int(Words([text], letters).hashes[0]) >> 64 - bits

    def compute_emission_scores(word):
        lexicon_value = model.lexicon[[hash_to_bucket(word, 20)]].astype(np.uint64)
        templates = [
            [affix] for size in (1, 2, 3, 4) for affix in (word[:size], word[-size:])
        ]
        templates += [
            [word[i : i + size] for i in range(len(word) - size + 1)]
            for size in (1, 2, 3)
        ]
        features = [
            hash_to_bucket(ngram, 17) ^ template_id
            for template_id, ngrams in enumerate(templates, 1)
            for ngram in ngrams
        ]
        return model.crf[0][
            :, [int(splitmix64(lexicon_value)[0]) >> 47, *features]
        ].sum(axis=1)

    def predict_brute_force(text):
        words = text.split()
        language_weights = np.zeros(len(model.languages))
        emission_scores = list(map(compute_emission_scores, words))
        for labels in itertools.product(
            range(len(language_weights)), repeat=len(words)
        ):
            transition_score = sum(
                model.crf[1][pair] for pair in itertools.pairwise(labels)
            )
            path_weight = np.exp(
                transition_score
                + sum(
                    word_scores[label]
                    for word_scores, label in zip(emission_scores, labels)
                ),
                dtype=float,
            )
            np.add.at(
                language_weights,
                list(labels),
                path_weight * np.array([*map(len, words)]),
            )
        return model.languages[language_weights.argmax()], pytest.approx(
            language_weights.max() / language_weights.sum(), abs=1e-4
        )

    rng = random.Random(5)
    texts = [
        " ".join(generate_text(rng, 1, rng.choice(list(SYLLABLES))) for _ in range(5))
        for _ in range(20)
    ]
    rows = sorted(identify_languages(documents(spark, texts), model).collect())
    assert [row[1:3] for row in rows] == [*map(predict_brute_force, texts)]


def test_handles_edge_case_documents(spark, model):
    docs = create_edge_case_documents(spark)
    rows = identify_languages(docs, model).collect()
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    undetermined = {row.doc_id: row[2:] for row in rows if row.lang_pred == "und"}
    assert undetermined == dict.fromkeys([-(2**63), -1, 2, 3], (0, []))
    assert (
        identify_languages(documents(spark, ["\u0301"]), model).first().lang_pred
        == "und"
    )
    assert identify_languages(docs.limit(0), model).collect() == []
    assert {
        row.lang_pred
        for row in identify_languages(docs, train_language_model(docs)).collect()
    } == {"und"}


def test_held_out_accuracy(spark, medium_dir):
    true_languages = {doc.doc_id: doc.lang for doc in load(medium_dir, "documents")}
    rows = document_languages(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in true_languages
    }
    assert (
        np.mean(
            [
                row.lang_pred == true_languages[row.doc_id]
                for row in rows
                if row.held_out
            ]
        )
        > 0.98
    )
