"""Tests for URL filtering rules and the two Markov models. All URLs are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sqlassay.llm.documents import read_corpus
from sqlassay.llm.queries import URL_RULES, url_verdicts
from sqlassay.llm.urls import (
    UNWANTED_SITE_WORDS,
    UrlRule,
    filter_urls,
    label_by_host_words,
    train_url_model,
    with_log_ratio,
)
from sqlassay.sources.small_tables import create_small_df
from tests.helpers import load
from tests.llm.corpora import words


def generate_labelled_urls(seed, count):
    rng = random.Random(seed)
    samples = [(i % 3 == 0, rng.choice([1, 2, 12])) for i in range(count)]
    paths = [
        (rejected, "/".join(words(rng, 3 + length, "fi" if rejected else "en")))
        for rejected, length in samples
    ]
    return [
        ("https://" + path.replace("/", ".example.org/", 1), rejected)
        for rejected, path in paths
    ]


def create_pages_df(spark, urls):
    rows = [(i, url, "clash", "clash") for i, url in enumerate(urls)]
    return create_small_df(
        spark, rows, "page_id long, url string, host string, rule string"
    )


def train_model_from_rows(spark, rows):
    return train_url_model(create_small_df(spark, rows, "url string, rejected boolean"))


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.com/en/1?q=/x#y": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://badexample.com/en/a://b": (
            "badexample.com",
            "/en/a://b",
            "com/",
            "allow",
        ),
        "x://Ä.NET/fr/\n": ("Ä.net", "/fr/\n", "net/fr/", "block"),
        "http://example.com?a=/en/": ("example.com", "", None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None),
        "http://a.net/FR/": ("a.net", "/FR/", None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
        "://" + "a" * 300_000: ("a" * 300_000, "", None),
    }
    rows = sorted(
        filter_urls(create_pages_df(spark, list(cases) * 2), URL_RULES).collect()
    )
    for row, expected in zip(rows, list(cases.values()) * 2, strict=True):
        assert row[1 : len(expected) + 1] == expected
        assert row.rule or row.verdict == ("block" if row.p_block > 0.5 else "allow")


@pytest.mark.parametrize("broadcast_grams", [0, 50, 100_000])
def test_scores_match_reference_witten_bell_models(spark, monkeypatch, broadcast_grams):
    monkeypatch.setattr("sqlassay.llm.urls.BROADCAST_GRAMS", broadcast_grams)
    rows = generate_labelled_urls(1, 60)
    test_urls = [url for url, _ in generate_labelled_urls(2, 9)] + ["", "道"]

    def get_transitions(url):
        padded = b"\xff" * 5 + url.encode() + b"\xff"
        return [
            ([padded[i - size : i] for size in range(6)], padded[i])
            for i in range(5, len(padded))
        ]

    def log_likelihood(url, label):
        context_counts = defaultdict(Counter)
        for contexts, byte in (
            t
            for train_url, rejected in rows
            if rejected == label
            for t in get_transitions(train_url)
        ):
            for context in contexts:
                context_counts[context][byte] += 1
        log_probs = []
        for contexts, byte in get_transitions(url):
            probability = 1 / 256
            for counts in filter(None, map(context_counts.get, contexts)):
                probability = (counts[byte] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
            log_probs.append(math.log(probability))
        return np.mean(log_probs)

    model = train_model_from_rows(spark, rows)
    actual = dict(
        with_log_ratio(
            create_pages_df(spark, test_urls).select("url"), model.markov
        ).collect()
    )
    assert actual == pytest.approx(
        {
            url: log_likelihood(url, True) - log_likelihood(url, False)
            for url in test_urls
        }
    )


def test_small_host_verdict_is_stable_as_other_hosts_grow(spark):
    other_rows = [(f"https://garden-news.example.org/{i}", False) for i in range(400)]
    other_rows += [(f"https://lucky-casino.example.org/{i}", True) for i in range(40)]
    other_rows += [
        (f"https://{word}.example.org/", True)
        for word in words(random.Random(6), 60, "fi")
    ]
    small_host_rows = [
        (f"https://kuusikko-puutarha-kauppa.example.org/{i}", False) for i in range(20)
    ]
    pages_df = create_pages_df(spark, [url for url, _ in small_host_rows])
    for scale in (1, 400):
        verdicts_df = filter_urls(
            pages_df,
            [],
            train_model_from_rows(spark, other_rows * scale + small_host_rows),
        )
        assert [row.verdict for row in verdicts_df.collect()] == ["allow"] * 20, scale


def test_model_keeps_all_ngrams_sums_to_one_and_classifies_held_out_urls(spark):
    train_rows = generate_labelled_urls(3, 1500)
    held_out = generate_labelled_urls(4, 300)
    model = train_model_from_rows(spark, train_rows)
    padded = [b"\xff" * 5 + url.encode() + b"\xff" for url, _ in train_rows]
    ngrams = {
        url[i - size : i + 1]
        for url in padded
        for i in range(5, len(url))
        for size in range(6)
    }
    assert model.markov.grams.count() == len(ngrams)
    next_bytes_df = spark.range(256).select(
        (F.col("id") + int.from_bytes(b"org/t\0")).alias("longest")
    )
    log_probs = (
        model.markov.with_log_probabilities(next_bytes_df)
        .select("accepted", "rejected")
        .collect()
    )
    assert np.exp(np.array(log_probs)).sum(axis=0) == pytest.approx([1, 1])
    rows = sorted(
        filter_urls(
            create_pages_df(spark, [url for url, _ in held_out]), [], model
        ).collect()
    )
    assert (
        np.mean(
            [
                (row.verdict == "block") == rejected
                for row, (_, rejected) in zip(rows, held_out)
            ]
        )
        > 0.98
    )
    assert np.mean([row.p_block for row in rows]) == pytest.approx(1 / 3, abs=0.02)


def test_calibration_and_verdicts_on_unseen_hosts(spark, monkeypatch):
    def get_host(url):
        return url.split("/")[2]

    def spy_with_log_ratio(df, models, without_fold):
        calibration_rows.extend(with_log_ratio(df, models, without_fold).collect())
        return with_log_ratio(df, models, without_fold)

    train_rows = generate_labelled_urls(7, 900)
    calibration_rows = []
    with monkeypatch.context() as patch:
        patch.setattr("sqlassay.llm.urls.with_log_ratio", spy_with_log_ratio)
        model = train_model_from_rows(spark, train_rows)
    held_out = {row.url: row.log_ratio for row in calibration_rows if row.fold == 1}
    held_out_hosts = set(map(get_host, held_out))
    train_hosts = {get_host(url) for url, _ in train_rows}
    fold_models = train_model_from_rows(
        spark, [row for row in train_rows if get_host(row[0]) not in held_out_hosts]
    ).markov
    assert (
        dict(
            with_log_ratio(
                create_pages_df(spark, held_out).select("url"), fold_models
            ).collect()
        )
        == held_out
    )
    assert len(calibration_rows) == len(train_rows) > len(held_out) > 0

    urls, rejected = map(
        np.array,
        zip(
            *(
                row
                for row in generate_labelled_urls(8, 900)
                if get_host(row[0]) not in train_hosts
            )
        ),
    )
    verdicts = sorted(
        filter_urls(create_pages_df(spark, urls.tolist()), [], model).collect()
    )
    blocked = np.array([row.verdict == "block" for row in verdicts])
    assert blocked[rejected].mean() > 0.97 and blocked[~rejected].mean() < 0.01


def test_query_trains_on_labels_table_when_present(spark, tmp_path):
    labels = [
        (f"https://{name}.org/{i}", name == "tulips")
        for name in ("tulips", "casino")
        for i in range(30)
    ]
    create_small_df(spark, labels, "url string, rejected boolean").write.parquet(
        f"{tmp_path}/url_labels.parquet"
    )
    create_pages_df(
        spark, ["https://tulips.org/new", "https://casino.org/new"]
    ).write.parquet(f"{tmp_path}/pages.parquet")
    assert [
        row.verdict for row in sorted(url_verdicts(spark, str(tmp_path)).collect())
    ] == ["block", "allow"]


def test_tied_rules_block_and_single_class_model_allows_unmatched_urls(spark):
    rules = [UrlRule("allow", "net", "/"), UrlRule("block", "net", "/")]
    verdicts_df = filter_urls(
        create_pages_df(
            spark, ["http://a.org/", *(f"http://a.net/{i}" for i in range(30))]
        ),
        rules,
    )
    assert [row.verdict for row in sorted(verdicts_df.collect())] == ["allow"] + [
        "block"
    ] * 30
    assert filter_urls(create_pages_df(spark, []), rules).collect() == []


def test_models_agree_with_training_rules(spark, medium_dir):
    rows = filter_urls(read_corpus(spark, medium_dir, "pages"), URL_RULES).collect()
    assert sorted(row.page_id for row in rows) == sorted(
        page.page_id for page in load(medium_dir, "pages")
    )
    assert (
        np.mean(
            [
                (row.p_block > 0.5) == (row.verdict == "block")
                for row in rows
                if row.rule
            ]
        )
        > 0.95
    )


def test_host_labels_match_whole_words_and_models_generalize(spark):
    cases = {
        "http://My-Casino7.org/": True,
        "http://roads.org/": False,
        "http://a.org/casino": False,
        None: False,
    }
    assert dict(label_by_host_words(create_pages_df(spark, cases)).collect()) == cases

    rng = random.Random(5)
    hosts = [
        f"{rng.choice(['casino', 'poker'])}-{rng.choice(['bonus', 'lucky'])}"
        for _ in range(100)
    ]
    train_urls = [
        f"https://{host}.example.org/{i}"
        for i, host in enumerate(hosts + words(rng, 900))
    ]
    model = train_url_model(label_by_host_words(create_pages_df(spark, train_urls)))
    expected = {"casinos-bonus": "block", "mypoker-lucky": "block"} | dict.fromkeys(
        words(rng, 50), "allow"
    )
    pages_df = create_pages_df(
        spark, [f"https://{host}.example.org/1" for host in expected]
    )
    assert not any(row.rejected for row in label_by_host_words(pages_df).collect())
    assert [
        row.verdict for row in sorted(filter_urls(pages_df, [], model).collect())
    ] == list(expected.values())


def test_only_unwanted_sites_are_blocked_when_no_rule_matches(spark, medium_dir):
    rows = url_verdicts(spark, medium_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(
        page.page_id for page in load(medium_dir, "pages")
    )
    outcomes = {
        (any(word in row.host for word in UNWANTED_SITE_WORDS), row.verdict)
        for row in rows
        if not row.rule
    }
    assert outcomes == {(True, "block"), (False, "allow")}
