"""Tests for URL rules and character model normalization and holdout accuracy, on synthetic URLs."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, format_string, isnull, when

from clickloom.llm.markov import (
    END,
    SYMBOL_BITS,
    MarkovPair,
    count_ngrams,
    extract_ngrams,
)
from clickloom.llm.queries import URL_RULES
from clickloom.llm.url_filter import UrlModel, UrlRule, apply_rules, classify_urls
from tests.llm.corpus import as_tuples, create_df, in_order, generate_words

# URL, host, path, rule and the rule's verdict.
URL_RULE_CASES = [
    (
        "http://WWW.Example.com/en/a?b#c",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://awww.example.com/en/",
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?x=/en/", "example.com", "", None, None),
    ("x://net/fr/\n://com/", "net", "/fr/\n://com/", "net/fr/", "block"),
    ("http://planet/es/", "planet", "/es/", None, None),
    ("http://É.net:80/es/", "É.net:80", "/es/", None, None),
    ("example.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]

TEXTS = (["abab", "abc", "abc", "", "cab"], ["bcc", "xab", "ba"])


def generate_labelled_urls(seed, size):
    """Yield (url, label) pairs labelled by URL pattern, with 10% label noise."""
    rng = random.Random(seed)
    for word in generate_words(seed, size):
        is_spam = rng.random() < 0.4
        number = rng.randrange(99)
        url = (
            f"http://{word}-win{number}.test/x"
            if is_spam
            else f"https://{word}.test/docs"
        )
        yield url, int(is_spam != (rng.random() < 0.1))


def witten_bell(texts, context, symbol):
    if context is None:
        return 1 / END
    backoff_prob = witten_bell(texts, context[1:] if context else None, symbol)
    padded = [f"^^{text}$" for text in texts]
    next_counts = Counter(
        t[i] for t in padded for i in range(2, len(t)) if t[:i].endswith(context)
    )
    if not next_counts:
        return backoff_prob
    return (next_counts[symbol] + len(next_counts) * backoff_prob) / (
        next_counts.total() + len(next_counts)
    )


def test_longest_matching_rule_takes_precedence(spark):
    pages = create_df(spark, [case[:1] for case in URL_RULE_CASES], "url string")
    assert as_tuples(apply_rules(pages, URL_RULES)) == in_order(URL_RULE_CASES)
    tied_rules = [UrlRule("block", "planet"), UrlRule("allow", "planet")]
    assert [
        row.verdict for row in apply_rules(pages, tied_rules).dropna().collect()
    ] == ["block"]


def likelihoods(texts, query):
    return [
        witten_bell(texts, f"^^{query}"[i : i + 2], c)
        for i, c in enumerate(query + "$")
    ]


def small_models(session):
    rows = [(group, text) for group, texts in enumerate(TEXTS) for text in texts]
    return MarkovPair.from_counts(
        count_ngrams(create_df(session, rows, "group int, text string"), 2), 2
    )


def test_probabilities_match_witten_bell_and_sum_to_one(spark):
    query = "abcxab"
    ngrams, _ = extract_ngrams(pa.array([query]), 2)
    candidates = np.add.outer(
        ngrams >> SYMBOL_BITS << SYMBOL_BITS, np.arange(1, END + 1)
    )
    candidates_df = create_df(spark, zip(np.unique(candidates).tolist()), "gram bigint")
    actual = (
        small_models(spark)
        .probabilities(candidates_df)
        .toArrow()
        .to_pandas()
        .set_index("gram")
    )
    for group, texts in enumerate(TEXTS):
        probabilities = actual[f"probability{group}"]
        assert list(probabilities[ngrams]) == pytest.approx(likelihoods(texts, query))
        for context_ngrams in candidates:
            assert probabilities[context_ngrams].sum() == pytest.approx(1)


def test_log_ratios_match_for_broadcast_and_joined_ngrams(spark, cramped):
    queries = ["abcxab", "ababab", "bcc", ""]

    def compute_log_ratios(session, head_support):
        texts = create_df(session, zip(queries), "text string")
        return dict(small_models(session).log_ratios(texts, head_support).collect())

    mean_log_probs = {
        q: [np.log(likelihoods(texts, q)).mean() for texts in TEXTS] for q in queries
    }
    broadcast_ratios = compute_log_ratios(spark, 0)
    assert broadcast_ratios == pytest.approx(
        {q: second - first for q, (first, second) in mean_log_probs.items()}
    )
    assert (
        broadcast_ratios
        == compute_log_ratios(spark, 0.1)
        == compute_log_ratios(cramped, 1)
    )


def test_rare_host_verdict_is_unaffected_by_unrelated_pages(spark):
    rules = [UrlRule("allow", "good"), UrlRule("block", "evil")]
    hosts = ("qzxjkqwy.good", "ywqkjxzq.evil")
    train_urls = [f"http://{host}/{n}" for host in hosts for n in range(5)]
    expected = {"http://qzxjkqwy.test/": "allow", "http://ywqkjxzq.test/": "block"}
    rare_pages = create_df(spark, zip([*train_urls, *expected]), "url string")
    tld = when(col("id") % 2 == 0, "good").otherwise("evil")
    url = format_string(f"http://site.%s/{'page/' * 60}%d", tld, "id")
    for pages in (rare_pages, rare_pages.union(spark.range(20_000).select(url))):
        classified = classify_urls(pages, rules).where(isnull("rule"))
        assert dict(classified.select("url", "verdict").collect()) == expected


def test_holdout_predictions_are_accurate_and_calibrated(spark):
    train, test = (
        create_df(spark, generate_labelled_urls(seed, 10_000), "url string, label int")
        for seed in (1, 2)
    )
    model = UrlModel.fit(train.withColumn("rejected", col("label") == 1))
    scored = model.score(test).toArrow().to_pandas()
    blocked = scored.block_probability > 0.5
    assert (blocked == scored.label).mean() > 0.86
    for _, group in scored.groupby(blocked):
        assert group.block_probability.mean() == pytest.approx(
            group.label.mean(), abs=0.05
        )

    overridden = (
        classify_urls(test, [UrlRule("allow", "test", "/x")], model)
        .toArrow()
        .to_pandas()
    )
    assert set(overridden.verdict[overridden.path == "/x"]) == {"allow"}
    assert list(overridden.block_probability) == list(scored.block_probability)


def test_falls_back_to_model_when_no_rule_matches(spark):
    matched_urls = [
        f"http://{w}.{suffix}"
        for w in generate_words(3, 200)
        for suffix in ("com/docs/page", "net/es/casino")
    ]
    unmatched_urls = [
        "http://x.org/docs/page",
        "http://x.org/es/casino",
        "http://x.org/" + "casino" * 50_000,
    ]
    urls = [*matched_urls, *unmatched_urls, None, None, ""]
    pages = create_df(
        spark,
        [(url, "x", "y") for url in urls],
        "url string, host string, rejected string",
    )
    classified = classify_urls(pages, URL_RULES).collect()
    verdicts = {row.url: row.verdict for row in classified}
    assert [verdicts[url] for url in unmatched_urls] == ["allow", "block", "block"]
    assert verdicts[None] == verdicts[""] in ("allow", "block")
    assert [row.rejected for row in classified] == ["y"] * len(urls)


def test_model_defaults_to_allow_without_examples_of_both_classes(spark):
    pages = create_df(
        spark, [("http://a.net/es/",), ("http://a.net/de/",)], "url string"
    )
    assert [row.verdict for row in classify_urls(pages, URL_RULES).collect()] == [
        "block",
        "allow",
    ]
    assert classify_urls(pages.limit(0), URL_RULES).isEmpty()
