"""Test URL rules on known cases, and the Markov model against its formula and on unseen hosts.

All URLs are synthetic.
"""

import math
from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest

from simrec.llm import markov, queries
from simrec.llm.url_filter import Rule, apply_rules, filter_urls
from tests.llm.corpus import VOCABULARY, with_conflicting_columns
from tests.support import make_df, collect_sorted

PAGES_SCHEMA = "page_id BIGINT, url STRING"
URL_CASES = {
    None: ("", "", None, None),
    "example.net/en/": ("", "", None, None),
    "://": ("", "", None, None),
    "http://net/": ("net", "/", "net/", "block"),
    "http://example.net": ("example.net", "", None, None),
    "http://magnet/x": ("magnet", "/x", None, None),
    "HTTP://É.EXAMPLE.Net/en/A?q=/de/": (
        "É.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://example.com/de/\n1#x?y": (
        "example.com",
        "/de/\n1",
        "example.com/de/",
        "block",
    ),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, None),
    "http://a.org?next=http://b.org/fr/": ("a.org", "", None, None),
    "x://a.org/fr/://b.net/": ("a.org", "/fr/://b.net/", "org/fr/", "allow"),
}


def make_pages_df(spark, urls):
    return make_df(spark, list(enumerate(urls)), PAGES_SCHEMA)


def test_longest_matching_rule_takes_precedence(spark):
    result_df = apply_rules(
        with_conflicting_columns(make_pages_df(spark, URL_CASES), "host", "rule"),
        queries.URL_RULES,
    )
    rows = result_df.select("url", "host", "path", "rule", "verdict").collect()
    assert {row.url: row[1:] for row in rows} == URL_CASES


def test_likelihoods_match_smoothing_formula():
    rng = Random(1)
    train_texts = ["".join(rng.choices("abé", k=rng.randint(0, 9))) for _ in range(60)]
    transition_counts = defaultdict(Counter)

    def iter_transitions(text: str):
        padded = "$" * markov.MAX_ORDER + text + "$"
        for i in range(markov.MAX_ORDER, len(padded)):
            yield [
                padded[i - order : i] for order in range(markov.MAX_ORDER + 1)
            ], padded[i]

    def log_probability(contexts: list[str], character: str) -> float:
        prob = 1 / markov.ALPHABET_SIZE
        for counts in map(transition_counts.__getitem__, contexts):
            if counts.total() >= markov.MIN_CONTEXT_COUNT:
                prob = (counts[character] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        return math.log(prob)

    for contexts, character in (
        transition for text in train_texts for transition in iter_transitions(text)
    ):
        for context in contexts:
            transition_counts[context][character] += 1
    test_texts = ["", "abab", "zé", "é" * 30]
    model = markov.fit(markov.to_code_points(pa.array(train_texts)))
    (scores,) = markov.mean_log_likelihoods(
        [model], markov.to_code_points(pa.array(test_texts))
    )
    totals = [
        sum(log_probability(*transition) for transition in iter_transitions(text))
        for text in test_texts
    ]
    assert scores == pytest.approx(
        [total / (len(text) + 1) for total, text in zip(totals, test_texts)]
    )


def test_blocks_unlisted_hosts_similar_to_blocklisted_hosts(spark):
    rng = Random(2)

    def make_spam_url(domain: str) -> str:
        return f"http://win{rng.randint(100, 999)}-cash.{domain}/go/{rng.getrandbits(40):x}"

    def make_benign_url() -> str:
        return "http://{}.example/{}/{}".format(*rng.choices(VOCABULARY, k=3))

    unlisted_urls = [make_spam_url("example") for _ in range(2)]
    edge_case_urls = [None, "", "no scheme", "http://a.example/" + "kalomi/" * 100_000]
    urls = [*unlisted_urls, *(make_spam_url("invalid") for _ in range(300))]
    urls += [*(make_benign_url() for _ in range(600)), *edge_case_urls]
    verdicts_df = filter_urls(
        with_conflicting_columns(make_pages_df(spark, urls), "verdict"),
        [Rule("block", "invalid")],
    )
    rows = sorted(verdicts_df.collect())
    assert [row.verdict for row in rows] == ["block"] * 302 + ["allow"] * 604
    assert rows[0].rule is None and all(0 <= row.block_probability <= 1 for row in rows)


def test_blocks_nothing_without_blocked_training_examples(spark):
    verdicts_df = filter_urls(
        make_df(spark, [(None, "http://a.example/")] * 2, PAGES_SCHEMA), []
    )
    assert collect_sorted(verdicts_df.select("verdict")) == [("allow",)] * 2
    assert filter_urls(make_pages_df(spark, []), queries.URL_RULES).isEmpty()


def test_query_allows_most_pages_without_matching_rule(spark, medium_data):
    rows = queries.url_verdicts(spark, medium_data).collect()
    assert len(rows) == queries.read(spark, medium_data, "pages").count()
    unmatched_counts = Counter(row.verdict for row in rows if row.rule is None)
    assert 0 < unmatched_counts["block"] < 0.15 * unmatched_counts.total()
