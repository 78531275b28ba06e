"""Tests for URL parsing, rule matching and shrinkage of host scores towards domain and suffix priors. All URLs are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from tests.comparing import sort_rows, collect_sorted_rows
from tillroll.llm.queries import URL_RULES, read_table, url_verdicts
from tillroll.llm.url_reputation import (
    _estimate_prior_strength,
    beta_quantile,
    compute_host_reputation,
    classify_urls,
)

PAGES_SCHEMA = "page_id bigint, url string, good boolean"

URL_CASES = {
    "https://WWW.Example.COM/en/A?x=/y#z": (
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://www.b.example.com/en/1": (
        "www.b.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://example.com?to=/en/": ("example.com", "", None, "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "ftp://É.net/fr/x://y/z": ("É.net", "/fr/x://y/z", "net/fr/", "block"),
    "://net/ES/\n": ("net", "/ES/\n", None, "allow"),
    "file:///en/": ("", "/en/", None, "block"),
    "example.com/en/": ("", "", None, "block"),
    "": ("", "", None, "block"),
    None: ("", "", None, "block"),
}


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    rows = [(page_id, url, None) for page_id, url in enumerate(URL_CASES)] + [
        (None, None, None)
    ] * 2
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).withColumns(
        {name: lit("clash") for name in ("host", "row", "rule")}
    )
    expected = sort_rows([(page_id, *URL_CASES[url]) for page_id, url, _ in rows])
    assert (
        collect_sorted_rows(
            classify_urls(pages_df, URL_RULES),
            "page_id",
            "host",
            "path",
            "rule",
            "verdict",
        )
        == expected
    )


# Hosts added to the baseline data, mapped to (good label count, bad label count, expected verdict).
LOW_EVIDENCE_HOSTS = {
    "new.farm.org": (0, 0, "block"),
    "lucky.farm.org": (2, 0, "block"),
    "unlucky.d0.org": (0, 2, "allow"),
    "new.unseen.org": (0, 0, "allow"),
    "new.unseen.junk": (0, 0, "block"),
}
HIGH_EVIDENCE_HOSTS = {
    "honest.farm.org": (60, 10, "allow"),
    "rotten.d0.org": (3, 60, "block"),
}


@pytest.mark.parametrize(
    "probes",
    [LOW_EVIDENCE_HOSTS, HIGH_EVIDENCE_HOSTS],
    ids=["little record", "long record"],
)
@pytest.mark.usefixtures("as_if_huge")
def test_verdict_follows_prior_until_host_has_enough_labels(spark, probes):
    label_counts = {
        f"h{host}.d{domain}.org": (19, 1) for host in range(4) for domain in range(6)
    }
    label_counts |= {
        f"h{host}.d{domain}.junk": (1, 19) for host in range(4) for domain in range(6)
    }
    label_counts |= {f"h{host}.farm.org": (2, 18) for host in range(4)}
    rows = [
        (0, f"https://{host}/", label)
        for host, (good_count, bad_count, *_) in (label_counts | probes).items()
        for label in [True] * good_count + [False] * bad_count + [None]
    ]
    verdicts = (
        classify_urls(spark.createDataFrame(rows, PAGES_SCHEMA))
        .select("host", "verdict")
        .collect()
    )
    assert len(verdicts) == len(rows)
    assert [dict(verdicts)[host] for host in probes] == [
        verdict for _, _, verdict in probes.values()
    ]


def test_extracts_registered_domain_and_suffix(spark):
    expected = [
        ("a.b.example.co.uk", "example.co.uk", "co.uk"),
        ("me@www.example.org.:8080", "example.org", "org"),
        ("10.1.2.3:80", "10.1.2.3", ""),
        ("localhost", "localhost", "localhost"),
    ]
    labels_df = spark.createDataFrame(
        [(host, True) for host, _, _ in expected], "host string, good boolean"
    )
    assert collect_sorted_rows(
        compute_host_reputation(labels_df), "host", "domain", "suffix"
    ) == sort_rows(expected)


def test_recovers_prior_strength_from_simulated_labels(spark):
    rng = np.random.default_rng(1)
    means = np.repeat(rng.uniform(0.3, 0.9, 100), 30)
    label_counts = rng.integers(1, 60, 3000)
    good_counts = rng.binomial(label_counts, rng.beta(12 * means, 12 * (1 - means)))
    rows = [
        (index // 30, float(label_counts[index]), float(good_counts[index]))
        for index in range(3000)
    ]
    evidence_df = spark.createDataFrame(
        rows, "domain int, labelled double, good double"
    )
    assert _estimate_prior_strength(evidence_df, ["domain"]) == pytest.approx(
        12, rel=0.15
    )


def test_beta_quantile_approximates_numerical_quantile(spark):
    shape_params = [(1.0, 1.0), (1.0, 30.0), (2.5, 7.0), (30.0, 1.0), (400.0, 900.0)]
    quantile = beta_quantile(col("alpha"), col("beta"), 0.95)
    bounds_df = spark.createDataFrame(
        shape_params, "alpha double, beta double"
    ).withColumn("bound", quantile)
    grid = np.linspace(0, 1, 100_001)[1:-1]
    for alpha, beta, bound in bounds_df.collect():
        log_density = (alpha - 1) * np.log(grid) + (beta - 1) * np.log1p(-grid)
        cumulative_mass = np.exp(log_density - log_density.max()).cumsum()
        expected = grid[np.searchsorted(cumulative_mass, 0.95 * cumulative_mass[-1])]
        assert bound == pytest.approx(expected, abs=0.01 if alpha + beta < 5 else 0.002)


def test_classifies_every_sample_page_using_real_labels(spark, sample_lake):
    verdicts_df = url_verdicts(spark, sample_lake)
    assert collect_sorted_rows(verdicts_df, "page_id") == collect_sorted_rows(
        read_table(spark, sample_lake, "pages"), "page_id"
    )
    assert 0.6 < verdicts_df.agg(avg("good_share")).first()[0] < 0.9


def test_empty_input_returns_no_verdicts(spark):
    assert classify_urls(spark.createDataFrame([], PAGES_SCHEMA), URL_RULES).isEmpty()
