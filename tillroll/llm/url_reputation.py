"""Filter URLs by explicit allow/block rules, falling back to an empirical-Bayes reputation score for their hosts.

The share of good pages on a host is modelled with a beta prior centred on that of its registered domain, the
domain's on its public suffix, and the suffix's on the whole crawl. The prior strength at each level is estimated
from the labelled pages. A host with few labels is therefore shrunk towards its parent's estimate, while one with
many is scored mostly on its own data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    substring_index,
    when,
)

from tillroll.functions.columns import or_zero, record
from tillroll.llm.expressions import ascii_lower, null_to_empty
from tillroll.llm.frames import skew_safe_lookup_join, row_number, checkpoint_to_parquet

ALLOW, BLOCK = "allow", "block"
HOST_HIERARCHY_LEVELS = ("host", "domain", "suffix")

# Common multi-label public suffixes. Any top-level domain also counts as a suffix.
PUBLIC_SUFFIXES = (
    *(
        "ac.jp",
        "ac.uk",
        "co.in",
        "co.jp",
        "co.kr",
        "co.nz",
        "co.uk",
        "co.za",
        "com.ar",
        "com.au",
        "com.br",
        "com.cn",
    ),
    *(
        "com.mx",
        "com.tr",
        "com.tw",
        "edu.au",
        "gov.br",
        "gov.uk",
        "net.au",
        "org.au",
        "org.br",
        "org.uk",
    ),
)

# Prior strength, in pages: the minimum, the maximum, and the default when no two siblings have labels to compare.
WEAKEST_PRIOR = 2.0
STRONGEST_PRIOR = 200.0
UNTESTED_PRIOR = 10.0


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks a host and its subdomains, for the paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule says {ALLOW} or {BLOCK}, not {self.verdict}")

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    min_good_share: float = 0.5,
    confidence: float = 0.95,
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Assign a ``verdict`` to each row of ``pages`` (``page_id``, ``url`` and ``good``, which is null if unlabelled).

    The longest matching ``rule`` applies, with ties broken by list order. If none matches, a page is blocked when
    ``good_share_bound``, the upper credible bound for its host, is below ``min_good_share``; without evidence it is
    allowed. A null URL or one without ``://`` has an empty ``host`` and ``path``, and pages without a host are blocked.
    """
    url = null_to_empty("url")
    host = ascii_lower(regexp_extract(url, "://([^/?#]*)", 1))
    path = regexp_extract(url, "://[^/?#]*([^?#]*)", 1)
    parsed = checkpoint_to_parquet(
        pages.select(
            row_number(), "page_id", host.alias("host"), path.alias("path"), "good"
        ),
        "urls",
    )
    scored = skew_safe_lookup_join(
        parsed,
        compute_host_reputation(parsed, confidence, public_suffixes),
        ["host"],
        spread_by="row",
    )

    matched_rule = when(lit(False), record(rule=lit(""), verdict=lit("")))
    for rule in sorted(rules, key=lambda rule: -len(str(rule))):
        outcome = record(rule=lit(str(rule)), verdict=lit(rule.verdict))
        matched_rule = matched_rule.when(rule.fits(col("host"), col("path")), outcome)
    is_reputable = (col("host") != "") & (col("good_share_bound") >= min_good_share)
    return scored.select(
        "page_id",
        "host",
        "path",
        matched_rule["rule"].alias("rule"),
        coalesce(
            matched_rule["verdict"], when(is_reputable, ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        "good_share",
        "good_share_bound",
    )


def compute_host_reputation(
    page_labels: DataFrame,
    confidence: float = 0.95,
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Compute each host's hierarchy, posterior ``good_share`` and ``good_share_bound`` from ``host`` and ``good``."""
    labelled, good = col("labelled"), col("good")
    host_counts = page_labels.groupBy("host").agg(
        count("good").cast("double").alias("labelled"),
        count_if("good").cast("double").alias("good"),
    )
    label_counts = host_counts.withColumns(
        _parse_host_hierarchy(col("host"), public_suffixes)
    )
    levels = []
    for index, level in enumerate(HOST_HIERARCHY_LEVELS):
        label_counts = checkpoint_to_parquet(label_counts, f"{level}-evidence")
        ancestors = HOST_HIERARCHY_LEVELS[index + 1 :]
        strength = _estimate_prior_strength(label_counts, ancestors)
        levels.append((level, label_counts, strength))
        # Pages within a child are correlated, so scale counts to their effective sample size before rolling up.
        weight = (strength + 1) / (strength + labelled)
        label_counts = label_counts.groupBy(*ancestors).agg(
            or_zero(F.sum(weight * labelled)).alias("labelled"),
            or_zero(F.sum(weight * good)).alias("good"),
        )

    global_prior = label_counts.select((good + 1) / (labelled + 2)).first()[0]
    priors = None
    for level, label_counts, strength in reversed(levels):
        if priors is None:
            with_prior = label_counts.withColumn("prior", lit(global_prior))
        else:
            with_prior = skew_safe_lookup_join(
                label_counts, priors, priors.columns[:1], spread_by=level
            )
        alpha = strength * col("prior") + good
        beta = strength * (1 - col("prior")) + labelled - good
        priors = with_prior.select(level, (alpha / (alpha + beta)).alias("prior"))
    return with_prior.select(
        *HOST_HIERARCHY_LEVELS,
        F.round(alpha / (alpha + beta), 6).alias("good_share"),
        F.round(beta_quantile(alpha, beta, confidence), 6).alias("good_share_bound"),
    )


def beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Estimate an upper quantile of the beta distribution using Paulson's cube-root approximation.

    Shape parameters are clamped to at least 1. The error is about 0.01 at that bound, and falls quickly as they grow.
    """
    if not 0.5 <= probability <= 0.99:
        raise ValueError("the approximation holds for probabilities from 0.5 to 0.99")
    z = NormalDist().inv_cdf(probability)
    alpha = greatest(alpha, lit(1.0))
    beta = greatest(beta, lit(1.0))
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    spread = sqrt((1 - a) ** 2 * b + (1 - b) ** 2 * a - a * b * z**2)
    odds = (
        alpha
        / beta
        * (((1 - a) * (1 - b) + z * spread) / ((1 - b) ** 2 - b * z**2)) ** 3
    )
    return 1 - 1 / (1 + odds)


def _parse_host_hierarchy(
    host: Column, public_suffixes: Sequence[str]
) -> dict[str, Column]:
    """Extract the registered domain and public suffix, ignoring userinfo and port. An IP address is its own domain."""
    hostname = regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")
    is_ip_address = hostname.rlike(r"^([0-9.]*|\[.*\])\z")
    domain = when(is_ip_address, hostname)
    suffix = when(is_ip_address, "")
    for num_labels in sorted(
        {public_suffix.count(".") + 1 for public_suffix in public_suffixes},
        reverse=True,
    ):
        candidate_suffix = substring_index(hostname, ".", -num_labels)
        is_public_suffix = candidate_suffix.isin(*public_suffixes)
        domain = domain.when(
            is_public_suffix, substring_index(hostname, ".", -num_labels - 1)
        )
        suffix = suffix.when(is_public_suffix, candidate_suffix)
    return {
        "domain": domain.otherwise(substring_index(hostname, ".", -2)),
        "suffix": suffix.otherwise(substring_index(hostname, ".", -1)),
    }


def _estimate_prior_strength(
    label_counts: DataFrame, parent_columns: Sequence[str]
) -> float:
    """Estimate the beta-binomial concentration from the overdispersion among siblings, by the method of moments."""
    labelled, good = col("labelled"), col("good")
    num_pages, dof = F.sum(labelled), count("*") - 1
    share = F.sum(good) / num_pages
    variance = share * (1 - share)
    by_parent = label_counts.filter(labelled > 0).groupBy(*parent_columns)
    excess, max_excess = (
        by_parent.agg(
            (
                F.sum(good * good / labelled)
                - num_pages * share * share
                - variance * dof
            ).alias("excess"),
            (
                variance * (num_pages - F.sum(labelled * labelled) / num_pages - dof)
            ).alias("possible"),
        )
        .agg(or_zero(F.sum("excess")), or_zero(F.round(F.sum("possible"), 6)))
        .first()
    )
    if max_excess <= 0:
        return UNTESTED_PRIOR
    return (
        min(max(max_excess / excess - 1, WEAKEST_PRIOR), STRONGEST_PRIOR)
        if excess > 0
        else STRONGEST_PRIOR
    )
