"""Reports that run the corpus operators with production settings on a directory of tables.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``source``) and, for the URL filter,
``pages.parquet`` (``page_id``, ``url``) and ``labels.parquet`` (``doc_id``, ``quality``, ``toxic``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    every,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    transform,
)

from tillroll.llm.exact_dedup import find_exact_duplicates
from tillroll.llm.expressions import null_to_empty, split_words
from tillroll.llm.frames import skew_safe_lookup_join
from tillroll.llm.jaccard_join import JaccardJoin
from tillroll.llm.license_scan import scan_licenses
from tillroll.llm.line_quality import assess_quality
from tillroll.llm.mixing import MixConfig, plan_mix
from tillroll.llm.packing import pack_segments
from tillroll.llm.personal_data import (
    CANDIDATE_DETECTOR,
    SEED_DETECTORS,
    find_personal_data,
)
from tillroll.llm.sharding import (
    assign_shards,
    make_equal_weight_shards,
    get_shard_for_key,
)
from tillroll.llm.substring_dedup import remove_repeated_passages
from tillroll.llm.tokenizing import TokenizerConfig, tokenize_into_segments
from tillroll.llm.url_reputation import ALLOW, BLOCK, UrlRule, classify_urls

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
MIX_CONFIG = MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)
SHARD_COUNT = 8
CONTEXT_WINDOW = 2048
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, sf_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to host reputation.

    Pages are joined to labels on the document ID at the end of the URL path. A page is good if it is high quality and
    not toxic. Pages with no ID or label are still classified, but do not contribute to host reputation.
    """
    doc_id = regexp_extract(
        "url", r"^[^?#]*[^/]/([0-9]+)(?:/|\.html?)?(?:[?#]|\z)", 1
    ).try_cast("bigint")
    pages = read_table(spark, sf_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    is_good = (col("quality") == 1) & (col("toxic") == 0)
    labels = (
        read_table(spark, sf_dir, "labels")
        .groupBy("doc_id")
        .agg(every(is_good).alias("good"))
    )
    return classify_urls(
        skew_safe_lookup_join(pages, labels, ["doc_id"], "left", spread_by="page_id"),
        URL_RULES,
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, the fraction removed by line rules, and whether it is kept."""
    return assess_quality(read_table(spark, sf_dir)).drop("cleaned_text")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes."""
    return scan_licenses(read_table(spark, sf_dir))


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, at 85% Jaccard similarity on four-word shingles."""
    return (
        JaccardJoin(shingle_words=4, min_percent=85)
        .groups(read_table(spark, sf_dir))
        .drop("identity")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_mix(read_table(spark, sf_dir), MIX_CONFIG).drop("identity")


def passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words removed per document as 13-word repeats of earlier documents, and hash the remaining words."""
    deduplicated = remove_repeated_passages(read_table(spark, sf_dir), window=13)
    return deduplicated.withColumn(
        "kept_sha256", sha2(array_join(split_words("text"), " "), 256)
    ).drop("text")


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, sf_dir)).drop("identity")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII counts, a hash of its seed spans, and all spans formatted as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", *(span[field] for field in fields))
            ),
            ",",
        )

    return find_personal_data(read_table(spark, sf_dir)).select(
        "doc_id",
        *(
            size(filter_spans(detector.name)).cast("bigint").alias(f"n_{detector.name}")
            for detector in SEED_DETECTORS
        ),
        sha2(
            format_spans(filter_spans(*(detector.name for detector in SEED_DETECTORS))),
            256,
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans(CANDIDATE_DETECTOR.name))
        .cast("bigint")
        .alias("n_discovered"),
    )


def shard_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot among eight equal-weight shards, and its shard if a ninth were added."""
    text_bytes = null_to_empty("text").cast("binary")
    records = read_table(spark, sf_dir).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = get_shard_for_key(
        col("doc_id"), make_equal_weight_shards(SHARD_COUNT + 1)
    )
    return assign_shards(records, make_equal_weight_shards(SHARD_COUNT)).withColumn(
        "grown_shard", shard_after_resize
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    return packing_layout(read_table(spark, sf_dir))


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 2048-token sequences, replacing each segment's token IDs with a checksum.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    config = TokenizerConfig(
        os.path.join(resolved_dir, TOKENIZER_FILE), end_id=1, word_by_word=True
    )
    segments = tokenize_into_segments(docs, config, CONTEXT_WINDOW)
    with_checksums = segments.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_segments(with_checksums, CONTEXT_WINDOW)


REPORTS = (
    url_verdicts,
    document_quality,
    document_licenses,
    personal_data_spans,
    exact_copy_groups,
    near_copy_groups,
    passages_removed,
    source_mix,
    shard_assignment,
    packed_pieces,
)
