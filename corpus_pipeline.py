"""Pipeline from raw documents to packed training sequences. Follows the edge-case handling of ``tillroll.llm``.

Each stage consumes the full output of the previous one. All stages except the last preserve their input columns.

    spark-submit corpus_pipeline.py TABLES_FOLDER NEW_OUTPUT_FOLDER
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillroll.llm.exact_dedup import drop_exact_duplicates
from tillroll.llm.frames import checkpoint_to_parquet
from tillroll.llm.jaccard_join import JaccardJoin
from tillroll.llm.line_quality import drop_low_quality
from tillroll.llm.mixing import mix_sources
from tillroll.llm.queries import MIX_CONFIG, packing_layout, read_table
from tillroll.session import get_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop documents that are null, too short, too repetitive or lose too much text."""
    cleaned_df = drop_low_quality(docs)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace. Fully identical rows also count as duplicates."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (Jaccard >= 80% on 5-word shingles). All blank texts are kept."""
    return JaccardJoin(shingle_words=5, min_percent=80).drop_near_copies(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times to match the source weights. Upsampled rows keep their original ID."""
    return mix_sources(docs, MIX_CONFIG)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences. A repeated document is packed once per occurrence."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents. Each result is written to the shared folder and read from there."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=run.__doc__)
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the layout of the sequences")
    options = parser.parse_args()
    run(get_session(), options.tables).write.parquet(options.output)
