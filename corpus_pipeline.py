"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables. All but the
last return rows of ``docs`` with their columns unchanged, including any extra columns. Long texts are not
truncated, null and duplicate ids are allowed, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from ridecast.llm.decontamination import drop_contaminated_documents
from ridecast.llm.jobs import assign_cyclic_weights, build_token_file_manifest
from ridecast.llm.mixing import apply_mix, plan_mix
from ridecast.llm.near_duplicates import SimilarityConfig, remove_near_duplicates
from ridecast.llm.quality import filter_by_quality
from ridecast.llm.tables import read_documents, read_table
from ridecast.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates and duplicate rows, keeping the smallest id per group. Texts with no words are kept."""
    return remove_near_duplicates(docs, SimilarityConfig(percent=80))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Texts with no words are kept."""
    return drop_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, preserving ids. Texts with no words are dropped."""
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row to token files and return its location and checksum. Null text yields only the end token."""
    return build_token_file_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
