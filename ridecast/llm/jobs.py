"""Jobs that run each operator with production settings on the ``documents`` table in a directory.

The jobs report results for every document, with digests in place of large outputs.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    get,
    lit,
    octet_length,
    regexp_replace,
    row_number,
    sha2,
    size,
    trim,
)

from ridecast.llm.decontamination import with_benchmark_hits
from ridecast.llm.known_licences import load_built_in_licences
from ridecast.llm.licences import scan_licences
from ridecast.llm.line_templates import drop_boilerplate, find_boilerplate
from ridecast.llm.mixing import plan_mix, compute_word_allocations
from ridecast.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from ridecast.llm.quality import fit_rule_model, with_quality
from ridecast.llm.repeated_spans import remove_repeated_spans
from ridecast.llm.tables import read_documents, read_table
from ridecast.llm.text_signals import with_text_signals
from ridecast.llm.token_counts import chars_within, with_prefix_counts
from ridecast.llm.token_files import read_token_files, write_token_files
from ridecast.llm.tokenizing import read_tokenizer
from ridecast.llm.toxicity import fit_toxicity_model, with_toxicity
from ridecast.session import materialize, create_scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
TOXIC_SCORE = 0.7
DEFAULT_SOURCE_WEIGHTS = (5, 2, 1)


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Huffman-coded token files, then read them back to build a per-document manifest."""
    return build_token_file_manifest(read_documents(spark, data_dir))


def build_token_file_manifest(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write token files to ``path`` or a scratch directory, then decode them into offsets, counts and checksums."""
    spark = docs.sparkSession
    path = path or create_scratch_folder(spark, "tokens").path
    write_token_files(docs, path, read_tokenizer(TOKENIZER_FILE), end_id=0)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines whose template appears in five or more documents."""
    docs = _read_texts(spark, data_dir)
    cleaned = drop_boilerplate(docs, find_boilerplate(docs, min_documents=5))
    n_dropped = size("dropped_lines").cast("long").alias("n_dropped")
    return cleaned.select(
        "doc_id", "n_lines", n_dropped, col("kept_text").alias("text")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, whether it exceeds the context window, and how many characters fit."""
    return with_prefix_counts(
        _read_texts(spark, data_dir), read_tokenizer(TOKENIZER_FILE)
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        chars_within(CONTEXT_TOKENS).cast("long").alias("chars_within_limit"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with ``benchmark``, with a count and digest of the matched items."""
    return with_benchmark_hits(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on ``labels``, holding out one third of the ids, and score every document."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    model = fit_toxicity_model(read_table(spark, data_dir, "documents"), train_labels)
    predicted = (col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    scored = with_toxicity(_read_texts(spark, data_dir), model)
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "n_toxic_sentences"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 35 or more words that repeat in the corpus, and report counts and a digest of the remaining text."""
    normalized_text = trim(
        regexp_replace("kept_text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    kept_sha256 = sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256")
    cleaned = remove_repeated_spans(_read_texts(spark, data_dir), min_words=35)
    return cleaned.select("doc_id", "n_words", "n_removed", kept_sha256)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base counts, its probability of being high quality, and whether it passes the filter."""
    signals = materialize(with_text_signals(_read_texts(spark, data_dir)).drop("text"))
    base_count_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = with_quality(signals, fit_rule_model(signals))
    return scored.select("doc_id", *base_count_cols, "base_failed", "kept", "quality")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the built-in licences, comma-separated, that match each document or one of its paragraphs or lines."""
    matches = scan_licences(
        read_documents(spark, data_dir), load_built_in_licences(spark)
    )
    return matches.withColumn("licences", array_join("licences", ","))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard similarity threshold of 85 percent."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(percent=85)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in a corpus-sized mix weighted by ``assign_cyclic_weights``."""
    weights = assign_cyclic_weights(read_table(spark, data_dir, "documents"))
    return compute_word_allocations(plan_mix(read_documents(spark, data_dir), weights))


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign ``DEFAULT_SOURCE_WEIGHTS`` round-robin to the sources, sorted by code point with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = get(
        lit(list(DEFAULT_SOURCE_WEIGHTS)), source_index % len(DEFAULT_SOURCE_WEIGHTS)
    )
    return docs.select("source").distinct().withColumn("weight", weight)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


JOBS = (
    quality_verdicts,
    toxicity_scores,
    licence_scan,
    line_dedup,
    substring_dedup,
    near_dedup,
    benchmark_overlap,
    source_mix,
    token_counts,
    token_output,
)
