"""Pipelines that run the corpus operators on a data directory with production settings.

The directory contains ``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels``. Each
classifier excludes one fold of the documents from training and marks it as ``held_out``.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugemill.llm.decontamination import find_contamination
from gaugemill.llm.embedding_dedup import find_near_duplicate_vectors
from gaugemill.llm.html_extraction import extract_main_text
from gaugemill.llm.language_id import fit_language_filters
from gaugemill.llm.line_dedup import dedup_lines
from gaugemill.llm.mixing import mix_sources, compute_source_rates
from gaugemill.llm.quality import fit_quality_model
from gaugemill.llm.sharding import assign_shards, link_exact_duplicates
from gaugemill.llm.simhash import near_duplicate_documents
from gaugemill.llm.toxicity import fit_toxicity_model
from gaugemill.operators.partitions import repartition_small_scan
from gaugemill.sources.tables import read_table

EMBEDDING_GROUPS_SQL = (
    Path(__file__).with_name("embedding_groups.sql").read_text("utf-8")
)
BENCHMARK_OVERLAP_SQL = (
    Path(__file__).with_name("benchmark_overlap.sql").read_text("utf-8")
)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group vectors that share a label and have a cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within three edits of an earlier line in the corpus."""
    return dedup_lines(read_documents(spark, data_dir), max_edits=3)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint documents by three-word shingles and group them within Hamming distance 2."""
    documents = read_documents(spark, data_dir)
    groups = near_duplicate_documents(documents, shingle_words=3, max_bits=2)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    documents = read_documents(spark, data_dir).withColumn(
        "held_out", _in_fold(2, of=4)
    )
    filters = fit_language_filters(documents.filter(~F.col("held_out")))
    return filters.predict(documents).select("doc_id", "held_out", "lang_pred", "score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 16 shards with equal row counts, co-locating exact duplicates."""
    documents = read_documents(spark, data_dir)
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    entries = documents.select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    manifest = assign_shards(entries, link_exact_duplicates(documents), shards=16)
    return manifest.withColumn("grown_shard", F.lit(None).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training on two thirds of the labels."""
    held_out = _in_fold(1, of=3)
    documents = read_documents(spark, data_dir)
    model = fit_quality_model(
        documents, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on all texts and 80% of the labels."""
    held_out = _in_fold(0, of=5)
    documents = read_documents(spark, data_dir)
    model = fit_toxicity_model(
        documents, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, with byte shares proportional to the square root of source size."""
    documents = read_documents(spark, data_dir)
    return mix_sources(documents, compute_source_rates(documents, exponent=0.5))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    documents = read_documents(spark, data_dir)
    contamination = find_contamination(
        documents, read_table(spark, data_dir, "benchmark"), window_words=10
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, partitioned across cores even if it is a single small file."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read one column of the ``labels`` table in the schema the classifiers expect."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
