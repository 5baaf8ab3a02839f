"""Turn raw documents into training shards.

Removes toxic, near-duplicate and benchmark-contaminated documents, then resamples the rest to the
target source weights and assigns them to shards. Each stage's output is materialized as Parquet
in the shared directory, where the next stage reads it.

Every stage processes texts of any length without truncation, passes extra columns through
regardless of their names, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from gaugemill.llm.decontamination import drop_contaminated
from gaugemill.llm.frames import materialize
from gaugemill.llm.mixing import mix_sources, compute_source_rates
from gaugemill.llm.plans import read_documents, read_labels
from gaugemill.llm.sharding import assign_shards_by_text
from gaugemill.llm.simhash import drop_near_duplicates
from gaugemill.llm.toxicity import fit_toxicity_model
from gaugemill.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a weakly supervised classifier anchored by ``labels``.

    Classification depends only on the text, so duplicate rows get the same result. Null or empty
    text is treated as having no abusive content. A score of exactly 0.5 counts as toxic.
    """
    return fit_toxicity_model(docs, read_labels(spark, sf_dir, "toxic")).drop_toxic(
        docs
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents within a SimHash Hamming distance of 2, keeping each group's lowest id.

    Null and blank texts form one group. Null ids sort last, ties on id are broken by a hash, and
    exact duplicate rows collapse to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with any item in ``benchmark``.

    Matching depends only on the text, so duplicate rows get the same result. Null and empty texts
    are kept.
    """
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Upsampled copies keep their id. A null source is treated as its own source, and null and empty
    texts are sampled normally. Sampling is seeded by the id, falling back to the text, so
    duplicate rows get the same number of copies.
    """
    return mix_sources(docs, compute_source_rates(docs, exponent=0.5), details=False)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard``, out of 16 with equal row counts, and a ``slot`` within it.

    Existing columns with those names are overwritten. Identical texts are co-located as capacity
    allows, with null treated as empty text. Duplicate rows and rows with a null id each get their
    own slot; ties are broken by a hash.
    """
    return assign_shards_by_text(docs, shards=16)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in a data directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
