"""Integration tests that run the corpus plans and pipeline against a data directory."""

import html
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gaugemill.llm import plans
from gaugemill.llm.decontamination import find_contamination
from gaugemill.llm.simhash import fingerprint
from gaugemill.sources.tables import read_table
from tests.comparing import assert_matches_sql, assert_rows

pytestmark = pytest.mark.plans


def test_embedding_groups_match_reference_sql(spark, data_dir):
    groups_df = plans.embedding_groups(spark, data_dir)
    assert_matches_sql(groups_df, plans.EMBEDDING_GROUPS_SQL, data_dir)


def test_benchmark_overlap_matches_reference_sql(spark, data_dir):
    overlap_df = plans.benchmark_overlap(spark, data_dir)
    assert_matches_sql(overlap_df, plans.BENCHMARK_OVERLAP_SQL, data_dir)


def test_page_texts_match_article_content(spark, data_dir):
    expected = []
    for page in read_table(spark, data_dir, "pages").collect():
        article = "".join(re.findall("(?s)<article>(.*)</article>", page.html or ""))
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows(plans.page_texts(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("plan", "table", "truth", "prediction", "least"),
    [
        (plans.document_languages, "documents", "lang", "lang_pred", 0.98),
        (plans.quality_scores, "labels", "quality", "predicted", 0.98),
        (plans.toxicity_scores, "labels", "toxic", "predicted", 0.97),
    ],
)
def test_held_out_accuracy(spark, data_dir, plan, table, truth, prediction, least):
    eval_df = plan(spark, data_dir).join(read_table(spark, data_dir, table), "doc_id")
    is_correct = (F.col(truth) == F.col(prediction)).cast("int")
    assert eval_df.filter("held_out").agg(F.avg(is_correct)).first()[0] >= least


def collect_doc_ids(df):
    return sorted(row.doc_id for row in df.select("doc_id").collect())


def test_remove_toxic_drops_toxic_documents_and_keeps_clean_ones(spark, data_root):
    """Only the largest dataset has enough labels to learn toxic terms in all four languages."""
    dataset_dir = f"{data_root}/sf0.1"
    docs_df = plans.read_documents(spark, dataset_dir)
    retained_ids = set(
        collect_doc_ids(corpus_pipeline.remove_toxic(spark, docs_df, dataset_dir))
    )
    labels_df = read_table(spark, dataset_dir, "labels")
    clean_ids, toxic_ids = (
        set(collect_doc_ids(labels_df.filter(F.col("toxic") == label)))
        for label in (0, 1)
    )
    assert len(clean_ids & retained_ids) >= 0.98 * len(clean_ids)
    assert len(toxic_ids & retained_ids) <= 0.1 * len(toxic_ids)


def test_pipeline_applies_every_stage(spark, data_dir, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, df, input_dir: stage_inputs.append(df) or stage(
            spark, df, input_dir
        )

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    sharded_df = corpus_pipeline.run(spark, data_dir)
    raw_df, non_toxic_df, deduped_df, decontaminated_df, mixed_df = stage_inputs
    assert all(df.dtypes == raw_df.dtypes for df in stage_inputs)

    fingerprints_df = deduped_df.select(fingerprint("text")).distinct()
    assert (
        raw_df.count()
        > non_toxic_df.count()
        > deduped_df.count()
        == fingerprints_df.count()
    )
    overlap_df = find_contamination(
        deduped_df, read_table(spark, data_dir, "benchmark")
    )
    assert (
        collect_doc_ids(deduped_df)
        != collect_doc_ids(decontaminated_df)
        == collect_doc_ids(overlap_df.filter("n_hit = 0"))
    )
    assert set(collect_doc_ids(mixed_df)) < set(collect_doc_ids(decontaminated_df))
    assert mixed_df.count() == pytest.approx(decontaminated_df.count(), rel=0.2)
    assert collect_doc_ids(sharded_df) == collect_doc_ids(mixed_df)
    shard_sizes = [
        row["count"] for row in sharded_df.groupBy("shard").count().collect()
    ]
    assert len(shard_sizes) == 16 and max(shard_sizes) - min(shard_sizes) <= 1
    groups = (
        sharded_df.groupBy("text")
        .agg(F.count("*"), F.count_distinct("shard"))
        .collect()
    )
    assert {
        num_shards
        for _, num_copies, num_shards in groups
        if 1 < num_copies < min(shard_sizes)
    } == {1}
