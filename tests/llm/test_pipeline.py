import random

from pyspark.sql import functions as F

import corpus_pipeline
from tributary.llm import pairwise_quality
from tributary.llm.jobs import HELD_OUT


def test_every_stage_takes_odd_documents(spark, odd_docs, no_docs, tmp_path):
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(0, 100, 3)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    for docs in (odd_docs, no_docs):
        n = docs.count()
        for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
            out = stage(spark, docs, str(tmp_path))
            if k < len(corpus_pipeline.STAGES) - 1:
                assert out.schema.names == docs.schema.names
                assert out.count() <= n
            elif n:
                assert out.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_pipeline_on_the_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, data_dir)
    assert 0.6 * docs.count() < packed.select("doc_id").distinct().count() < docs.count()
    fill = packed.agg(F.sum("length") / F.countDistinct("sequence_id") / 1024).first()[0]
    assert fill > 0.95


def test_clean_documents_without_an_id_or_with_a_shared_one_stay(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    good = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1 AND toxic = 0")
    words = docs.join(good, "doc_id").where("n_chars > 2000").orderBy("doc_id").first().text.split()
    rng = random.Random(4)
    texts = [" ".join(rng.sample(words, len(words))) for _ in range(4)]
    added = spark.createDataFrame([(i, t, "en", None, len(t)) for i, t in zip([None, None, 10**9, 10**9], texts)],
                                  docs.schema)
    kept = docs.unionByName(added)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, data_dir).localCheckpoint()
        assert kept.where(F.col("text").isin(texts)).count() == len(texts), name


def test_classifier_stage_learns_from_all_labels_in_use(spark, monkeypatch, tmp_path):
    # Made-up documents: every seventh is noise.
    docs = spark.range(27_000).selectExpr("id AS doc_id", "repeat(if(id % 7 = 0, '## ', 'word '), 12 + int(id % 5)) AS text", "'x' AS source")
    labels = docs.selectExpr("doc_id", "int(doc_id % 7 <> 0) AS quality")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    learned = []
    weigh = pairwise_quality.preference_weights
    monkeypatch.setattr(pairwise_quality, "preference_weights", lambda known: learned.append(known.count()) or weigh(known))
    kept = corpus_pipeline.apply_quality_classifier(spark, docs, str(tmp_path))
    assert learned == [labels.where(f"NOT {HELD_OUT}").count()] and learned[0] > 20_000
    assert kept.count() == labels.where("quality = 1").count()
