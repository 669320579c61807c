"""Batched topic fitting produces the same model as Spark's LDA. All test documents are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.sql.functions import array, col, spark_partition_id

from tramfolio.papers import topic_fitting
from tramfolio.papers.topic_fitting import fit_topics
from tramfolio.papers.topics import paper_topics
from tramfolio.sources.tables import Table


@pytest.mark.parametrize(
    "lengths", [[3, 0], [0, 1, 5, 30, 200] * 120], ids=["two", "many"]
)
def test_batched_fit_matches_spark_lda(spark, lengths):
    rng, weights = Random(1), np.linspace(0.1, 1, 256)
    token_rows = [
        ([f"w{i % 3}-{rng.randrange(150)}" for _ in range(length)],)
        for i, length in enumerate(lengths)
    ]
    hashing_tf = HashingTF(
        numFeatures=256, binary=True, inputCol="tokens", outputCol="hashed"
    )
    docs_df = hashing_tf.transform(
        spark.createDataFrame(token_rows, "tokens array<string>").coalesce(2)
    )
    docs_df = ElementwiseProduct(
        scalingVec=weights, inputCol="hashed", outputCol="features"
    ).transform(docs_df)
    priors = {
        "docConcentration": [0.8],
        "topicConcentration": 0.02,
        "optimizeDocConcentration": False,
    }
    lda = LDA(k=4, maxIter=6, subsamplingRate=1.0, learningOffset=1.0, seed=7, **priors)

    models = fit_topics(lda, docs_df, "hashed", weights), lda.fit(docs_df)
    np.testing.assert_allclose(
        *(model.topicsMatrix().toArray() for model in models), rtol=1e-8
    )
    distributions = (
        [row.topicDistribution.toArray() for row in model.transform(docs_df).collect()]
        for model in models
    )
    np.testing.assert_allclose(*distributions, rtol=1e-8)


def test_paper_topics_uses_batched_fit_and_saves_loadable_model(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(LDA, "fit", lambda *_: pytest.fail("fitted paper by paper"))
    papers_df = spark.createDataFrame(
        [("a", "lattice signal"), ("b", "gradient")], "arxiv_id string, abstract string"
    )
    table = Table(spark, str(tmp_path))
    fitted_row = (
        paper_topics(papers_df, table, topics=2, steps=2)
        .filter("arxiv_id = 'b'")
        .first()
    )
    loaded_model = PipelineModel.load(f"{table.latest_folder()}/model")
    predicted_row = loaded_model.transform(
        spark.createDataFrame([(["gradient"],)], "tokens array<string>")
    ).first()
    assert list(predicted_row.topicDistribution) == pytest.approx(fitted_row.topic_mix)


def test_single_partition_input_is_repartitioned_evenly_across_cores(
    spark, monkeypatch
):
    partition_sizes = []
    original = topic_fitting._summed_evidence

    def record_partition_sizes(batch_df, shared):
        counts_df = (
            batch_df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        partition_sizes.extend(row["count"] for row in counts_df.collect())
        return original(batch_df, shared)

    monkeypatch.setattr(topic_fitting, "_summed_evidence", record_partition_sizes)
    num_cores = spark.sparkContext.defaultParallelism
    tokens_df = spark.range(500 * num_cores, numPartitions=1).select(
        array(col("id").cast("string")).alias("tokens")
    )
    docs_df = HashingTF(
        numFeatures=16, binary=True, inputCol="tokens", outputCol="hashed"
    ).transform(tokens_df)
    lda = LDA(
        k=2,
        maxIter=1,
        subsamplingRate=1.0,
        seed=7,
        docConcentration=[0.8],
        topicConcentration=0.02,
    )
    fit_topics(lda, docs_df, "hashed", np.ones(16))
    assert len(partition_sizes) == num_cores
    assert max(partition_sizes) < 1.5 * min(partition_sizes)
