"""Topic modelling of abstracts with latent Dirichlet allocation (LDA), for browsing beyond the fixed categories."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    explode,
    get,
    lit,
    posexplode,
    size,
    struct,
    unwrap_udt,
    when,
)

from tramfolio.functions.keywords import content_tokens
from tramfolio.operators.joins import join_lookup
from tramfolio.operators.projection import evaluate_once
from tramfolio.papers.topic_fitting import fit_topics
from tramfolio.session import get_shuffle_partitions
from tramfolio.sources.scratch import materialize
from tramfolio.sources.tables import Table

_RESULT_SCHEMA = "arxiv_id string, topic_mix array<double>, main_topic int, topic_words array<string>"
_TOP_WORDS_PER_TOPIC = 8

# A word with this document frequency gets half weight, since more common words say progressively less about a topic.
_COMMON_WORD_SHARE = 0.2

# Use a smoother document prior than Spark's default, which leaves short documents stuck in their random initial topics.
_PRIORS = {
    "docConcentration": [0.8],
    "topicConcentration": 0.02,
    "optimizeDocConcentration": False,
}


def paper_topics(
    papers_df: DataFrame,
    model_table: Table,
    topics: int = 24,
    num_features: int = 1 << 14,
    steps: int = 20,
    seed: int = 7,
) -> DataFrame:
    """Fit and save an LDA model; return each paper's ``topic_mix``, zero-based ``main_topic`` and its ``topic_words``.

    Words are hashed into ``num_features`` buckets, which fixes the model size without dropping any word. Each of the
    ``steps`` iterations samples as many papers as the corpus holds. Term frequencies are binary, since repeating a word
    says little about a paper's field. A paper without tokens gets a uniform mixture and a null main topic.
    """
    spark = papers_df.sparkSession
    abstracts_df = papers_df.select("arxiv_id", "abstract").repartition(
        get_shuffle_partitions(spark), "arxiv_id"
    )
    tokens_df = materialize(
        abstracts_df.select(
            "arxiv_id", content_tokens(col("abstract")).alias("tokens")
        ),
        "tokens",
    )
    if tokens_df.filter(size("tokens") > 0).isEmpty():
        uniform_df = tokens_df.select(
            "arxiv_id", array_repeat(lit(1 / topics), topics).alias("topic_mix")
        )
        return spark.createDataFrame([], _RESULT_SCHEMA).unionByName(
            uniform_df, allowMissingColumns=True
        )

    hashing_tf = HashingTF(
        numFeatures=num_features, binary=True, inputCol="tokens", outputCol="hashed"
    )
    vocabulary_df = materialize(_build_vocabulary(tokens_df, hashing_tf), "vocabulary")
    weights = _compute_feature_weights(vocabulary_df, num_features, tokens_df.count())
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol="hashed", outputCol="features"
    )
    lda = LDA(
        k=topics,
        maxIter=steps,
        subsamplingRate=1.0,
        learningOffset=1.0,
        seed=seed,
        **_PRIORS,
    )
    lda_model = fit_topics(lda, hashing_tf.transform(tokens_df), "hashed", weights)
    pipeline = PipelineModel([hashing_tf, scaler, lda_model])

    top_terms_df = lda_model.describeTopics(_TOP_WORDS_PER_TOPIC).select(
        "topic", posexplode("termIndices").alias("rank", "feature")
    )
    topic_words = [[] for _ in range(topics)]
    for row in (
        join_lookup(top_terms_df, vocabulary_df, ["feature"]).orderBy("rank").collect()
    ):
        topic_words[row.topic].append(row.word)
    with model_table.commit(replace=True) as commit:
        pipeline.save(f"{commit.folder}/model")

    repartitioned_df = tokens_df.repartition(
        spark.sparkContext.defaultParallelism, "arxiv_id"
    )
    mixtures_df = evaluate_once(
        pipeline.transform(repartitioned_df),
        mix=vector_to_array(col("topicDistribution")),
    )
    has_words = array_max("mix") > 0
    main_topic = when(has_words, array_position("mix", array_max("mix")) - 1).cast(
        "int"
    )
    return mixtures_df.select(
        "arxiv_id",
        when(has_words, col("mix"))
        .otherwise(array_repeat(lit(1 / topics), topics))
        .alias("topic_mix"),
        main_topic.alias("main_topic"),
        coalesce(get(lit(topic_words), main_topic), array()).alias("topic_words"),
    )


def _build_vocabulary(tokens_df: DataFrame, hashing_tf: HashingTF) -> DataFrame:
    """Map each used ``feature`` to its ``word`` with the highest document frequency, given in ``papers``."""
    doc_freq_df = (
        tokens_df.select(explode(array_distinct("tokens")).alias("word"))
        .groupBy("word")
        .count()
    )
    hashed_df = hashing_tf.transform(doc_freq_df.withColumn("tokens", array("word")))
    return hashed_df.groupBy(unwrap_udt("hashed")["indices"][0].alias("feature")).agg(
        F.max(struct("count", "word"))["word"].alias("word"),
        F.max("count").alias("papers"),
    )


def _compute_feature_weights(
    vocabulary_df: DataFrame, num_features: int, paper_count: int
) -> np.ndarray:
    """Down-weight common features. Smoothing with 100 extra papers keeps words in a small corpus from looking common."""
    doc_freqs = np.zeros(num_features)
    feature_counts = vocabulary_df.select("feature", "papers").toArrow()
    doc_freqs[feature_counts["feature"].to_numpy()] = feature_counts[
        "papers"
    ].to_numpy() / (paper_count + 100)
    return 1 / (1 + (doc_freqs / _COMMON_WORD_SHARE) ** 4)
