"""Vectorised training of online latent Dirichlet allocation (LDA).

``LDA.fit`` spends nearly all its time inferring topics one document at a time. Here each task processes hundreds at
once in NumPy. The algorithm and random sampling are identical, so a given seed produces the same model either way.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.mllib.common import _py2java
from pyspark.mllib.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    first,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    unwrap_udt,
)

from tramfolio.workers import distribute_library

# Initial values are sampled from a gamma distribution with this shape and mean 1.
_INIT_GAMMA_SHAPE = 100.0

# A document has converged when the mean absolute change in its topic counts is at most this value.
_CONVERGENCE_TOLERANCE = 1e-3

_WORDS_PER_BLOCK = 1 << 13


def fit_topics(
    allocation: LDA, docs_df: DataFrame, features_col: str, weights: np.ndarray
) -> LocalLDAModel:
    """Fit the same model as ``allocation.fit`` with fixed priors, on sparse binary vectors scaled by ``weights``."""
    spark = docs_df.sparkSession
    num_topics = allocation.getK()
    distribute_library(spark)
    prior = np.resize(allocation.getDocConcentration(), num_topics)
    rng = spark._jvm.java.util.Random(allocation.getSeed())
    topic_word_counts = _draw_initial_values(
        spark, rng.nextLong(), num_topics * len(weights)
    ).reshape(num_topics, -1)
    words_df = docs_df.select(
        monotonically_increasing_id().alias("text"),
        unwrap_udt(features_col)["indices"].alias("words"),
    )
    with ExitStack() as cleanup:
        words_df = words_df.withColumn("part", spark_partition_id()).persist()
        cleanup.callback(words_df.unpersist)
        samples, init_seeds = [], []
        for _ in range(allocation.getMaxIter()):
            sample_df = words_df.select("text").sample(
                True, allocation.getSubsamplingRate(), rng.nextLong()
            )
            if not sample_df.isEmpty():
                samples.append(sample_df)
                init_seeds.append(rng.nextLong())
        partition_ids = range(words_df.rdd.getNumPartitions())
        balanced_df = _sample_and_repartition(words_df, samples).persist()
        cleanup.callback(balanced_df.unpersist)
        for step, seed in enumerate(init_seeds):
            sample_df = balanced_df.select(
                "words", "part", col(f"copies_{step}").alias("copies")
            ).filter("copies > 0")
            init_counts = np.stack(
                [
                    _draw_initial_values(spark, seed + partition_id, num_topics)
                    for partition_id in partition_ids
                ]
            )
            exp_elog_beta = _exp_digamma(topic_word_counts) / _exp_digamma(
                topic_word_counts.sum(axis=1, keepdims=True)
            )
            broadcast_params = spark.sparkContext.broadcast(
                (exp_elog_beta.T.copy(), weights, prior, init_counts)
            )
            sufficient_stats = (
                _summed_evidence(sample_df, broadcast_params)
                * exp_elog_beta
                / allocation.getSubsamplingRate()
            )
            broadcast_params.destroy()
            if sufficient_stats.any():
                learning_rate = (
                    allocation.getLearningOffset() + step + 1
                ) ** -allocation.getLearningDecay()
                topic_word_counts = (
                    1 - learning_rate
                ) * topic_word_counts + learning_rate * (
                    sufficient_stats + allocation.getTopicConcentration()
                )
    return _to_lda_model(spark, allocation, topic_word_counts, prior)


def _sample_and_repartition(words: DataFrame, draws: Sequence[DataFrame]) -> DataFrame:
    """Repartition documents evenly across cores, adding each step's sample count as ``copies_<step>``.

    Sampling depends on the input partitioning, but keeping it would make every step wait for the largest partition.
    """
    tagged_samples = [
        sample_df.withColumn("step", lit(step)) for step, sample_df in enumerate(draws)
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_samples, words
    )
    count_aggs = [
        count_if(col("step") == step).alias(f"copies_{step}")
        for step in range(len(draws))
    ]
    doc_aggs = [first(name, ignorenulls=True).alias(name) for name in ("words", "part")]
    num_cores = words.sparkSession.sparkContext.defaultParallelism
    return (
        combined_df.repartition(num_cores, "text")
        .groupBy("text")
        .agg(*doc_aggs, *count_aggs)
    )


def _summed_evidence(drawn: DataFrame, shared: Broadcast) -> np.ndarray:
    """Sum the topic-word statistics over all sampled documents. Each task emits one partial sum per topic."""

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        exp_elog_beta, weights, prior, init_counts = shared.value
        stats, task_id = np.zeros(exp_elog_beta.shape[::-1]), None
        for batch in batches:
            task_id, partition_ids, sample_counts = (
                TaskContext.get().partitionId(),
                batch["part"].to_numpy(),
                batch["copies"].to_numpy(),
            )
            for doc_indices, word_ids, mask in _iter_padded_blocks(batch["words"]):
                word_topics = exp_elog_beta[word_ids]
                word_weights = weights[word_ids] * mask
                mixtures = _infer_topic_mixtures(
                    word_topics,
                    word_weights,
                    prior,
                    init_counts[partition_ids[doc_indices]],
                )
                ratios = (
                    _observed_to_expected_ratios(word_topics, word_weights, mixtures)
                    * sample_counts[doc_indices, None]
                )
                for topic_stats, topic_weights in zip(stats, mixtures.T):
                    np.add.at(
                        topic_stats,
                        word_ids.ravel(),
                        (ratios * topic_weights[:, None]).ravel(),
                    )
        if task_id is not None:
            rows = [
                {"topic": topic, "task": task_id, "values": row.tobytes()}
                for topic, row in enumerate(stats)
            ]
            yield pa.RecordBatch.from_pylist(rows)

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(partial_sum.as_py())
            for partial_sum in partial_sums.sort_by("task")["values"]
        )
        return pa.table(
            {"topic": partial_sums["topic"][:1], "values": [total.tobytes()]}
        )

    partial_sums_df = drawn.mapInArrow(
        compute_partition_stats, "topic bigint, task bigint, values binary"
    )
    totals = (
        partial_sums_df.groupBy("topic")
        .applyInArrow(merge_partial_sums, "topic bigint, values binary")
        .collect()
    )
    return np.stack([np.frombuffer(values) for _, values in sorted(totals)])


def _iter_padded_blocks(
    docs: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of similar-length documents as (document indices, padded word ids, non-padding mask)."""
    offsets = docs.offsets.to_numpy()
    word_ids = docs.values.to_numpy().astype(np.intp)
    lengths = np.diff(offsets)
    remaining = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    while len(remaining):
        positions = np.arange(lengths[remaining[0]])
        doc_indices, remaining = np.split(
            remaining, [_WORDS_PER_BLOCK // len(positions) + 1]
        )
        mask = positions < lengths[doc_indices, None]
        yield doc_indices, word_ids[offsets[doc_indices, None] + positions * mask], mask


def _infer_topic_mixtures(
    word_topics: np.ndarray,
    word_weights: np.ndarray,
    prior: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Return each document's unnormalised topic mixture from the iteration in which that document converges."""
    doc_indices, is_active = np.arange(len(word_weights)), np.ones(
        len(word_weights), bool
    )
    mixtures = _exp_digamma(counts)
    converged_mixtures = np.empty_like(counts)
    while len(doc_indices):
        prev_counts = counts
        counts = (
            mixtures
            * (
                _observed_to_expected_ratios(word_topics, word_weights, mixtures)[
                    :, None, :
                ]
                @ word_topics
            )[:, 0]
            + prior
        )
        mixtures = _exp_digamma(counts)
        exceeds_tolerance = np.abs(counts - prev_counts).sum(
            axis=1
        ) > _CONVERGENCE_TOLERANCE * len(prior)
        newly_converged = is_active & ~exceeds_tolerance
        converged_mixtures[doc_indices[newly_converged]] = mixtures[newly_converged]
        is_active &= exceeds_tolerance
        # Dropping converged documents copies the remaining ones, so it only pays off once enough have converged.
        if np.count_nonzero(is_active) < 0.7 * len(doc_indices):
            state = (
                doc_indices,
                is_active,
                word_topics,
                word_weights,
                counts,
                mixtures,
            )
            doc_indices, is_active, word_topics, word_weights, counts, mixtures = [
                array[is_active] for array in state
            ]
    return converged_mixtures


def _observed_to_expected_ratios(
    word_topics: np.ndarray, word_weights: np.ndarray, mixtures: np.ndarray
) -> np.ndarray:
    """Divide each word's observed weight by its expected weight under the document's topic mixture."""
    return word_weights / ((word_topics @ mixtures[:, :, None])[:, :, 0] + 1e-100)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute ``exp(digamma(x))`` from the asymptotic series at ``x + 6``, summing the recurrence terms in pairs."""
    shifted, product = x + 6, x * (x + 5)
    inverse = 1 / shifted
    inverse_squared = inverse * inverse
    series = inverse_squared * (-1 / 12)
    for coefficient in (691 / 32760, -1 / 132, 1 / 240, -1 / 252, 1 / 120, -1 / 12):
        series += coefficient
        series *= inverse_squared
    series -= 0.5 * inverse + (2 * x + 5) * (
        1 / product + 1 / (product + 4) + 1 / (product + 6)
    )
    return shifted * np.exp(series)


def _draw_initial_values(spark: SparkSession, seed: int, count: int) -> np.ndarray:
    distributions = spark._jvm.breeze.stats.distributions
    rand_basis = distributions.RandBasis(
        spark._jvm.org.apache.commons.math3.random.MersenneTwister(seed)
    )
    samples = distributions.Gamma(
        _INIT_GAMMA_SHAPE, 1 / _INIT_GAMMA_SHAPE, rand_basis
    ).sample(count)
    return np.array(samples.mkString(" ").split(), float)


def _to_lda_model(
    spark: SparkSession, allocation: LDA, counts: np.ndarray, prior: np.ndarray
) -> LocalLDAModel:
    """Wrap the topic-word counts in a standard Spark model, which any session can load without this library."""
    sc, spark_package, (num_topics, num_features) = (
        spark.sparkContext,
        spark._jvm.org.apache.spark,
        counts.shape,
    )
    java_args = [
        _py2java(sc, arg)
        for arg in (
            DenseMatrix(num_features, num_topics, counts.ravel()),
            DenseVector(prior),
        )
    ]
    mllib_model = spark_package.mllib.clustering.LocalLDAModel(
        *java_args, allocation.getTopicConcentration(), _INIT_GAMMA_SHAPE
    )
    java_model = spark_package.ml.clustering.LocalLDAModel(
        allocation.uid, num_features, mllib_model, spark._jsparkSession
    )
    return allocation._copyValues(LocalLDAModel(java_model))
