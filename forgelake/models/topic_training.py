"""Online variational Bayes for latent Dirichlet allocation (Hoffman, Blei and Bach, 2010), one Spark job per iteration.

Per-document topic inference dominates the cost. ``LDA.fit`` processes one document at a time, whereas here each task
vectorises inference over thousands of documents and deduplicates those sampled more than once. Given the same seed,
both produce the same model up to floating-point error.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    monotonically_increasing_id,
    spark_partition_id,
    unwrap_udt,
)

from forgelake.operators.tasks import Batches, map_batches
from forgelake.sources.scratch import WorkFolder, shared_folder

# A document has converged once the mean absolute change in its topic weights is at most this value.
_TOLERANCE = 1e-3

# Shape of the gamma distribution used to sample initial weights close to 1.
_INIT_GAMMA_SHAPE = 100.0

# Approximate bytes of documents buffered per task, and words processed per block (sized to fit a core's cache).
_BATCH_BYTES = 16 << 20
_BLOCK_WORDS = 1 << 14

_TOTALS_SCHEMA = pa.schema([("cell", pa.int64()), ("total", pa.float64())])


def fit_topics(
    vectors: DataFrame,
    num_topics: int,
    max_iter: int,
    offset: float,
    decay: float,
    seed: int,
) -> LocalLDAModel:
    """Fit LDA on the sparse word counts in ``features``. Update ``n`` has learning rate ``(offset + n) ** -decay``."""
    spark = vectors.sparkSession
    estimator = LDA(
        k=num_topics,
        maxIter=0,
        subsamplingRate=1.0,
        learningOffset=offset,
        learningDecay=decay,
        seed=seed,
    )
    documents = vectors.select(
        "features",
        monotonically_increasing_id().alias("document"),
        spark_partition_id().alias("part"),
    ).persist()
    try:
        initial_model = estimator.fit(documents)
        weights, prior = (
            initial_model.topicsMatrix().toArray(),
            initial_model.estimatedDocConcentration().toArray(),
        )
        num_partitions = documents.rdd.getNumPartitions()
        seeds = _derive_seeds(spark, seed)
        sample_seed, num_updates = next(seeds), 0
        for _ in range(max_iter):
            init_seed = next(seeds)
            initial_weights = _initialize_weights(
                spark, range(init_seed, init_seed + num_partitions), num_topics
            )
            counts, log_theta_sum, sample_size = _expectation_step(
                documents.sample(True, 1.0, sample_seed),
                weights,
                prior,
                initial_weights,
            )
            if not sample_size:
                sample_seed = init_seed
                continue
            sample_seed, num_updates = next(seeds), num_updates + 1
            learning_rate = (offset + num_updates) ** -decay
            weights = (1 - learning_rate) * weights + learning_rate * (
                counts + 1 / num_topics
            )
            prior = _update_prior(prior, log_theta_sum / sample_size, learning_rate)
    finally:
        documents.unpersist()
    return _with_topics(
        spark, initial_model.copy({initial_model.maxIter: max_iter}), weights, prior
    )


def _expectation_step(
    documents: DataFrame,
    weights: np.ndarray,
    prior: np.ndarray,
    initial_weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run the E-step and return expected word-topic counts, the sum of ``E[log theta]`` and the document count.

    As in the paper, ``theta`` is a document's topic proportions and ``beta`` is a topic's word distribution.
    """
    exp_log_beta = np.exp(_dirichlet_expectation(weights.T)).T.copy()
    beta_broadcast = documents.sparkSession.sparkContext.broadcast(exp_log_beta)
    # One row per word, followed by one for the log topic proportions and one for the document count.
    shape = (len(weights) + 2, len(prior))

    def accumulate_stats(batches: Batches) -> Batches:
        totals = np.zeros(shape)
        for batch in _coalesce_batches(batches):
            _, first_indices, sample_counts = np.unique(
                batch["document"].to_numpy(), return_index=True, return_counts=True
            )
            unique_docs = batch.take(first_indices)
            bags = _BagsOfWords(
                unique_docs["indices"].combine_chunks(),
                unique_docs["values"].combine_chunks(),
            )
            log_theta = _dirichlet_expectation(
                _infer_topic_weights(
                    bags,
                    beta_broadcast.value,
                    prior,
                    initial_weights[unique_docs["part"].to_numpy()],
                )
            )
            for rows, words, counts in bags.blocks(bags.by_length):
                exp_log_theta = np.exp(log_theta[rows])
                scaled = _scaled_counts(
                    beta_broadcast.value[words].swapaxes(1, 2), counts, exp_log_theta
                )
                for topic, doc_weights in enumerate(
                    exp_log_theta.T * sample_counts[rows]
                ):
                    totals[:, topic] += np.bincount(
                        words.ravel(),
                        (scaled * doc_weights[:, None]).ravel(),
                        len(totals),
                    )
                totals[-2] += sample_counts[rows] @ log_theta[rows]
                totals[-1] += sample_counts[rows].sum()
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            [nonzero_indices, totals.flat[nonzero_indices]], schema=_TOTALS_SCHEMA
        )

    vector = unwrap_udt("features")
    unpacked = documents.select(
        "document",
        "part",
        vector["indices"].alias("indices"),
        vector["values"].alias("values"),
    )
    stats = (
        map_batches(unpacked, accumulate_stats, _TOTALS_SCHEMA)
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    beta_broadcast.destroy()
    result = np.zeros(shape)
    result.flat[stats["cell"].to_numpy()] = stats["total"].to_numpy()
    return result[:-2] * exp_log_beta, result[-2], result[-1, 0]


def _coalesce_batches(batches: Batches) -> Iterator[pa.Table]:
    """Combine small batches into larger tables, because each batch must wait for its slowest document to converge."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


class _BagsOfWords:
    """Word IDs and counts for a batch of documents. ``by_length`` holds the non-empty rows' indices, longest first."""

    def __init__(self, words: pa.ListArray, counts: pa.ListArray):
        self._words = words.flatten().to_numpy().astype(np.intp)
        self._counts = counts.flatten().to_numpy()
        self._lengths = words.value_lengths().to_numpy()
        self._offsets = np.cumsum(self._lengths) - self._lengths
        self.by_length = np.argsort(-self._lengths, kind="stable")[
            : np.count_nonzero(self._lengths)
        ]

    def blocks(
        self, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield blocks of row indices, word IDs and zero-padded counts. ``rows`` must be sorted longest first."""
        while len(rows):
            positions = np.arange(self._lengths[rows[0]])
            block, rows = np.split(rows, [max(1, _BLOCK_WORDS // len(positions))])
            mask = positions < self._lengths[block, None]
            indices = self._offsets[block, None] + positions * mask
            yield block, self._words[indices], self._counts[indices] * mask


def _infer_topic_weights(
    bags: _BagsOfWords,
    exp_log_beta: np.ndarray,
    prior: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Iteratively update each document's topic weights until convergence."""
    result = initial_weights.copy()
    pending = bags.by_length
    while len(pending):
        unconverged = []
        for rows, words, counts in bags.blocks(pending):
            block_beta = exp_log_beta[words].swapaxes(1, 2).copy()
            weights = result[rows]
            active_mask = np.ones(len(rows), bool)
            # Stop once half the block has converged. The rest are regrouped across blocks to keep blocks full.
            while 2 * np.count_nonzero(active_mask) > len(rows):
                exp_log_theta = np.exp(_digamma(weights))
                topic_sums = (
                    block_beta
                    @ _scaled_counts(block_beta, counts, exp_log_theta)[:, :, None]
                )[:, :, 0]
                delta = (prior + exp_log_theta * topic_sums - weights) * active_mask[
                    :, None
                ]
                weights += delta
                active_mask = np.einsum("dt->d", np.abs(delta)) > _TOLERANCE * len(
                    prior
                )
            result[rows] = weights
            unconverged.append(rows[active_mask])
        pending = np.concatenate(unconverged)
    return result


def _scaled_counts(
    block_beta: np.ndarray, counts: np.ndarray, exp_log_theta: np.ndarray
) -> np.ndarray:
    """Divide each count by the word's likelihood in its document. ``block_beta`` has axes (document, topic, word)."""
    return counts / ((exp_log_theta[:, None, :] @ block_beta)[:, 0] + 1e-100)


def _update_prior(
    prior: np.ndarray, mean_log_theta: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Apply one Newton step to the document-topic prior, skipping it if any component would become non-positive."""
    gradient = mean_log_theta - _dirichlet_expectation(prior)
    curvature = _trigamma(prior)
    correction = (gradient / curvature).sum() / (
        (1 / curvature).sum() - 1 / _trigamma(prior.sum())
    )
    updated_prior = prior + learning_rate * (gradient - correction) / curvature
    return updated_prior if (updated_prior > 0).all() else prior


def _dirichlet_expectation(weights: np.ndarray) -> np.ndarray:
    """Return ``E[log X]`` for ``X ~ Dirichlet(row)``, for each row of ``weights``."""
    return _digamma(weights) - _digamma(weights.sum(axis=-1, keepdims=True))


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma with the asymptotic series at ``x + 6``, minus the six recurrence terms summed in pairs."""
    shifted, product = x + 6, x * (x + 5)
    inv_sq = 1 / (shifted * shifted)
    series = inv_sq * (
        1 / 12
        - inv_sq
        * (1 / 120 - inv_sq * (1 / 252 - inv_sq * (1 / 240 - inv_sq * (1 / 132))))
    )
    return (
        np.log(shifted)
        - 0.5 / shifted
        - series
        - (2 * x + 5) * (1 / product + 1 / (product + 4) + 1 / (product + 6))
    )


def _trigamma(x: np.ndarray) -> np.ndarray:
    """Approximate trigamma with the asymptotic series at ``x + 50``, plus the 50 recurrence terms."""
    inv = 1 / (x + 50)
    return (
        inv
        + inv**2 / 2
        + inv**3 / 6
        - inv**5 / 30
        + sum((x + i) ** -2 for i in range(50))
    )


def _derive_seeds(spark: SparkSession, seed: int) -> Iterator[int]:
    """Yield the seeds that ``LDA.fit`` derives from ``seed``, skipping the one used for the initial topics."""
    generator = spark._jvm.java.util.Random(seed)
    generator.nextLong()
    while True:
        yield generator.nextLong()


def _initialize_weights(
    spark: SparkSession, seeds: Iterable[int], num_topics: int
) -> np.ndarray:
    """Sample one row of initial topic weights per seed, using the same random generator as ``LDA.fit``."""
    distributions = spark._jvm.breeze.stats.distributions
    random = spark._jvm.org.apache.commons.math3.random
    gamma = distributions.Gamma
    basis = distributions.RandBasis
    generator = random.MersenneTwister
    samples = (
        gamma(_INIT_GAMMA_SHAPE, 1 / _INIT_GAMMA_SHAPE, basis(generator(seed))).sample(
            num_topics
        )
        for seed in seeds
    )
    return np.array([row.mkString(" ").split() for row in samples], dtype=float)


def _with_topics(
    spark: SparkSession, model: LocalLDAModel, weights: np.ndarray, prior: np.ndarray
) -> LocalLDAModel:
    """Return a copy of ``model`` with the learned topics matrix and prior.

    Spark can only set a model's topics by loading them, so this saves the model, rewrites its data and reloads it.
    """
    params = {
        "topicsMatrix": DenseMatrix(*weights.shape, weights.ravel("F")),
        "docConcentration": DenseVector(prior),
    }
    with WorkFolder(shared_folder(spark)) as folder:
        model_dir = folder.location / "model"
        model.save(model_dir.path)
        model_data = spark.read.parquet((model_dir / "data").path)
        updated_rdd = spark.sparkContext.parallelize(
            [model_data.first().asDict() | params], 1
        )
        spark.createDataFrame(updated_rdd, model_data.schema).write.parquet(
            (model_dir / "data").path, mode="overwrite"
        )
        return LocalLDAModel.load(model_dir.path)
