"""Quality filtering: two hard rules, then a calibrated classifier on hashed n-grams.

The classifier is a logistic regression trained on executors by iterative parameter mixing: several
workers run stochastic gradient descent on their partition of a bounded sample, and their weights
are averaged after each round. Platt scaling on a held-out quarter of the sample converts margins
to probabilities, so fixed thresholds are comparable across corpora.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    exp,
    lit,
    pmod,
    struct,
    xxhash64,
)

from haberdash.functions.values import compute_once, first_match
from haberdash.llm.batches import iter_slices, split_words
from haberdash.llm.corpus import to_valid_utf8
from haberdash.llm.quality_features import (
    BUCKET_BITS,
    hash_ngram_features,
    compute_quality_counts,
)
from haberdash.sources.storage import materialize, scratch_scope

# Hard rules: the minimum word count, and the maximum percentage of words in repeated windows.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Minimum predicted probabilities for a text to be kept, and to be ranked as high quality.
KEEP_THRESHOLD = 0.5
HIGH_QUALITY_THRESHOLD = 0.9

_SLICE_BYTES = 256 << 10
_WORKERS, _ROUNDS, _EPOCHS = 8, 2, 6
_LEARNING_RATE, _DECAY_PER_EPOCH = 2.0, 0.98
_CALIBRATION_FOLDS = 4


class QualityModel(NamedTuple):
    """Per-bucket weights and an intercept that predict the log-odds of good quality."""

    weights: np.ndarray
    intercept: float


def assess_quality(documents_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return doc_id, five counts, base_failed, kept, probability and tier for each input row.

    Words are split on ASCII whitespace. The counts are n_words, word_chars (code points in words),
    n_symbols, n_dup_lines (non-blank lines that duplicate an earlier line) and n_repeat_words
    (words in five-word windows that occur more than once in the text). base_failed is true if a
    hard rule fails. Tier is 'medium' or 'high' for kept texts and 'low' otherwise.

    Null and empty texts have zero counts and therefore fail. Duplicate rows get the same result.
    Long texts are not truncated, and an empty input produces an empty output.
    """
    metrics = col("found")
    tier = first_match(
        (~_is_kept(metrics), "low"),
        (_probability(metrics) >= HIGH_QUALITY_THRESHOLD, "high"),
        otherwise="medium",
    )
    return (
        documents_df.select(
            "doc_id", compute_once(_compute_metrics(documents_df, model)).alias("found")
        )
        .select(
            "doc_id",
            "found.*",
            _fails_rules(metrics).alias("base_failed"),
            _is_kept(metrics).alias("kept"),
            _probability(metrics).alias("probability"),
            tier.alias("tier"),
        )
        .drop("log_odds")
    )


def drop_low_quality(documents_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that `assess_quality` marks as kept, with all their original columns."""
    metrics = compute_once(_compute_metrics(documents_df, model)).alias("found")
    scored_df = documents_df.select(struct("*").alias("row"), metrics)
    return scored_df.filter(_is_kept(col("found"))).select("row.*")


def train_quality_model(
    documents_df: DataFrame, labels_df: DataFrame, max_rows: int = 10_000
) -> QualityModel:
    """Train the classifier on at most `max_rows` labelled documents, sampled by id hash.

    `labels_df` has doc_id and quality (1 for good, 0 for bad). Other values, null ids, ids with
    conflicting labels and ids without a document are ignored. If either class is missing, the model
    is left untrained: every text gets probability 0.5, and only the hard rules reject texts.
    """
    model = QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0)
    is_held_out = pmod(F.hash("doc_id"), lit(_CALIBRATION_FOLDS)) == 0
    with scratch_scope():
        sample_df = materialize(
            _sample_labelled_documents(documents_df, labels_df, max_rows)
        )
        train_df = sample_df.filter(~is_held_out)
        if not train_df.agg(F.min("quality") < F.max("quality")).first()[0]:
            return model
        for _ in range(_ROUNDS):
            model = _run_averaging_round(train_df, model)
        held_out_df = sample_df.filter(is_held_out).select(
            _compute_metrics(sample_df, model).log_odds, "quality"
        )
        return calibrate_model(
            model, *np.array(sorted(held_out_df.collect())).reshape(-1, 2).T
        )


def calibrate_model(
    model: QualityModel, margins: np.ndarray, labels: np.ndarray
) -> QualityModel:
    """Calibrate a model with Platt scaling, given its margins on held-out labelled texts.

    Returns the model unchanged if either class is missing or the fitted slope is not positive.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    if not (n_positive and n_negative):
        return model
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.column_stack([margins, np.ones_like(margins)])
    coefficients = np.zeros(2)
    for _ in range(100):
        predicted = _sigmoid(design_matrix @ coefficients)
        hessian = design_matrix.T @ (
            design_matrix * (predicted * (1 - predicted))[:, None]
        ) + np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, design_matrix.T @ (predicted - targets)
        )
    slope, offset = coefficients.tolist()
    if slope <= 0:
        return model
    return QualityModel(slope * model.weights, slope * model.intercept + offset)


def _sample_labelled_documents(
    documents_df: DataFrame, labels_df: DataFrame, max_rows: int
) -> DataFrame:
    sampled_labels_df = (
        labels_df.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter(col("quality").isin(0, 1))
        .join(documents_df.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts_df = documents_df.select("doc_id", to_valid_utf8("text").alias("text"))
    return (
        texts_df.join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
    )


def _run_averaging_round(
    train_df: DataFrame, initial_model: QualityModel
) -> QualityModel:
    """Run SGD on each worker from the same model and average the results, weighted by row count."""

    def run_sgd(key: tuple, partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("doc_id")
        rng = np.random.default_rng(key[0].as_py())
        features = _iter_feature_rows(partition["text"].combine_chunks())
        rows = list(zip(features, partition["quality"].to_pylist()))
        weights = initial_model.weights.astype(np.float64)
        intercept = initial_model.intercept
        for _ in range(_EPOCHS):
            weights *= _DECAY_PER_EPOCH
            for index in rng.permutation(len(rows)):
                (buckets, values), label = rows[index]
                step = _LEARNING_RATE * (
                    label - _sigmoid(weights[buckets] @ values + intercept)
                )
                weights[buckets] += step * values
                intercept += step / 10
        param_bytes = np.append(weights, intercept).astype(np.float32).tobytes()
        return pa.table({"rows": [len(rows)], "fitted": [param_bytes]})

    assigned_df = train_df.withColumn("worker", pmod(xxhash64("doc_id"), lit(_WORKERS)))
    worker_models_df = assigned_df.groupBy("worker").applyInArrow(
        run_sgd, "rows bigint, fitted binary"
    )
    row_counts, worker_params = zip(*sorted(worker_models_df.collect()))
    mean_params = np.average(
        [np.frombuffer(params, np.float32) for params in worker_params], 0, row_counts
    )
    return QualityModel(mean_params[:-1].astype(np.float32), float(mean_params[-1]))


def _iter_feature_rows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for row_slice in iter_slices(texts, _SLICE_BYTES):
        features = hash_ngram_features(texts[row_slice], split_words(texts[row_slice]))
        row_offsets = np.searchsorted(
            features.rows, np.arange(1, row_slice.stop - row_slice.start)
        )
        yield from zip(
            np.split(features.buckets, row_offsets),
            np.split(features.values, row_offsets),
        )


def _compute_metrics(documents_df: DataFrame, model: QualityModel) -> Column:
    """Return a struct of the rule counts and the model's log-odds, computed in Arrow batches."""
    broadcast_weights = documents_df.sparkSession.sparkContext.broadcast(model.weights)
    intercept = model.intercept

    def score_slice(texts: pa.Array) -> pa.StructArray:
        words = split_words(texts)
        features = hash_ngram_features(texts, words)
        terms = broadcast_weights.value[features.buckets] * features.values
        log_odds = np.bincount(features.rows, terms, len(texts)) + intercept
        columns = {**compute_quality_counts(texts, words), "log_odds": log_odds}
        return pa.record_batch(columns).to_struct_array()

    @arrow_udf(
        """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
        n_repeat_words bigint, log_odds double"""
    )
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                score_slice(texts[row_slice])
                for row_slice in iter_slices(texts, _SLICE_BYTES)
            ]
        )

    return score_batch(to_valid_utf8("text"))


def _fails_rules(metrics: Column) -> Column:
    is_repetitive = 100 * metrics.n_repeat_words > MAX_REPEAT_PERCENT * metrics.n_words
    return (metrics.n_words < MIN_WORDS) | is_repetitive


def _probability(metrics: Column) -> Column:
    return 1 / (1 + exp(-metrics.log_odds))


def _is_kept(metrics: Column) -> Column:
    return ~_fails_rules(metrics) & (_probability(metrics) >= KEEP_THRESHOLD)


def _sigmoid(log_odds):
    return (1 + np.tanh(log_odds / 2)) / 2
