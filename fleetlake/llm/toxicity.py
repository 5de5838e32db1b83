"""Toxicity filtering using a CNN text classifier with per-language thresholds."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    min_by,
    octet_length,
    sequence,
    struct,
    xxhash64,
)

from fleetlake.llm.frames import broadcast_if_small, sanitize_text
from fleetlake.llm.tasks import Columns, map_slices, slices
from fleetlake.llm.text_cnn import CnnSettings, TextCnn, Words
from fleetlake.scratch import materialize, staged

DEFAULT_THRESHOLD = 0.5

# Candidate thresholds are multiples of 1 / _THRESHOLD_STEPS.
_THRESHOLD_STEPS = 100
# Penalty in errors per unit of distance from the default threshold. Keeps rare languages close to the default.
_THRESHOLD_SHIFT_PENALTY = 10


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one ``toxic`` label (0 or 1) per ``doc_id``. A document is toxic if any of its labels is toxic."""
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("boolean")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))


def _sample_by_label(
    df: DataFrame, label_counts: np.ndarray, rows_per_label: int, bytes_per_label: int
) -> DataFrame:
    """Sample the texts with the lowest hashes for each label, up to the row and byte limits."""

    def sample_label(label: int) -> DataFrame:
        # Hashes are uniform, so this pre-filter passes about 10x the requested rows to the top-N sort.
        is_candidate = col("draw") / 2.0**64 + 0.5 <= 10 * rows_per_label / max(
            int(label_counts[label]), 1
        )
        candidates = df.filter(
            (col("toxic") == label) & (col("n_bytes") <= bytes_per_label) & is_candidate
        )
        return candidates.orderBy("draw").limit(rows_per_label)

    cumulative_bytes = F.sum("n_bytes").over(
        Window.partitionBy("toxic").orderBy("draw")
    )
    return (
        sample_label(0)
        .union(sample_label(1))
        .withColumn("so_far", cumulative_bytes)
        .filter(col("so_far") <= bytes_per_label)
    )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: CnnSettings = CnnSettings(),
    rows_per_label: int = 4_000,
    bytes_per_label: int = 16 << 20,
) -> TextCnn:
    """Train the classifier on the full texts of ``documents`` using ``labels`` (``doc_id``, ``toxic``).

    Training uses at most ``rows_per_label`` texts and ``bytes_per_label`` bytes per label, sampled by text hash. The
    output bias is then corrected to match the true class distribution. Duplicate texts count once, null texts are
    treated as empty and null labels are ignored. If either class is missing, the model returns a constant score,
    which is below 0.5 if no text is toxic.
    """
    texts = documents.select(col("doc_id").cast("long"), sanitize_text()).withColumn(
        "draw", xxhash64("text")
    )
    labelled = texts.select(
        "doc_id", "draw", octet_length("text").alias("n_bytes")
    ).join(_deduplicate_labels(labels), "doc_id")
    deduped = labelled.groupBy("toxic", "draw").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes")
    )
    with staged(deduped) as staged_df:
        label_counts = np.array(
            staged_df.agg(
                count_if(col("toxic") == 0), count_if(col("toxic") == 1)
            ).first()
        )
        sample_keys = _sample_by_label(
            staged_df, label_counts, rows_per_label, bytes_per_label
        ).select("doc_id", "draw", "toxic")
        sample = (
            texts.join(broadcast(sample_keys), ["doc_id", "draw"])
            .select("draw", "toxic", "text")
            .distinct()
            .toArrow()
        )
    sample = sample.sort_by([("draw", "ascending"), ("toxic", "ascending")])
    targets = sample["toxic"].to_numpy()
    sample_counts = np.bincount(targets, minlength=2)
    if not sample_counts.all():
        return TextCnn(
            settings, math.log((label_counts[1] + 0.5) / (label_counts[0] + 1))
        )
    model = TextCnn(settings)
    model.fit(
        Words.concatenate(
            Words.of(batch["text"]) for batch in slices(sample.to_batches())
        ),
        targets,
    )
    model.output_bias += math.log(label_counts[1] / sample_counts[1]) - math.log(
        label_counts[0] / sample_counts[0]
    )
    return model


def score_toxicity(documents: DataFrame, model: TextCnn) -> DataFrame:
    """Return ``doc_id``, ``lang`` and ``score`` (0 to 1) for each row. The score depends only on the full text.

    Null texts are scored as empty strings. Null and duplicate ids are preserved.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        scores = broadcast_model.value.probabilities(Words.of(batch["text"]))
        return {"doc_id": batch["doc_id"], "lang": batch["lang"], "score": scores}

    input_df = documents.select(
        col("doc_id").cast("long"), col("lang").cast("string"), sanitize_text()
    )
    return map_slices(input_df, score_batch, "doc_id long, lang string, score double")


def calibrate_thresholds(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``threshold`` per ``lang`` that minimizes the penalized error count on all its labelled documents.

    Ties go to the threshold closest to the default, then to the lower one. Scores are pre-aggregated into a
    histogram before grouping by language.
    """
    labelled = scores.filter(col("lang").isNotNull()).join(
        _deduplicate_labels(labels), "doc_id"
    )
    histogram = labelled.groupBy(
        "lang", "toxic", floor(col("score") * _THRESHOLD_STEPS).alias("step")
    ).count()
    candidates = histogram.withColumn(
        "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    )
    is_error = (col("step") >= col("cut")) != (col("toxic") == 1)
    error_counts = candidates.groupBy("lang", "cut").agg(
        F.sum(is_error.cast("int") * col("count")).alias("errors")
    )
    shift = F.abs(col("cut") - DEFAULT_THRESHOLD * _THRESHOLD_STEPS)
    cost = struct(
        col("errors") * _THRESHOLD_STEPS + shift * _THRESHOLD_SHIFT_PENALTY,
        shift,
        "cut",
    )
    return error_counts.groupBy("lang").agg(
        (min_by("cut", cost) / _THRESHOLD_STEPS).alias("threshold")
    )


def classify_toxicity(
    documents: DataFrame, labels: DataFrame, model: TextCnn | None = None
) -> DataFrame:
    """Return ``doc_id``, ``score``, the language's ``threshold`` and ``rejected`` (score >= threshold) for each row.

    If ``model`` is omitted, one is trained from ``labels``. Null languages and languages with no labelled documents
    use the default threshold. Empty input returns no rows, and nothing is rejected if there are no toxic labels.
    """
    scores = materialize(
        score_toxicity(documents, model or train_toxicity_model(documents, labels))
    )
    thresholds = broadcast_if_small(materialize(calibrate_thresholds(scores, labels)))
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return scores.join(thresholds, "lang", "left").select(
        "doc_id",
        "score",
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("rejected"),
    )
