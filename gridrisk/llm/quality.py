"""Score document quality by co-training text and metadata classifiers (Blum and Mitchell, 1998).

Each classifier weights features by naive Bayes log-odds, so training only needs feature counts and
scales to any number of documents in one pass. Logistic regression converts a document's pooled
weights into a calibrated probability. Calibration is cross-fitted: each fold of the labelled data
is scored with counts from the other folds, so every label is used for both counting and
calibration. In each co-training round, each view pseudo-labels all documents it is confident about,
and these are added to the other view's counts. A final logistic regression combines the two
calibrated views.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from gridrisk.llm.batches import map_arrow_batches, count_cells
from gridrisk.llm.quality_features import (
    NUM_BUCKETS,
    FAMILY_BUCKETS,
    METADATA,
    extract_features,
)
from gridrisk.llm.sampling import bounded_sample
from gridrisk.operators.latest import top_n_per_key
from gridrisk.session import materialize

log = logging.getLogger(__name__)

# Training targets, each mapped to the label value required to accept a document.
ACCEPTED_LABELS = MappingProxyType({"quality": 1, "toxic": 0})

VIEWS = ("text", "metadata")

_FIRST_METADATA_BUCKET = sum(FAMILY_BUCKETS[:METADATA])
# Log-odds are quantized to these levels and pooled by their excess over each strength threshold.
_LOG_ODDS_LEVELS = np.arange(-8, 8.25, 0.25)
_STRENGTHS = np.array([0.5, 1, 2, 3])
_NUM_FOLDS = 3
_RIDGE_PENALTY = 0.3
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class QualityModel:
    """Per-target quantized log-odds, view calibrations, ensemble weights and held-out losses."""

    targets: tuple[str, ...]
    metadata: tuple[str, ...]
    levels: np.ndarray
    calibrations: list[list[np.ndarray]]
    combinations: list[np.ndarray]
    losses: np.ndarray

    def view_logits(self, pooled: np.ndarray) -> np.ndarray:
        """Return calibrated log-odds indexed by target, document and view."""
        return np.array(
            [_compute_view_logits(*args) for args in zip(pooled, self.calibrations)]
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    targets: Sequence[str] = tuple(ACCEPTED_LABELS),
    metadata: Sequence[str] = ("source", "lang", "n_chars"),
    exchanges: int = 2,
    confidence: float = 0.98,
    max_labels: int = 30_000,
) -> QualityModel:
    """Co-train on documents (doc_id, text, metadata) and labels (doc_id, a 0 or 1 per target).

    At most ``max_labels`` labelled documents are used. The rest serve as unlabelled data for up to
    ``exchanges`` co-training rounds. A view assigns a pseudo-label when its calibrated probability
    reaches ``confidence``, unless the other view confidently predicts the opposite. Per class, the
    total weight of pseudo-labels never exceeds that of the true labels. A view is updated only if
    its held-out loss decreases, and training stops early when neither view improves.

    Null labels and conflicting labels for a document are treated as missing. Labelled rows are
    deduplicated by id, keeping the row with the smallest hash. Null metadata is treated as a
    regular value. Without labels, every score is 0.5.
    """
    input_cols = ["text", *metadata]
    shape = (len(targets), 2, NUM_BUCKETS + len(VIEWS))
    rows = documents.select("doc_id", *input_cols)
    # The sample is bounded by max_labels, so broadcast it to avoid shuffling texts in the join.
    sample = broadcast(_sample_labels(rows, labels, targets, max_labels))
    labelled = top_n_per_key(
        rows.join(sample, "doc_id"), ["doc_id"], [xxhash64(*input_cols)]
    )
    # Assign folds by text hash so that duplicate documents land in the same fold.
    fold = pmod(xxhash64("text"), lit(_NUM_FOLDS))
    labelled = materialize(labelled.withColumn("_fold", fold), "labelled")
    unlabelled = rows.join(sample, "doc_id", "left_anti")

    labelled_counts = _compute_out_of_fold_counts(labelled, input_cols, shape)
    levels = np.array([_quantize_log_odds(counts) for counts in labelled_counts])
    model = _fit_calibrated_model(labelled, targets, metadata, levels)
    for _ in range(exchanges):
        pseudo_counts = count_cells(
            unlabelled,
            input_cols,
            partial(_pseudo_labelled_cell_indices, model, confidence),
            shape,
        )
        candidate_levels = np.array(
            [
                _quantize_log_odds(_add_pseudo_label_counts(counts, pseudo_counts))
                for counts in labelled_counts
            ]
        )
        has_improved = (
            _fit_calibrated_model(labelled, targets, metadata, candidate_levels).losses
            < model.losses
        )
        num_pseudo_labels = pseudo_counts[:, :, NUM_BUCKETS:].sum(axis=1)
        log.info(
            "Pseudo-labels %s, of use %s.",
            num_pseudo_labels.tolist(),
            has_improved.tolist(),
        )
        if not has_improved.any():
            break
        levels = np.where(
            _expand_views_to_cells(has_improved)[:, :NUM_BUCKETS],
            candidate_levels,
            levels,
        )
        model = _fit_calibrated_model(labelled, targets, metadata, levels)
    return model


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    acceptable: Mapping[str, int] = ACCEPTED_LABELS,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score each row from its full text and metadata, without a shuffle.

    For each target, ``<target>_score`` is the probability of label 1, ``<target>_text_score`` and
    ``<target>_metadata_score`` are the per-view probabilities, and ``<target>_pred`` is the
    predicted label, with ties resolved to the acceptable label. ``kept`` is true if all predictions
    are acceptable. Null text is scored as an empty string.
    """
    suffixes = ["score", *(f"{view}_score" for view in VIEWS)]
    score_cols = [
        f"{target}_{suffix}" for target in model.targets for suffix in suffixes
    ]

    def score_batch(texts: pa.Array, *metadata: pa.Array) -> dict:
        logits = model.view_logits(
            _pool_log_odds(model.levels, *extract_features(texts, metadata), len(texts))
        )
        columns = []
        for view_logits, weights in zip(logits, model.combinations):
            columns += [_linear_predictor(view_logits, weights), *view_logits.T]
        return dict(zip(score_cols, map(_sigmoid, columns)))

    schema = ", ".join(f"{name} double" for name in score_cols)
    scored = map_arrow_batches(
        documents, ["text", *model.metadata], score_batch, schema, carry
    )
    keep_conditions = []
    for target in model.targets:
        score = col(f"{target}_score")
        accepted_label = acceptable[target]
        is_positive = score >= 0.5 if accepted_label else score > 0.5
        scored = scored.withColumn(f"{target}_pred", is_positive.cast("int"))
        keep_conditions.append(is_positive == bool(accepted_label))
    return scored.withColumn(
        "kept", reduce(lambda acc, condition: acc & condition, keep_conditions)
    )


def _sample_labels(
    documents: DataFrame, labels: DataFrame, targets: Sequence[str], sample_size: int
) -> DataFrame:
    """Sample (doc_id, _labels) for ids present in ``documents``, encoding missing labels as -1."""
    label_exprs = [
        expr(
            f"if(min({name}) = max({name}) AND min({name}) IN (0, 1), min({name}), -1)"
        )
        for name in targets
    ]
    merged = labels.groupBy("doc_id").agg(
        array(*label_exprs).cast("array<int>").alias("_labels")
    )
    matched = merged.join(documents, "doc_id", "left_semi")
    return bounded_sample(matched, array_max("_labels") >= 0, ["doc_id"], sample_size)


def _compute_out_of_fold_counts(
    labelled: DataFrame, input_cols: Sequence[str], shape: tuple[int, ...]
) -> list[np.ndarray]:
    """Return the out-of-fold counts for each fold, followed by their mean.

    The mean includes every label and has the same scale as the counts used for calibration.
    """
    folds = (labelled.filter(col("_fold") == fold) for fold in range(_NUM_FOLDS))
    counts = [
        count_cells(
            fold, [*input_cols, "_labels"], _labelled_cell_indices, shape
        ).astype(np.float32)
        for fold in folds
    ]
    total = sum(counts)
    return [
        *(total - fold_counts for fold_counts in counts),
        total * (1 - 1 / _NUM_FOLDS),
    ]


def _add_pseudo_label_counts(
    labelled_counts: np.ndarray, pseudo_counts: np.ndarray
) -> np.ndarray:
    """Add pseudo-label counts, downweighted where they outnumber the true labels."""
    weight = np.minimum(
        1,
        labelled_counts[:, :, NUM_BUCKETS:]
        / np.maximum(pseudo_counts[:, :, NUM_BUCKETS:], 1),
    )
    return labelled_counts + pseudo_counts.astype(np.float32) * _expand_views_to_cells(
        weight
    )


def _cell_indices(
    rows: np.ndarray, buckets: np.ndarray, labels: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the flat indices of the count cells to increment.

    ``labels`` is indexed by target, document and view; labels of -1 are skipped. After its feature
    buckets, each class has one extra cell per view for the document count.
    """
    doc_indices, view_indices = np.indices(labels.shape[1:]).reshape(2, -1)
    cell_offsets = np.concatenate([buckets, NUM_BUCKETS + view_indices])
    label_indices = np.concatenate(
        [2 * rows + (buckets >= _FIRST_METADATA_BUCKET), 2 * doc_indices + view_indices]
    )
    for target, target_labels in enumerate(labels):
        label = target_labels.ravel()[label_indices]
        yield ((2 * target + label) * (NUM_BUCKETS + len(VIEWS)) + cell_offsets)[
            label >= 0
        ]


def _labelled_cell_indices(texts: pa.Array, *columns: pa.Array) -> Iterator[np.ndarray]:
    *metadata, labels = columns
    labels = labels.flatten().to_numpy().reshape(len(texts), -1).T
    return _cell_indices(
        *extract_features(texts, metadata), np.dstack([labels] * len(VIEWS))
    )


def _pseudo_labelled_cell_indices(
    model: QualityModel, confidence: float, texts: pa.Array, *metadata: pa.Array
) -> Iterator[np.ndarray]:
    rows, buckets = extract_features(texts, metadata)
    probs = _sigmoid(
        model.view_logits(_pool_log_odds(model.levels, rows, buckets, len(texts)))
    )
    view_labels = np.select([probs >= confidence, probs <= 1 - confidence], [1, 0], -1)
    other_view_labels = view_labels[:, :, ::-1]
    return _cell_indices(
        rows,
        buckets,
        np.where(view_labels + other_view_labels == 1, -1, other_view_labels),
    )


def _expand_views_to_cells(view_values: np.ndarray) -> np.ndarray:
    """Repeat each view's value across its feature buckets and its document count cell."""
    widths = [_FIRST_METADATA_BUCKET, NUM_BUCKETS - _FIRST_METADATA_BUCKET, 1, 1]
    return np.repeat(np.tile(view_values.astype(np.float32), 2), widths, axis=-1)


def _quantize_log_odds(counts: np.ndarray) -> np.ndarray:
    """Encode the feature family and quantized log-odds as one integer per target and bucket."""
    family = np.repeat(np.arange(len(FAMILY_BUCKETS), dtype=np.uint8), FAMILY_BUCKETS)
    levels = []
    for target_counts in counts:
        doc_counts = _expand_views_to_cells(target_counts[:, NUM_BUCKETS:] + 1)
        # Smooth both classes by the frequency of one minority-class document to damp rare features.
        frequency = target_counts.astype(np.float32) / doc_counts + 1 / doc_counts.min(
            axis=0
        )
        log_odds = np.log(frequency[1] / frequency[0])[:NUM_BUCKETS]
        bins = np.searchsorted(
            (_LOG_ODDS_LEVELS[1:] + _LOG_ODDS_LEVELS[:-1]) / 2, log_odds
        ).astype(np.uint8)
        levels.append(family * len(_LOG_ODDS_LEVELS) + bins)
    return np.array(levels)


def _pool_log_odds(
    levels: np.ndarray, rows: np.ndarray, buckets: np.ndarray, num_docs: int
) -> np.ndarray:
    """Aggregate feature log-odds by target, document, feature family and pooling function.

    In a plain sum, noise from a long text would outweigh a few informative words, so strong
    positive and negative evidence is also summed separately.
    """
    excess = np.vstack(
        [
            _LOG_ODDS_LEVELS - _STRENGTHS[:, None],
            -_LOG_ODDS_LEVELS - _STRENGTHS[:, None],
        ]
    ).clip(0)
    pooling_matrix = np.vstack(
        [np.ones_like(_LOG_ODDS_LEVELS), _LOG_ODDS_LEVELS, excess]
    ).T
    num_bins = len(FAMILY_BUCKETS) * len(_LOG_ODDS_LEVELS)
    histograms = [
        np.bincount(
            rows * num_bins + target_levels[buckets], minlength=num_docs * num_bins
        )
        for target_levels in levels
    ]
    sums = (
        np.reshape(
            histograms,
            (len(levels), num_docs, len(FAMILY_BUCKETS), len(_LOG_ODDS_LEVELS)),
        )
        @ pooling_matrix
    )
    return np.sign(sums) * np.log1p(np.abs(sums))


def _pool_log_odds_by_fold(
    levels: np.ndarray, texts: pa.Array, *columns: pa.Array
) -> dict:
    """Pool each document's out-of-fold log-odds; ``levels`` concatenates the per-fold tables."""
    *metadata, folds = columns
    rows, buckets = extract_features(texts, metadata)
    pooled = _pool_log_odds(
        levels, rows, folds.to_numpy()[rows] * NUM_BUCKETS + buckets, len(texts)
    )
    return {
        "pooled": [doc_features.tobytes() for doc_features in pooled.swapaxes(0, 1)]
    }


def _fit_calibrated_model(
    labelled: DataFrame,
    targets: Sequence[str],
    metadata: Sequence[str],
    levels: np.ndarray,
) -> QualityModel:
    """Fit the logistic models on out-of-fold levels and keep ``levels[-1]`` for scoring."""
    *out_of_fold_levels, scoring_levels = levels
    pool_batch = partial(_pool_log_odds_by_fold, np.hstack(out_of_fold_levels))
    input_cols = ["text", *metadata, "_fold"]
    rows = map_arrow_batches(
        labelled, input_cols, pool_batch, "pooled binary", ["doc_id", "_labels"]
    )
    rows = rows.toArrow().sort_by("doc_id")
    shape = (len(rows), len(targets), len(FAMILY_BUCKETS), 2 + 2 * len(_STRENGTHS))
    pooled = np.frombuffer(b"".join(rows["pooled"].to_pylist())).reshape(shape)
    calibrations, combinations, losses = [], [], []
    for target, labels in enumerate(
        np.reshape(rows["_labels"].to_pylist(), shape[:2]).T
    ):
        inputs, y_true = pooled[labels >= 0, target], labels[labels >= 0]
        calibrations.append(
            [_fit_logistic(view, y_true) for view in _split_inputs_by_view(inputs)]
        )
        logits = _compute_view_logits(inputs, calibrations[-1])
        combinations.append(_fit_logistic(logits, y_true))
        losses.append(np.logaddexp(0, logits.T * (1 - 2 * y_true)).sum(axis=1))
    fit_results = calibrations, combinations, np.array(losses)
    return QualityModel(tuple(targets), tuple(metadata), scoring_levels, *fit_results)


def _split_inputs_by_view(pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.hstack(pooled[:, :METADATA].swapaxes(0, 1)), pooled[:, METADATA]


def _compute_view_logits(
    pooled: np.ndarray, calibration: Sequence[np.ndarray]
) -> np.ndarray:
    return np.column_stack(
        list(map(_linear_predictor, _split_inputs_by_view(pooled), calibration))
    )


def _fit_logistic(inputs: np.ndarray, y_true: np.ndarray) -> np.ndarray:
    """Fit a ridge logistic regression by Newton's method and return the weights, intercept last."""
    design = np.column_stack([inputs, np.ones(len(inputs))])
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design @ weights)
        hessian = (design.T * probs * (1 - probs)) @ design + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        weights += np.linalg.solve(
            hessian, design.T @ (y_true - probs) - _RIDGE_PENALTY * weights
        )
    return weights


def _linear_predictor(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return inputs @ weights[:-1] + weights[-1]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
