"""Train a PII detector and apply it as column expressions."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwatch.llm.expressions import let, running_max, extract_spans
from chartwatch.llm.pii.boosting import (
    BoostedTrees,
    fit_calibration,
    fit_boosted_trees,
    sigmoid,
)
from chartwatch.llm.pii.candidates import (
    HIGH_CONFIDENCE_GENERATORS,
    AMBIGUOUS_GENERATORS,
    FEATURES,
    feature_vector_sql,
    candidates_sql,
)

_HOLDOUT_INTERVAL = 4
_MIN_THRESHOLD = 0.5


@dataclass(frozen=True)
class Detector:
    """A PII detector: boosted trees, calibration coefficients and a probability threshold per kind.

    Each row's text is processed independently and in full, so other columns have no effect and
    duplicate rows get identical results. Null or empty text has no spans and is left unchanged.
    """

    forest: BoostedTrees
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def spans(self, text: str = "text") -> Column:
        """Return the ``kind, start, end, probability, is_certain`` of each span, ordered by start.

        Offsets are in code points and the end is exclusive. High-confidence matches are always
        included. Other candidates must exceed their threshold and not be contained in another span.
        """
        return F.expr(let(self._spans("_text"), _text=f"nvl({text}, '')"))

    def redacted(self, text: str = "text") -> Column:
        """Return the text with each span replaced by ``[KIND]``. Overlapping spans are merged."""
        gaps = """transform(array_prepend(reached, 0), (upto, i) -> struct(
            upto AS start, greatest(upto, nvl(get(spans, i).start, length(_text))) AS end))"""
        starts_new_span = "get(spans, i).start >= nvl(get(reached, i - 1), 0)"
        tagged_segment = f"concat(kept, if({starts_new_span}, concat('[', upper(spans[i].kind), ']'), ''))"
        redacted_text = let(
            f"array_join(transform({extract_spans('_text', gaps)}, (kept, i) -> {tagged_segment}), '')",
            reached=running_max("spans.end"),
        )
        result = f"if(size(spans) = 0, {text}, {redacted_text})"
        return F.expr(let(result, _text=f"nvl({text}, '')", spans=self._spans("_text")))

    def _spans(self, text: str) -> str:
        def scored_spans_sql(generators, probability: str, is_certain: bool) -> str:
            return f"""transform({candidates_sql(text, generators)}, c -> struct(
                c.start, -c.end AS back, {not is_certain} AS is_added, c.kind, c.end,
                {probability} AS probability))"""

        margin = let(self.forest.sql("x"), x=feature_vector_sql())
        probability = (
            f"1 / (1 + exp(-({self.slope!r}D * {margin} + {self.intercept!r}D)))"
        )
        threshold_entries = ", ".join(
            f"'{kind}', {threshold!r}D" for kind, threshold in self.thresholds.items()
        )
        selected = f"""filter({scored_spans_sql(AMBIGUOUS_GENERATORS, probability, False)},
            s -> s.probability > map({threshold_entries})[s.kind])"""
        return let(
            """transform(
                filter(ordered, (s, i) -> NOT s.is_added OR s.end > nvl(get(covered, i - 1), 0)),
                s -> struct(s.kind, s.start, s.end, s.probability, NOT s.is_added AS is_certain)
                )""",
            ordered=f"sort_array(concat({scored_spans_sql(HIGH_CONFIDENCE_GENERATORS, '1D', True)}, {selected}))",
            covered=running_max("ordered.end"),
        )


def fit_detector(
    examples: DataFrame, min_precision: float = 0.98, max_candidates: int = 100_000
) -> Detector:
    """Fit a detector on rows of ``text`` labelled with the ``start, end`` of their PII ``spans``.

    A candidate is positive if its overlap with a labelled span covers at least 80% of both. The
    trees are fitted on a deterministic sample of at most ``max_candidates``. A quarter of the texts
    are held out to calibrate probabilities and select, for each kind, the lowest threshold of at
    least 0.5 that achieves ``min_precision``. With no examples, only high-confidence formats are
    detected.
    """
    overlap = "least(c.end, s.end) - greatest(c.start, s.start)"
    is_match = f"5 * ({overlap}) >= 4 * greatest(c.end - c.start, s.end - s.start)"
    candidates = examples.selectExpr(
        "text", "spans", f"explode({candidates_sql('text', AMBIGUOUS_GENERATORS)}) AS c"
    )
    labelled = candidates.selectExpr(
        "xxhash64(text) AS draw",
        "c.kind",
        f"{feature_vector_sql()} AS features",
        f"nvl(exists(spans, s -> {is_match}), false) AS label",
    )
    sample = labelled.orderBy(*labelled.columns).limit(max_candidates).collect()
    features = np.array([row.features for row in sample], int).reshape(
        -1, len(FEATURES)
    )
    labels = np.array([row.label for row in sample], bool)
    kinds = np.array([row.kind for row in sample], str)
    held_out = np.array([row.draw % _HOLDOUT_INTERVAL == 0 for row in sample], bool)

    model = fit_boosted_trees(features[~held_out], labels[~held_out])
    margins, labels, kinds = (
        model.margins(features[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    slope, intercept = fit_calibration(margins, labels)
    probs = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _select_threshold(
            probs[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in dict.fromkeys(generator.kind for generator in AMBIGUOUS_GENERATORS)
    }
    return Detector(model, slope, intercept, thresholds)


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest probability threshold that achieves ``min_precision``."""
    thresholds = np.unique(np.append(probs[probs > _MIN_THRESHOLD], _MIN_THRESHOLD))
    n_predicted_positive = len(probs) - np.searchsorted(
        np.sort(probs), thresholds, "right"
    )
    n_true_positive = labels.sum() - np.searchsorted(
        np.sort(probs[labels]), thresholds, "right"
    )
    return float(
        thresholds[np.argmax(n_true_positive >= min_precision * n_predicted_positive)]
    )
