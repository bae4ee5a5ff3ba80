"""Train one classifier per group, for any number of groups and arbitrarily skewed group sizes.

Each group is trained exactly as `chartwatch.training.runs` would train it alone. Its replicas are
packed into parts of bounded size and its state is a DataFrame row, so no model is collected to the
driver. Single-part groups average their replicas within the task, which is equivalent but faster.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwatch.domain import SERIES_LENGTH
from chartwatch.model.classifier import Classifier, Normalizer, unpack_series
from chartwatch.model.descent import Settings
from chartwatch.model.network import weight_count
from chartwatch.operators.lookup import lookup_join
from chartwatch.operators.scaling import fit_normalizer
from chartwatch.session import cached, truncate_lineage, materialize
from chartwatch.training.fitting import EPOCHS
from chartwatch.training.runs import Run, mix, train_replicas
from chartwatch.training.shards import (
    iter_rows,
    assign_parts,
    pack_parts,
    unpack_replicas,
)
from chartwatch.training.summation import sum_pairwise, tree_reduce_parts

_EXAMPLES_PER_BUNDLE = 2048
_REPLICAS_PER_PART = 16
_STATE_SCHEMA = "id BIGINT, n_parts BIGINT, part BIGINT, vector ARRAY<DOUBLE>"


def fit_per_group(
    examples: DataFrame,
    group_col: str,
    position_col: str,
    settings: Settings = Settings(),
    epochs: int = EPOCHS,
    replicas_per_part: int = _REPLICAS_PER_PART,
) -> DataFrame:
    """Fit one model per group, returning ``n_train``, ``norm_mean``, ``norm_std`` and ``weights``.

    ``group_col`` holds an integer ID and ``position_col`` an integer unique within the group. Each
    model depends only on its group's examples, not on ``replicas_per_part`` (a power of two).
    """
    if replicas_per_part.bit_count() != 1:
        raise ValueError(f"not a power of two: {replicas_per_part}")
    examples_per_part = replicas_per_part * settings.replica_size
    key_exprs = f"{group_col} AS id", f"{position_col} AS number"
    keyed_df = truncate_lineage(examples.selectExpr(*key_exprs, "label", "series_text"))
    stats_df = fit_normalizer(keyed_df, ["id"]).selectExpr(
        "*", f"n_values DIV {SERIES_LENGTH} AS n_train"
    )
    groups_df = materialize(
        stats_df.selectExpr("*", f"ceil(n_train / {examples_per_part}) AS n_parts")
    )
    max_parts, n_examples = groups_df.selectExpr("max(n_parts)", "sum(n_train)").first()
    cores = examples.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        cores, (n_examples or 0) // (_REPLICAS_PER_PART * settings.replica_size)
    )

    assigned_df = assign_parts(keyed_df, ["id", "number"], examples_per_part, ["id"])
    partitioned_df = lookup_join(
        assigned_df, groups_df, ["id"], "position"
    ).repartition(n_partitions, "id", "part")
    parts_df = truncate_lineage(
        pack_parts(partitioned_df, ["id", "part", "n_parts", "norm_mean", "norm_std"])
    )
    states_df = _average_states(
        _train_parts(parts_df.where("n_parts = 1"), settings, epochs), settings
    )
    if (max_parts or 0) > 1:
        multipart_states_df = _train_and_average(
            parts_df.where("n_parts > 1"), max_parts, settings, epochs
        )
        states_df = states_df.unionByName(multipart_states_df)
    weights_expr = f"slice(state, 1, {weight_count(settings.n_units)}) AS weights"
    return groups_df.join(states_df.hint("merge"), "id").selectExpr(
        f"id AS {group_col}", "n_train", "norm_mean", "norm_std", weights_expr
    )


def count_correct_per_group(
    examples: DataFrame, models: DataFrame, group_col: str, position_col: str
) -> DataFrame:
    """Return ``n_examples`` and ``n_correct`` for each group that has both examples and a model.

    Examples are bundled before the join to avoid copying the model weights onto every row.
    """

    def count_correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle in iter_rows(batches):
            model = Classifier(
                _row_to_normalizer(bundle), np.asarray(bundle["weights"].values)
            )
            labels, texts = bundle["examples"].values.flatten()
            predictions = model.log_probabilities(*unpack_series(texts)).argmax(axis=1)
            is_correct = predictions == np.asarray(labels)
            yield pa.record_batch(
                {
                    group_col: [bundle[group_col]],
                    "n": [len(is_correct)],
                    "hits": [is_correct.sum()],
                }
            )

    bundle_start = F.expr(
        f"{position_col} - pmod({position_col}, {_EXAMPLES_PER_BUNDLE}) AS start"
    )
    bundles_df = examples.groupBy(
        F.expr(f"bigint({group_col}) AS {group_col}"), bundle_start
    ).agg(F.expr("collect_list(struct(label, series_text)) AS examples"))
    params_df = models.select(group_col, "norm_mean", "norm_std", "weights")
    joined_df = lookup_join(bundles_df, params_df, [group_col], "start").dropna(
        subset="weights"
    )
    grouped_counts = joined_df.mapInArrow(
        count_correct, f"{group_col} LONG, n LONG, hits LONG"
    ).groupBy(group_col)
    return grouped_counts.agg(
        F.expr("sum(n) AS n_examples"), F.expr("sum(hits) AS n_correct")
    )


def _train_and_average(
    parts_df: DataFrame, max_parts: int, settings: Settings, epochs: int
) -> DataFrame:
    """Train multi-part groups. Parts stay cached in place; each epoch shuffles only the states."""
    with cached(parts_df.repartition(parts_df.count(), "id", "part")) as parts_df:
        input_df = parts_df
        for _ in range(epochs):
            totals_df = tree_reduce_parts(
                _train_parts(input_df, settings, 1), ["id", "n_parts"], max_parts
            )
            states_df = truncate_lineage(_average_states(totals_df, settings))
            part_expr = "explode(sequence(0, int(n_parts) - 1)) AS part"
            part_states_df = states_df.selectExpr("id", part_expr, "state")
            input_df = parts_df.join(
                part_states_df.hint("shuffle_hash"), ["id", "part"]
            )
        return states_df


def _average_states(totals_df: DataFrame, settings: Settings) -> DataFrame:
    """Compute each group's weighted mean ``state`` from its summed replicas, as `mix` does."""
    weighted_sum = f"slice(vector, 2, {3 * weight_count(settings.n_units) + 1})"
    return totals_df.selectExpr(
        "id", "n_parts", f"transform({weighted_sum}, x -> x / vector[0]) AS state"
    )


def _train_parts(parts_df: DataFrame, settings: Settings, epochs: int) -> DataFrame:
    """Train each part, from its ``state`` if present, and sum the final epoch's replica vectors."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part_batch in batched(iter_rows(batches), _REPLICAS_PER_PART):
            yield _train_part_batch(part_batch, settings, epochs)

    return parts_df.mapInArrow(train_partition, _STATE_SCHEMA)


def _train_part_batch(
    parts: Sequence[pa.StructScalar], settings: Settings, epochs: int
) -> pa.RecordBatch:
    runs = [Run.fresh(settings, _row_to_normalizer(part)) for part in parts]
    if "state" in parts[0]:
        runs = [
            replace(run, state=np.asarray(p["state"].values))
            for run, p in zip(runs, parts)
        ]
    replicas = [unpack_replicas(part, settings.replica_size) for part in parts]
    for _ in range(epochs):
        totals = [
            sum_pairwise(enumerate(vectors))
            for vectors in train_replicas(list(zip(runs, replicas)))
        ]
        runs = list(map(mix, runs, totals))
    keys = {
        name: [part[name].as_py() for part in parts]
        for name in ("id", "n_parts", "part")
    }
    return pa.record_batch(keys | {"vector": totals})


def _row_to_normalizer(row: pa.StructScalar) -> Normalizer:
    return Normalizer(row["norm_mean"].as_py(), row["norm_std"].as_py())
