"""Versioned classifier storage. Each version is one row holding its weights and normalizer."""

import json
import logging
from collections.abc import Callable, Iterator
from dataclasses import asdict, replace
from datetime import UTC, datetime
from functools import reduce
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from chartwatch.model.classifier import Classifier, Normalizer
from chartwatch.model.descent import Settings
from chartwatch.model.network import weight_count
from chartwatch.operators.ordering import running_max
from chartwatch.session import truncate_lineage
from chartwatch.sources.commits import AppendTable, KeyedTable
from chartwatch.sources.tables import SCHEMAS, create_empty_df, create_small_df

log = logging.getLogger(__name__)

MODEL_SCHEMA = SCHEMAS["saved_models"] + ", n_units INT, settings STRING"

# Model versions per pass over the data. Each group (about 1 MB) is serialized with every task.
MODEL_GROUP_SIZE = 250
# Above this many commits, listing them is slower than reading the compacted copy.
_MOST_LISTED_COMMITS = 32


class NoUsableModel(LookupError):
    """Raised when the requested model is missing or invalid."""


class ModelStore:
    """A directory of immutable model versions.

    Any Parquet table with the ``saved_models`` schema can be read as a store. Versions are
    ordered by ``saved_at`` and then ``model_id``, and the latest valid one is *current*.

    A store with many commits also maintains an auto-compacted copy of all its versions and reads
    from that copy. Files added to such a store by external writers are not visible.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._table = AppendTable(spark, path, MODEL_SCHEMA)
        self._compacted = KeyedTable(
            spark, f"{path}/_compacted", MODEL_SCHEMA, ["model_id"]
        )

    def rows(self) -> DataFrame:
        """Return all versions, with the validation error in ``defect`` (null if valid)."""
        if self._is_compacted():
            df = self._compacted.read()
        elif self._table.folder.exists():
            df = self.spark.read.schema(MODEL_SCHEMA).parquet(
                self.path, recursiveFileLookup=True
            )
        else:
            df = create_empty_df(self.spark, MODEL_SCHEMA)
        return df.withColumn("defect", _validation_error())

    def usable(self) -> DataFrame:
        """Return the versions that are valid for scoring."""
        return self.rows().where("defect IS NULL").drop("defect")

    def newest(self, limit: int) -> list[Classifier]:
        """Return up to ``limit`` valid versions, newest first."""
        sorted_df = self.usable().orderBy("saved_at", "model_id", ascending=False)
        return [_row_to_classifier(row) for row in sorted_df.take(limit)]

    def history(self) -> Iterator[Classifier]:
        """Iterate over all valid versions, oldest first, fetching them in batches."""
        latest = self.newest(MODEL_GROUP_SIZE + 1)
        return (
            reversed(latest)
            if len(latest) <= MODEL_GROUP_SIZE
            else _iter_sorted_models(self.usable())
        )

    def in_force(self, timestamps_df: DataFrame) -> Iterator[Classifier]:
        """Like `history`, limited to versions current as of any time in ``timestamps_df``.

        ``timestamps_df`` must have a single column. If all valid versions fit in one group, they
        are returned unfiltered to avoid the as-of lookup.
        """
        latest = self.newest(MODEL_GROUP_SIZE + 1)
        if len(latest) <= MODEL_GROUP_SIZE:
            return reversed(latest)
        valid_df = self.usable()
        saves_df = valid_df.selectExpr(
            "saved_at AS time", "struct(saved_at, model_id) AS version"
        )
        events_df = saves_df.unionByName(
            timestamps_df.toDF("time").distinct(), allowMissingColumns=True
        )
        flagged_df = events_df.selectExpr("*", "version IS NULL AS is_use")
        as_of_df = running_max(flagged_df, [], ["time", "is_use"], "version", "current")
        active_ids_df = as_of_df.where("is_use").select("current.model_id").distinct()
        return _iter_sorted_models(
            valid_df.join(active_ids_df, "model_id", "left_semi")
        )

    def load(self, model_id: int | None = None) -> Classifier:
        """Load the version with ``model_id``, or the current version by default."""
        if model_id is None:
            matches = self.newest(1)
        else:
            matches = map(
                _row_to_classifier,
                self.usable().where(F.col("model_id") == model_id).take(1),
            )
        for model in matches:
            return model
        description = "model" if model_id is None else f"model {model_id}"
        raise NoUsableModel(f"no usable {description} in {self.path}")

    def save(
        self, model: Classifier, settings: Settings | None = None, model_id: int = 1
    ) -> Classifier:
        """Save a model as the new current version and return it with its ID and timestamp.

        ``model_id`` is increased if necessary to exceed all existing IDs. Saving the current
        model again is a no-op, so jobs are safe to retry.
        """
        mean = model.normalizer.mean
        std = model.normalizer.std
        if not (np.isfinite([mean, std, *model.weights]).all() and std > 0):
            raise ValueError("refusing to save a model that has diverged")
        saved_at = datetime.now(UTC).replace(tzinfo=None)
        if self._table.folder.exists():
            for current in self.newest(1):
                same_weights = np.array_equal(current.weights, model.weights)
                if same_weights and current.normalizer == model.normalizer:
                    return current
                saved_at = max(saved_at, current.saved_at)
            for (max_id,) in (
                self.rows().select("model_id").orderBy(F.desc("model_id")).take(1)
            ):
                model_id = max(model_id, max_id + 1)
        settings_json = settings and json.dumps(asdict(settings))
        row = model_id, saved_at, mean, std, model.weights, model.n_units, settings_json
        self._add(create_small_df(self.spark, [row], MODEL_SCHEMA))
        return replace(model, model_id=model_id, saved_at=saved_at)

    def copy_from(self, source: "ModelStore") -> None:
        """Copy valid versions missing from this store, and log a warning for each invalid one."""
        invalid_df = (
            source.rows().where("defect IS NOT NULL").select("model_id", "defect")
        )
        for model_id, defect in invalid_df.toLocalIterator():
            log.warning("refused model %d of %s: %s", model_id, source.path, defect)
        self._add(source.usable().join(self.rows(), "model_id", "left_anti"))

    def _add(self, versions_df: DataFrame) -> None:
        was_compacted = self._is_compacted()
        commit_number = self._table.next_number()
        self._table.write(versions_df)
        if commit_number >= _MOST_LISTED_COMMITS:
            missing_df = (
                self._table.read_part(commit_number)
                if was_compacted
                else self.rows().drop("defect")
            )
            self._compacted.write(missing_df, f"{commit_number + 1}-commits")

    def _is_compacted(self) -> bool:
        """Return whether the compacted copy is up to date. A failed save can leave it stale."""
        n_commits = self._table.next_number()
        return n_commits > _MOST_LISTED_COMMITS and self._compacted.has(
            f"{n_commits}-commits"
        )


def map_model_groups[T](
    models: Iterator[T], func: Callable[[list[T]], DataFrame]
) -> DataFrame:
    """Apply ``func`` to models in groups of `MODEL_GROUP_SIZE` and union the results.

    Every result except the last has its lineage truncated so the group's weights can be freed.
    """
    groups = map(list, batched(models, MODEL_GROUP_SIZE))
    materialized_dfs = []
    last_df = func(next(groups, []))
    for group in groups:
        materialized_dfs.append(truncate_lineage(last_df))
        last_df = func(group)
    return reduce(DataFrame.unionByName, materialized_dfs, last_df)


def _iter_sorted_models(versions_df: DataFrame) -> Iterator[Classifier]:
    sort_cols = "saved_at", "model_id"
    partitioned_df = versions_df.repartitionByRange(
        versions_df.count() // MODEL_GROUP_SIZE + 1, *sort_cols
    )
    return map(
        _row_to_classifier,
        partitioned_df.sortWithinPartitions(*sort_cols).toLocalIterator(),
    )


def _validation_error() -> Column:
    expected_size = weight_count(F.expr(f"coalesce(n_units, {Settings.n_units})"))
    valid_normalizer = (
        "greatest(abs(norm_mean), norm_std) < double('inf') AND norm_std > 0"
    )
    has_invalid_weight = (
        "exists(weights, weight -> (abs(weight) < double('inf')) IS NOT TRUE)"
    )
    return (
        F.when(
            F.expr(f"norm_mean IS NULL OR ({valid_normalizer}) IS NOT TRUE"),
            "bad_normalizer",
        )
        .when(~F.array_size("weights").eqNullSafe(expected_size), "wrong_size")
        .when(F.expr(has_invalid_weight), "bad_weight")
    )


def _row_to_classifier(row: Row) -> Classifier:
    normalizer = Normalizer(row.norm_mean, row.norm_std)
    return Classifier(normalizer, np.array(row.weights), row.model_id, row.saved_at)
