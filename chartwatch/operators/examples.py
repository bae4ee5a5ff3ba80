"""Build examples by joining ``SPLIT/features/N.csv`` files to ``SPLIT/labels/N.csv`` files."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwatch.domain import N_CLASSES, SPLITS
from chartwatch.functions.classes import parse_label
from chartwatch.functions.series import ONE_PER_LINE, parse_series
from chartwatch.operators.lookup import lookup_join

EXAMPLE_KEY = ("dataset_id", "split", "file_no")
FILE_ORDER = ("dataset_id", "file_no")
FEATURES, LABELS = "features", "labels"

# Inclusive (min, max) index bounds by split. Splits may be omitted.
IndexRanges = Mapping[str, tuple[int, int]]


@dataclass(frozen=True)
class NumberedFiles:
    """Feature and label files for any number of datasets, with each split's index range."""

    features: DataFrame
    labels: DataFrame
    ranges: DataFrame

    def only(self, *splits: str) -> "NumberedFiles":
        """Filter to the given splits. The predicate is pushed down to the scans."""
        in_splits = " OR ".join(
            f"startswith(file_path, '{split}/')" for split in splits
        )
        features = self.features.where(in_splits)
        labels = self.labels.where(in_splits)
        return NumberedFiles(
            features, labels, self.ranges.where(F.col("split").isin(*splits))
        )

    def within(self, index_ranges: IndexRanges) -> "NumberedFiles":
        """Return a copy with the given splits' index ranges narrowed in every dataset."""
        ranges = self.ranges
        for split, (lower, upper) in index_ranges.items():
            in_split = F.col("split") == split
            bounds = {
                "min_index": F.greatest("min_index", F.when(in_split, lower)),
                "max_index": F.least("max_index", F.when(in_split, upper)),
            }
            ranges = ranges.withColumns(bounds)
        return replace(self, ranges=ranges)

    def examples(self) -> DataFrame:
        """Return the valid, in-range file pairs with ``label`` and ``series_text``."""
        return self.attach_labels(self.series())

    def series(self) -> DataFrame:
        """Return the valid, numbered feature files with their ``series_text``."""
        valid = validate_features(self.features).where("is_valid AND split IS NOT NULL")
        return valid.select(*EXAMPLE_KEY, "series_text")

    def attach_labels(self, df: DataFrame) -> DataFrame:
        """Add ``label``, dropping rows that have no valid, in-range label file.

        ``df`` derives from `series`. Reducing it first (e.g. to scores) avoids shuffling the series
        text. The join key is unique, so no dataset can skew the join.
        """
        labels = flag_in_range(
            validate_labels(self.labels).where("is_valid"), self.ranges
        )
        return (
            labels.where("in_range")
            .select(*EXAMPLE_KEY, "label")
            .join(df, list(EXAMPLE_KEY))
        )

    def pairs(self) -> DataFrame:
        """Full outer join the feature and label files for `select_examples` and `file_verdicts`."""

        def prepare_join_side(
            validated: DataFrame, kind: str, value_col: str
        ) -> DataFrame:
            flagged = flag_in_range(
                validated, self.ranges, "coalesce(file_no, hash(file_path))"
            )
            join_key = (
                "IF(split IS NULL, kind || ':' || file_path, split || file_no) AS place"
            )
            file_struct = (
                f"struct(file_path, split, file_no, in_range, is_valid) AS {kind}"
            )
            return flagged.selectExpr("dataset_id", join_key, file_struct, value_col)

        features = prepare_join_side(
            validate_features(self.features), FEATURES, "series_text"
        )
        labels = prepare_join_side(validate_labels(self.labels), LABELS, "label")
        return features.join(labels, ["dataset_id", "place"], "full").drop("place")

    def audit(self) -> DataFrame:
        """Return each file's ``verdict``: ``used`` or the first applicable rejection reason."""
        return file_verdicts(self.pairs())

    def require_complete(self) -> None:
        """Raise `FileNotFoundError` unless every index in every range has a valid example."""
        for incomplete in self.counts().where("n_examples < n_expected").take(1):
            found = f"{incomplete.n_examples} of {incomplete.n_expected} {incomplete.split} examples"
            raise FileNotFoundError(
                f"data set {incomplete.dataset_id} has only {found}"
            )

    def counts(self) -> DataFrame:
        """Return the expected, actual and per-label example counts for each index range."""
        count_cols = [f"n{label}" for label in range(N_CLASSES)]
        actual_counts = (
            self.examples()
            .groupBy("dataset_id", "split")
            .agg(
                F.expr("count(*) AS n_examples"),
                *(
                    F.expr(f"count_if(label = {label}) AS {c}")
                    for label, c in enumerate(count_cols)
                ),
            )
        )
        return self.ranges.join(
            actual_counts, ["dataset_id", "split"], "left"
        ).selectExpr(
            "dataset_id",
            "split",
            "greatest(max_index - min_index + 1, 0) AS n_expected",
            *(f"coalesce({c}, 0) AS {c}" for c in ["n_examples", *count_cols]),
        )


def select_examples(pairs: DataFrame) -> DataFrame:
    """Select the valid, in-range examples from `NumberedFiles.pairs`."""
    valid = pairs.where("features.in_range AND features.is_valid AND labels.is_valid")
    return valid.select(
        "dataset_id", "features.split", "features.file_no", "label", "series_text"
    )


def file_verdicts(pairs: DataFrame) -> DataFrame:
    """Return the validation ``verdict`` for each file in `NumberedFiles.pairs`."""

    def verdict_sql(kind: str, other_kind: str) -> str:
        return f"""struct('{kind}' AS kind, {kind}.file_path, CASE
            WHEN {kind}.split IS NULL THEN 'stray'
            WHEN NOT {kind}.in_range THEN 'out_of_range'
            WHEN NOT {kind}.is_valid THEN 'malformed'
            WHEN {other_kind} IS NULL THEN 'unpaired'
            WHEN NOT {other_kind}.is_valid THEN 'partner_malformed'
            ELSE 'used'
        END AS verdict)"""

    verdicts = f"inline(array({verdict_sql(FEATURES, LABELS)}, {verdict_sql(LABELS, FEATURES)}))"
    return pairs.selectExpr("dataset_id", verdicts).dropna(subset="file_path")


def filter_by_index_ranges(
    examples: DataFrame, index_col: str, index_ranges: IndexRanges
) -> DataFrame:
    """Filter stored examples by their split's index range. Splits without one are kept in full."""
    for split, (lower, upper) in index_ranges.items():
        examples = examples.where(
            (F.col("split") != split) | F.col(index_col).between(lower, upper)
        )
    return examples


def validate_features(files: DataFrame) -> DataFrame:
    """Parse feature files, adding path columns, ``status``, ``is_valid`` and ``series_text``."""
    parsed = locate(files, FEATURES).select(
        "*", parse_series("file_text", ONE_PER_LINE)
    )
    return parsed.withColumn("is_valid", F.expr("status = 'valid'"))


def validate_labels(files: DataFrame) -> DataFrame:
    """Parse label files, adding path columns, ``label`` and ``is_valid``."""
    parsed = locate(files, LABELS).withColumn("label", parse_label("file_text"))
    return parsed.withColumn("is_valid", F.expr("label IS NOT NULL"))


def locate(files: DataFrame, kind: str) -> DataFrame:
    """Add ``kind`` and parse ``split`` and ``file_no`` from the path (null if unrecognized)."""
    pattern = rf"r'\A({'|'.join(SPLITS)})/{kind}/(0|[1-9]\d{{0,17}})\.csv\z'"
    path_parts = f"""IF(
        file_path RLIKE {pattern},
        struct(
            substring_index(file_path, '/', 1) AS split,
            try_cast(replace(substring_index(file_path, '/', -1), '.csv') AS BIGINT) AS file_no),
        NULL)"""
    return files.selectExpr("*", f"'{kind}' AS kind", f"inline(array({path_parts}))")


def flag_in_range(
    files: DataFrame, ranges: DataFrame, position_expr: str = "file_no"
) -> DataFrame:
    """Add ``in_range``, which is true if the file's split has a range containing ``file_no``."""
    with_bounds = lookup_join(files, ranges, ["dataset_id", "split"], position_expr)
    in_range = F.expr("(file_no BETWEEN min_index AND max_index) IS TRUE")
    return with_bounds.withColumn("in_range", in_range).drop("min_index", "max_index")
