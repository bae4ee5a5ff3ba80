"""Tests for dataset preparation, import and refresh, including text file input and output."""

import logging
import math
from collections import Counter
from dataclasses import replace
from itertools import chain
from pathlib import Path

import pytest

from chartwatch.operators.scaling import fit_normalizer
from chartwatch.plans.datasets import import_examples, prepare_corpora
from chartwatch.plans.refresh import LatestSeries
from chartwatch.queries import corpora, datasets
from chartwatch.queries import sql_parts as sql
from chartwatch.queries.inputs import read_corpus_tables
from chartwatch.sources.inputs import open_numbered_files
from chartwatch.sources.numbered_files import read_file_tables
from chartwatch.sources.tables import create_small_df
from chartwatch.sources.text_files import read_corpus_folder
from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows

ACCEPTED_SQL = (
    f"WITH {sql.LINES} SELECT corpus_id, line_no, label, series_text FROM accepted"
)


def read_text_lines(directory: Path) -> list[str]:
    return list(
        chain.from_iterable(
            path.read_text().splitlines() for path in sorted(directory.glob("part-*"))
        )
    )


def test_prepare_retains_shuffles_and_exports_all_accepted_lines(
    spark, medium_dir, tmp_path, configure, caplog
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    caplog.set_level(logging.INFO, "chartwatch")
    rows = prepare_corpora(
        *read_corpus_tables(spark, medium_dir), str(tmp_path)
    ).collect()
    assert_same_rows(
        [row[:4] for row in rows], fetch_sql_rows(medium_dir, ACCEPTED_SQL)
    )
    n_train = len(rows) * 75 // 100
    n_validate = len(rows) * 15 // 100
    split_sizes = dict(
        train=n_train, validate=n_validate, test=len(rows) - n_train - n_validate
    )
    for split, n in split_sizes.items():
        split_rows = sorted(
            (row for row in rows if row.split == split), key=lambda row: row.split_idx
        )
        assert [row.split_idx for row in split_rows] == list(range(n))
        assert read_text_lines(tmp_path / "text" / f"split={split}") == [
            row.series_text for row in split_rows
        ]
        assert f"{n} series for {split}" in caplog.text
        for column in ("label", "corpus_id"):
            value_counts = Counter(row[column] for row in split_rows)
            for value, total in Counter(row[column] for row in rows).items():
                assert abs(
                    value_counts[value] - n * total / len(rows)
                ) <= 3 * math.sqrt(n)
    rejected_sql = f"""SELECT corpus_id, line_no, verdict FROM ({corpora.LABEL_CORPUS_LINES_SQL})
        WHERE verdict != 'accepted' """
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").drop("line_text"),
        fetch_sql_rows(medium_dir, rejected_sql),
    )


def test_prepare_rerun_removes_stale_partitions(
    spark, odd_dir, empty_dir, tmp_path, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    (tmp_path / "notes.txt").write_text("not the job's")
    assert (
        prepare_corpora(*read_corpus_tables(spark, odd_dir), str(tmp_path)).count() > 0
    )
    assert (
        prepare_corpora(*read_corpus_tables(spark, empty_dir), str(tmp_path)).count()
        == 0
    )
    assert not list(tmp_path.glob("*/split=*"))
    assert (tmp_path / "notes.txt").exists()


def test_prepare_does_not_overwrite_unmanaged_directory(spark, odd_dir, tmp_path):
    (tmp_path / "series").mkdir()
    (tmp_path / "series" / "notes.txt").write_text("not the job's")
    with pytest.raises(FileExistsError):
        prepare_corpora(*read_corpus_tables(spark, odd_dir), str(tmp_path))
    assert (tmp_path / "series" / "notes.txt").exists()


def test_preparation_steps_match_full_job(spark, odd_dir):
    prepared_df = corpora.prepare_dataset(spark, odd_dir)
    assert_same_rows(
        corpora.exact_split(spark, odd_dir),
        prepared_df.drop("series_text", "split_idx"),
    )
    assert_same_rows(
        corpora.write_series_csv(spark, odd_dir),
        prepared_df.select("split", "split_idx", "series_text"),
    )
    train_rows = (
        prepared_df.where("split = 'train'")
        .drop("label", "series_text", "split")
        .collect()
    )
    assert_same_rows(
        corpora.seeded_shuffle(spark, odd_dir).where(f"position < {len(train_rows)}"),
        train_rows,
    )


@pytest.mark.parametrize(
    ("query", "sizes"),
    [
        (corpora.split_fixed_counts, lambda n: (450, 90)),
        (corpora.write_split_dataset, lambda n: (450, 90)),
        (corpora.number_within_split, lambda n: (n * 75 // 100, n * 15 // 100)),
    ],
)
def test_splits_each_corpus_independently(spark, medium_dir, query, sizes):
    splits_df = query(spark, medium_dir)
    line_keys = [row[:2] for row in fetch_sql_rows(medium_dir, ACCEPTED_SQL)]
    assert_same_rows(splits_df.select("corpus_id", "line_no"), line_keys)
    expected_positions = []
    for corpus_id, n in Counter(corpus_id for corpus_id, _ in line_keys).items():
        limits = zip(("train", "validate", "test"), (*sizes(n), n))
        expected_positions += [
            (corpus_id, split, k) for split, limit in limits for k in range(limit)
        ][:n]
    assert_same_rows(
        splits_df.select("corpus_id", "split", "split_idx"), expected_positions
    )


@pytest.mark.parametrize("piece_bytes", ["97", "128m"])
def test_numbers_lines_without_checkpoint_regardless_of_partition_size(
    spark, tmp_path, configure, monkeypatch, piece_bytes
):
    configure("spark.sql.files.maxPartitionBytes", piece_bytes)
    lines = ["", "1 2\r", "same", "same", "", "", "ü" * 300, *map(str, range(400)), ""]
    root = tmp_path / "raw files"
    (root / "corpus_id=-4").mkdir(parents=True)
    for name in ("17.txt", "corpus_id=-4/part-0.txt", "charts.data", "17.data"):
        (root / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", None)
    numbered_df = read_corpus_folder(spark, str(root))
    configure("spark.sql.files.maxPartitionBytes", "211")
    rows = numbered_df.collect()
    corpus_ids = {row.corpus_id for row in rows}
    assert len(corpus_ids) == 4 and {17, -4} < corpus_ids
    assert_same_rows(
        rows,
        [(corpus_id, *line) for corpus_id in corpus_ids for line in enumerate(lines)],
    )


def test_text_export_preserves_order_across_files(spark, medium_dir, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.files.maxPartitionBytes", "20000")
    assert_matches_sql(
        datasets.export_series_csv(spark, medium_dir),
        medium_dir,
        datasets.EXPORT_SERIES_CSV_SQL,
    )


def test_import_quarantines_unused_files_and_overwrites_table(
    spark, small_dir, odd_dir, tmp_path
):
    import_examples(read_file_tables(spark, small_dir), str(tmp_path))
    assert_matches_sql(
        import_examples(read_file_tables(spark, odd_dir), str(tmp_path)),
        odd_dir,
        datasets.EXAMPLES_SQL,
    )
    unused_sql = f"FROM ({datasets.AUDIT_NUMBERED_FILES_SQL}) WHERE verdict != 'used'"
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        fetch_sql_rows(odd_dir, unused_sql),
    )


def test_directory_import_matches_table_import_on_dirty_data(
    spark, odd_tables, tmp_path
):
    # Intentionally invalid input: an empty file and hidden files.
    invalid_paths = "validate/features/3.csv", "train/features/_7.csv", ".old/notes"
    features = odd_tables["feature_files"] + [
        (4, name, "", made_up.timestamp_at()) for name in invalid_paths
    ]
    labels = [row for row in odd_tables["label_files"] if "labels/" in row[1]]
    labels.append((4, "validate/labels/3.csv", "1", made_up.timestamp_at()))
    ranges = {"split_ranges": [*odd_tables["split_ranges"], (4, "validate", 0, 9)]}
    files_dir = made_up.write_tables(tmp_path / "data sets", ranges)
    for dataset_id, path, content, _ in features + labels:
        Path(files_dir, str(dataset_id), path).parent.mkdir(parents=True, exist_ok=True)
        Path(files_dir, str(dataset_id), path).write_bytes((content or "").encode())
    tables = {"feature_files": features, "label_files": labels} | ranges

    results = []
    for source in (files_dir, made_up.write_tables(tmp_path / "tables", tables)):
        examples_df = import_examples(
            open_numbered_files(spark, source), f"{source}-out"
        )
        results.append((examples_df, spark.read.parquet(f"{source}-out/quarantine")))
    for from_files, from_tables in zip(*results):
        assert_same_rows(from_files, from_tables)
    reasons = [row.reason for row in results[0][1].where("dataset_id = 4").collect()]
    assert sorted(reasons) == ["malformed", "partner_malformed", "stray", "stray"]


def test_import_reads_each_feature_file_once(spark, odd_dir, tmp_path):
    files = read_file_tables(spark, odd_dir)
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    instrumented_df = files.features.mapInArrow(count_rows, files.features.schema)
    import_examples(replace(files, features=instrumented_df), str(tmp_path))
    assert n_read.value == files.features.count()


def test_fixed_count_splits_preserve_label_distribution(spark, large_dir):
    rows = corpora.split_fixed_counts(spark, large_dir).collect()
    split_label_counts = Counter((row.corpus_id, row.split, row.label) for row in rows)
    label_counts = Counter((row.corpus_id, row.label) for row in rows)
    corpus_sizes = Counter(row.corpus_id for row in rows)
    for (corpus_id, split), n in Counter(
        (row.corpus_id, row.split) for row in rows
    ).items():
        for label in range(6):
            label_fraction = label_counts[corpus_id, label] / corpus_sizes[corpus_id]
            assert abs(
                split_label_counts[corpus_id, split, label] - n * label_fraction
            ) <= 3 * math.sqrt(n)


@pytest.mark.parametrize(
    "loads", [["4, 7, 2", "1, 3, 5, 6"], ["5, 6, 3", "5, 6, 3", "1, 2, 4, 7"]]
)
def test_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path, loads):
    lines_df, files_df = read_corpus_tables(spark, odd_dir)
    for corpus_ids in loads:
        LatestSeries(spark, str(tmp_path)).merge(
            lines_df, files_df.where(f"corpus_id IN ({corpus_ids})")
        )
    assert_matches_sql(
        LatestSeries(spark, str(tmp_path)).read(),
        odd_dir,
        corpora.MERGE_REFETCHED_CORPORA_SQL,
    )


def test_normalizer_uses_minimum_std_for_constant_data(spark):
    constant_df = create_small_df(
        spark, [(",".join(["1000000.1"] * 60),)] * 9, "series_text STRING"
    )
    assert_same_rows(fit_normalizer(constant_df), [(540, 1000000.1, 1e-5)])
