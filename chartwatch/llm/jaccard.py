"""Exact Jaccard self-join on word shingles, and near-duplicate clustering based on it.

Documents are partitioned into `cells`, and each cell is self-joined using a count-vector R-tree
(`rtree`). A cell too large for one task is first split into overlapping random parts, which finds
most of its connectivity. Documents outside its largest component are then joined against the whole
cell, tile by tile. No connection is missed, and pairs within large duplicate clusters are never
enumerated.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwatch.llm.cells import SimilaritySettings, assign_cells
from chartwatch.llm.components import connected_components
from chartwatch.llm.rtree import CountVectorTree
from chartwatch.llm.words import WORD_PATTERN
from chartwatch.operators.lookup import lookup_join
from chartwatch.session import get_shuffle_partitions, materialize

# A document's cost to a task, in shingles. The constant also caps the number of tiny documents.
_DOC_WEIGHT_SQL = "(n_shingles + 256)"
_EDGE_DTYPE = np.dtype([("a", np.intp), ("b", np.intp), ("jaccard", np.float64)])


def similarity_classes(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_bytes: int | None = None,
    task_shingles: int = 1 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each ``doc_id, text`` row.

    ``component_id`` is the minimum ``doc_id`` in the row's connected component of similar texts.
    Matching is ASCII case-insensitive, and shingles are compared by hash. ``block_bytes`` and
    ``task_shingles`` limit the data per task and do not affect the result.

    A text shorter than the shingle size counts as one shingle. Rows with a null text, no words or
    a null id match nothing. Rows with duplicate ids are all returned, in the same component.
    Other columns are ignored, and empty input produces empty output.
    """
    assigned_df = materialize(assign_cells(docs, similarity, block_bytes))
    task_shingles = _balanced_task_limit(assigned_df, task_shingles)
    members, large_cells = _cell_members(assigned_df, task_shingles)
    part_ids_sql = ", ".join(
        f"pmod(xxhash64({seed}, doc_id), nvl(2 * n_parts, 1))" for seed in (0, 1)
    )
    parts = members.withColumn(
        "tile", F.expr(f"explode(array_distinct(array({part_ids_sql})))")
    )
    components = connected_components(_join_tiles(parts, similarity, spanning=True))
    if not large_cells.isEmpty():
        labeled_df = _with_component_id(members.where("n_parts > 1"), components)
        edges = _join_tiles(
            _build_remaining_tiles(labeled_df, task_shingles), similarity, spanning=True
        )
        components = connected_components(edges.drop("jaccard").union(components))
    return _with_component_id(assigned_df.select("doc_id", "n_shingles"), components)


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_bytes: int | None = None,
    task_shingles: int = 1 << 20,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts as ``a < b, jaccard``, and a document mapping.

    Each distinct text is represented by its minimum id. The second DataFrame maps each ``doc_id``
    to its ``representative``. Edge cases are handled as in `similarity_classes`, which is the
    better choice when n near duplicates would produce n² pairs.
    """
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    texts = materialize(docs.groupBy("text").agg(F.min("doc_id").alias("doc_id")))
    members, _ = _cell_members(
        materialize(assign_cells(texts, similarity, block_bytes)), task_shingles
    )
    parts = members.withColumn(
        "part", F.expr("pmod(xxhash64(doc_id), nvl(n_parts, 1))")
    )
    pairs = _join_tiles(
        _replicate_to_tiles(parts, "nvl(n_parts, 1)"), similarity, spanning=False
    )
    unique_pairs = pairs.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "jaccard"
    ).distinct()

    texts_with_words = texts.where(F.col("text").rlike(WORD_PATTERN))
    representatives = texts_with_words.select(digest, F.col("doc_id").alias("first"))
    joined_df = lookup_join(
        docs.select("doc_id", digest), representatives, ["digest"], "doc_id"
    )
    representative_sql = "if(first < doc_id, first, doc_id) AS representative"
    return unique_pairs, joined_df.selectExpr("doc_id", representative_sql)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the minimum-id row of each component unchanged, deduplicating repeated rows."""
    components = similarity_classes(docs, similarity)
    duplicate_ids = components.where("doc_id != component_id").select("doc_id")
    representatives = docs.join(duplicate_ids, "doc_id", "left_anti")
    return representatives.dropDuplicates(["doc_id", "text"]).to(docs.schema)


def _balanced_task_limit(assigned_df: DataFrame, max_shingles: int) -> int:
    """Lower the per-task limit so a large cell does not become a straggler among small tasks."""
    (total_weight,) = assigned_df.selectExpr(
        f"nvl(sum({_DOC_WEIGHT_SQL} * size(cells)), 0)"
    ).first()
    return min(
        max(
            3 * total_weight // get_shuffle_partitions(assigned_df.sparkSession),
            max_shingles // 16,
        ),
        max_shingles,
    )


def _cell_members(
    assigned_df: DataFrame, task_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return one row per document and cell (``n_parts`` set if oversized), and oversized cells."""
    members = assigned_df.selectExpr(
        "doc_id", "n_shingles", "text", "explode(cells) AS cell"
    )
    n_parts = F.expr(f"ceil(sum({_DOC_WEIGHT_SQL}) / {task_shingles}) AS n_parts")
    large_cells = materialize(members.groupBy("cell").agg(n_parts).where("n_parts > 1"))
    return lookup_join(members, large_cells, ["cell"], "doc_id"), large_cells


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined_df = df.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return joined_df.select(
        *df.columns, F.coalesce("component", "doc_id").alias("component_id")
    )


def _build_remaining_tiles(members: DataFrame, task_shingles: int) -> DataFrame:
    """Build tiles pairing each part outside a cell's largest component with all the cell's parts.

    Parts outside the largest component are numbered first.
    """
    texts = materialize(members.dropDuplicates(["cell", "component_id", "text"]))
    component_weights = texts.groupBy("cell", "component_id").agg(
        F.expr(f"sum({_DOC_WEIGHT_SQL}) AS weight")
    )
    cell_stats = component_weights.groupBy("cell").agg(
        F.expr("max(struct(weight, component_id)).component_id AS largest"),
        F.expr(f"ceil(max(weight) / {task_shingles}) AS n_inside"),
        F.expr(f"ceil((sum(weight) - max(weight)) / {task_shingles}) AS n_outside"),
    )
    unresolved_df = lookup_join(
        texts, materialize(cell_stats), ["cell"], "doc_id"
    ).where("n_outside > 0")
    part_sql = """if(component_id = largest,
        n_outside + pmod(xxhash64(doc_id), n_inside), pmod(xxhash64(doc_id), n_outside))"""
    n_partners_sql = "n_outside + if(component_id = largest, 0, n_inside)"
    return _replicate_to_tiles(
        unresolved_df.withColumn("part", F.expr(part_sql)), n_partners_sql
    )


def _replicate_to_tiles(members: DataFrame, n_partners_sql: str) -> DataFrame:
    """Replicate each row to every ``tile`` pairing its ``part`` with one below ``n_partners_sql``."""
    replicated_df = members.selectExpr(
        "*", f"explode(sequence(0, {n_partners_sql} - 1)) AS partner"
    )
    tile = F.expr("shiftleft(least(part, partner), 32) + greatest(part, partner)")
    return replicated_df.withColumn("tile", tile)


def _join_tiles(
    tiles: DataFrame, similarity: SimilaritySettings, spanning: bool
) -> DataFrame:
    """Self-join each tile of each cell and return the verified ``a, b, jaccard`` edges."""

    def self_join_tile(table: pa.Table) -> pa.Table:
        edges = np.empty(0, _EDGE_DTYPE)
        if len(table) > 1:
            tree = CountVectorTree(list(similarity.shingle_sets(table["text"])))
            edges = np.fromiter(
                tree.links(similarity.min_percent, spanning), _EDGE_DTYPE
            )
        endpoints = {side: table["doc_id"].take(edges[side]) for side in "ab"}
        return pa.table(endpoints | {"jaccard": edges["jaccard"]})

    df = tiles.select("cell", "tile", "doc_id", "text")
    partitioned_df = df.repartition(
        get_shuffle_partitions(tiles.sparkSession), "cell", "tile"
    )
    return partitioned_df.groupBy("cell", "tile").applyInArrow(
        self_join_tile, "a BIGINT, b BIGINT, jaccard DOUBLE"
    )
