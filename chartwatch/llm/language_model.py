"""Train a `maxent` language model on a corpus and score documents with it.

Training uses iterative parameter mixing (McDonald et al. 2010). In each round, every shard runs
gradient descent from the same weights, and Spark averages the updates row by row. The weights have
a fixed size, but the vocabulary is unbounded, so it stays in a DataFrame: counts for a bounded
shortlist are broadcast, and rarer tokens are looked up with a join. Tokens are identified by
64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwatch.llm.arrays import to_list_array, byte_view, pieces
from chartwatch.llm.census import group_round_robin
from chartwatch.llm.maxent import (
    FAN_OUT,
    N_LEAVES,
    N_DEDICATED_LEAVES,
    N_SHARED_LEAVES,
    ClassTree,
    Network,
    Tokens,
)
from chartwatch.session import materialize

SMOOTHING = 0.1

_MIN_SHARDS, _N_SLABS, _FAN_IN = 4, 256, 256
_UPDATE_DTYPE = np.dtype([("row", "<i4"), ("uses", "<f4"), ("change", "<f2", FAN_OUT)])
_UPDATES_SCHEMA = "slab INT, shard BIGINT, updates BINARY"
_SCORED_SCHEMA = """doc_id BIGINT, n_tokens BIGINT, listed_log_counts DOUBLE, log_gain DOUBLE,
    unlisted ARRAY<BIGINT>"""


@dataclass(frozen=True)
class ModelSettings:
    """Training settings. Each document is seen once, in one of ``rounds`` rounds.

    ``shard_tokens`` is the target shard size. Each feature has ``2 ** hash_bits`` weight rows per
    level. ``shortlist`` limits how many token counts are broadcast and does not affect scores.
    """

    hash_bits: int = 15
    rate: float = 0.25
    rounds: int = 2
    shard_tokens: int = 1 << 22
    shortlist: int = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the ``token, n`` counts of its training corpus."""

    network: Network
    counts: DataFrame
    n_tokens: int
    n_types: int
    least_listed: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, unigram_score, score`` per ``doc_id, text`` row.

        Tokens are the ASCII-lowercased words plus one end token. Known tokens are those seen in
        training. Both scores are log10 probabilities of the whole text: ``unigram_score`` uses
        counts with additive `SMOOTHING`, and ``score`` uses the model. A null or empty text has
        only the end token. Rows are scored independently, regardless of id. Other columns are
        ignored, and empty input produces empty output.
        """
        partial_scores = materialize(
            self._score_listed(docs).withColumn("row", F.monotonically_increasing_id())
        )
        unlisted_tokens = partial_scores.select(
            "row", F.explode("unlisted").alias("token")
        )
        rare_tokens = unlisted_tokens.join(
            self.counts.where(F.col("n") < self.least_listed), "token"
        )
        rare_stats = rare_tokens.groupBy("row").agg(
            F.expr("count(*) AS n_rare"),
            F.expr(
                f"sum(CAST(log10(n / {SMOOTHING}D + 1) AS DECIMAL(18, 15))) AS rare_gain"
            ),
        )
        log_counts_sql = f"""listed_log_counts + size(unlisted) * log10({SMOOTHING}D)
            + nvl(double(rare_gain), 0)"""
        return partial_scores.join(rare_stats, "row", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "n_tokens - size(unlisted) + nvl(n_rare, 0) AS n_known",
            f"{log_counts_sql} - n_tokens * {self._log_total(1)}D AS unigram_score",
            f"{log_counts_sql} - n_tokens * {self._log_total(N_SHARED_LEAVES)}D + log_gain AS score",
        )

    def _log_total(self, n_unknown: int) -> float:
        return math.log10(self.n_tokens + SMOOTHING * (self.n_types + n_unknown))

    def _score_listed(self, docs: DataFrame) -> DataFrame:
        shortlist_counts = self.counts.where(F.col("n") >= self.least_listed).toArrow()
        log_counts = np.append(
            np.log10(shortlist_counts["n"].to_numpy() + SMOOTHING), 0
        )
        shortlist = pd.Index(shortlist_counts["token"].to_numpy())
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.network, shortlist, log_counts)
        )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in pieces(batch["text"]):
                    yield _score_batch(batch[chunk], *broadcast_model.value)

        return docs.selectExpr("bigint(doc_id)", "text").mapInArrow(
            score_partition, _SCORED_SCHEMA
        )


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Train a model on the full text of every ``doc_id, text`` row, independent of partitioning.

    Null texts are treated as empty, and duplicate rows all count. Ids are only used to distribute
    the rows and may be null. Empty input produces a model with an empty vocabulary.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("draw"), "text")
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "token BIGINT, n BIGINT"
    )
    counts = materialize(partial_counts.groupBy("token").agg(F.sum("n").alias("n")))
    # Safe to collect: N tokens have fewer than √(2N) distinct counts.
    histogram = counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    frequencies = histogram["n"].to_numpy()
    type_counts = histogram["count"].to_numpy()
    n_tokens = int(frequencies @ type_counts)
    min_shortlist_count = (
        int(frequencies[type_counts.cumsum() > settings.shortlist].max(initial=0)) + 1
    )

    network = Network.blank(_build_class_tree(counts), settings.hash_bits)
    n_shards = max(
        math.ceil(n_tokens / settings.rounds / settings.shard_tokens), _MIN_SHARDS
    )
    sharded_df = texts.withColumn(
        "shard", F.expr(f"int(pmod(draw DIV {settings.rounds}, {n_shards}))")
    )
    for round_idx in range(settings.rounds):
        round_df = sharded_df.where(f"pmod(draw, {settings.rounds}) = {round_idx}")
        _train_round(network, round_df, n_shards, settings)
    return LanguageModel(
        network, counts, n_tokens, int(type_counts.sum()), min_shortlist_count
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in pieces(batch["text"], 32 << 20):
            tokens, counts = np.unique(
                Tokens.of(batch["text"][chunk]).hashes, return_counts=True
            )
            yield pa.record_batch({"token": tokens.view(np.int64), "n": counts})


def _build_class_tree(counts: DataFrame) -> ClassTree:
    """Build frequency-based classes. Each shared leaf includes one unknown word's smoothing mass."""
    top_tokens = (
        counts.orderBy(F.desc("n"), "token").limit(N_DEDICATED_LEAVES).toArrow()
    )
    frequent_tokens = top_tokens["token"].to_numpy()
    frequent_counts = top_tokens["n"].to_numpy()
    leaf_stats = counts.groupBy(F.pmod("token", F.lit(N_SHARED_LEAVES))).agg(
        F.sum("n"), F.count("*")
    )
    token_counts, type_counts = np.zeros((2, N_LEAVES), np.int64)
    for leaf, n_tokens, n_types in leaf_stats.collect():
        (
            token_counts[N_DEDICATED_LEAVES + leaf],
            type_counts[N_DEDICATED_LEAVES + leaf],
        ) = (n_tokens, n_types)
    for totals, dedicated_counts in ((token_counts, frequent_counts), (type_counts, 1)):
        np.subtract.at(
            totals,
            N_DEDICATED_LEAVES + frequent_tokens % N_SHARED_LEAVES,
            dedicated_counts,
        )
        totals[: len(frequent_tokens)] = dedicated_counts
    type_counts[N_DEDICATED_LEAVES:] += 1
    return ClassTree(frequent_tokens, token_counts + SMOOTHING * type_counts)


def _train_round(
    network: Network, df: DataFrame, n_shards: int, settings: ModelSettings
) -> None:
    broadcast_network = df.sparkSession.sparkContext.broadcast(network)

    def train_shard(shard: pa.Table) -> pa.Table:
        initial = broadcast_network.value
        shard_id = shard["shard"][0].as_py()
        local = Network.blank(initial.classes, settings.hash_bits)
        local.weights[:], local.uses[:] = initial.weights, initial.uses
        local.descend(Tokens.of(shard.sort_by("draw")["text"]), settings.rate)
        updated_rows = np.flatnonzero(local.uses > initial.uses)
        deltas = local.weights[updated_rows] - initial.weights[updated_rows]
        return _serialize_updates(
            updated_rows,
            local.uses[updated_rows] - initial.uses[updated_rows],
            deltas,
            shard_id,
        )

    updates = group_round_robin(df, "shard", n_shards).applyInArrow(
        train_shard, _UPDATES_SCHEMA
    )
    for _ in range(math.ceil(math.log(n_shards, _FAN_IN))):
        rekeyed_df = updates.withColumn("shard", F.expr(f"shard div {_FAN_IN}"))
        updates = rekeyed_df.groupBy("slab", "shard").applyInArrow(
            _average_updates, _UPDATES_SCHEMA
        )
    mean_updates = byte_view(updates.select("updates").toArrow()["updates"])[0].view(
        _UPDATE_DTYPE
    )
    broadcast_network.destroy()
    network.weights[mean_updates["row"]] += mean_updates["change"]
    network.uses[mean_updates["row"]] += mean_updates["uses"] / n_shards


def _serialize_updates(
    rows: np.ndarray, use_counts: np.ndarray, deltas: np.ndarray, shard_id: int
) -> pa.Table:
    updates = np.rec.fromarrays([rows, use_counts, deltas], dtype=_UPDATE_DTYPE)
    updates = updates.take(np.argsort(rows % _N_SLABS, kind="stable"))
    slabs, slab_starts = np.unique(updates["row"] % _N_SLABS, return_index=True)
    payloads = [part.tobytes() for part in np.split(updates, slab_starts[1:])]
    return pa.table(
        {"slab": slabs, "shard": np.full(len(slabs), shard_id), "updates": payloads}
    )


def _average_updates(slab: pa.Table) -> pa.Table:
    """Average each row's deltas, weighted by use count. Half-precision terms sum exactly."""
    updates = byte_view(slab["updates"])[0].view(_UPDATE_DTYPE)
    updates = updates.take(np.argsort(updates["row"]))
    rows, row_starts = np.unique(updates["row"], return_index=True)
    weights = updates["uses"].astype(np.float64)
    use_counts = np.add.reduceat(weights, row_starts)
    deltas = (
        np.add.reduceat(updates["change"] * weights[:, None], row_starts)
        / use_counts[:, None]
    )
    return _serialize_updates(rows, use_counts, deltas, slab["shard"][0].as_py())


def _score_batch(
    docs: pa.RecordBatch, network: Network, shortlist: pd.Index, log_counts: np.ndarray
) -> pa.RecordBatch:
    tokens = Tokens.of(docs["text"])
    hashes = tokens.hashes.view(np.int64)
    doc_starts = tokens.offsets[:-1]
    shortlist_indices = shortlist.get_indexer(hashes)
    unlisted = np.flatnonzero(shortlist_indices < 0)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_tokens": np.diff(tokens.offsets),
            "listed_log_counts": np.add.reduceat(
                log_counts[shortlist_indices], doc_starts
            ),
            "log_gain": np.add.reduceat(network.log_gains(tokens), doc_starts)
            / math.log(10),
            "unlisted": to_list_array(
                hashes[unlisted], np.searchsorted(unlisted, tokens.offsets)
            ),
        }
    )
