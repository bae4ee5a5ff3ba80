"""From single readings to whole series. No step gathers more than a bounded stretch of a series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartwatch.domain import NORMAL, SERIES_LENGTH
from chartwatch.functions.numbers import floor_div, is_finite
from chartwatch.operators.ordering import number_rows
from chartwatch.session import get_shuffle_partitions

# A gathered stretch of steps, in span lengths. At any stride, up to a tenth of it is copied.
_LENGTHS_PER_TILE = 10
# A partition with more rows per step is flooded. The margin covers the error of estimating steps.
_MAX_ROWS_PER_STEP = 1.2


def deduplicate_readings(steps: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One reading per step: the finite one received last, and the largest on a tie.

    Columns named in ``within`` become part of the key, so rows partitioned by them stay in place.
    """
    key = ["series_id", *within, "step_no"]
    latest = Window.partitionBy(*key).orderBy(F.desc("received_at"), F.desc("reading"))
    ranked = steps.where(is_finite("reading")).withColumn(
        "_rank", F.row_number().over(latest)
    )
    return ranked.where("_rank = 1").select(*key, "received_at", "reading")


def build_sliding_windows(
    steps: DataFrame, stride: int, length: int = SERIES_LENGTH
) -> DataFrame:
    """Every gapless run of ``length`` settled steps that starts at a multiple of ``stride``.

    Gives ``series_id``, ``start_step``, ``series`` and ``ready_at``, when its last reading came.
    Steps are gathered in tiles that overlap by just enough for their last span, so the shuffle
    carries each step about once, not once for every span it belongs to. They are settled within
    their tile, which needs no second shuffle. The call itself runs a job to count repeated steps.
    """
    if not 0 < stride <= length:
        raise ValueError(f"stride must be from 1 to {length}, not {stride}")
    tile = stride * (_LENGTHS_PER_TILE * length // stride)
    tiles = F.sequence(
        _tile_index(f"step_no - {length - stride}", tile), _tile_index("step_no", tile)
    )
    columns = "struct(steps.step_no, steps.reading, steps.received_at)"
    tiled = (
        _deduplicate_skewed_steps(steps, _tile_index("step_no", tile))
        .select(
            "series_id",
            F.explode(tiles).alias("tile"),
            "step_no",
            "reading",
            "received_at",
        )
        .repartition("series_id", "tile")
    )
    gathered = (
        deduplicate_readings(tiled, within=["tile"])
        .groupBy("series_id", "tile")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(step_no, reading, received_at))) AS steps"
            )
        )
        .selectExpr("series_id", f"inline(array({columns}))")
    )
    is_gapless = f"get(step_no, i + {length - 1}) - step_no[i] < {length}"
    is_start = f"step_no[i] % {stride} = 0 AND {is_gapless}"
    starts = f"filter(sequence(0, size(step_no) - 1), i -> {is_start})"
    span = f"""struct(
        step_no[i] AS start_step,
        slice(reading, i + 1, {length}) AS series,
        array_max(slice(received_at, i + 1, {length})) AS ready_at)"""
    return gathered.selectExpr("series_id", f"inline(transform({starts}, i -> {span}))")


def build_tumbling_windows(steps: DataFrame, length: int = SERIES_LENGTH) -> DataFrame:
    """The complete spans that do not overlap, numbered by ``window_no``."""
    window_no = f"start_step DIV {length} AS window_no"
    return build_sliding_windows(steps, length, length).selectExpr(
        "series_id", window_no, "series", "ready_at"
    )


def split_log_into_series(
    log: DataFrame, source: str, time: str, value: str, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Cut each source's timestamped measurements into consecutive, full series.

    Gives the source, ``block_no``, ``end_ts`` and ``series``. Rows without source, time or a finite
    value are left out.
    """
    order = [time, *tie_breakers, value]
    usable = (
        log.select(source, *order).dropna(subset=[source, time]).where(is_finite(value))
    )
    full = f"position < group_size - group_size % {SERIES_LENGTH}"
    return (
        number_rows(usable, [source], order)
        .where(full)
        .groupBy(source, F.expr(f"position DIV {SERIES_LENGTH} AS block_no"))
        .agg(
            F.expr(f"max({time}) AS end_ts"),
            F.expr(
                f"sort_array(collect_list(struct(position, {value}))).{value} AS series"
            ),
        )
    )


def find_episodes(classified: DataFrame, block_bits: int = 12) -> DataFrame:
    """The longest runs of consecutive windows that show the same abnormal pattern.

    Runs are first found within blocks of windows. Only those that touch the edge of their block,
    two at most, then meet the others of their series.
    """
    runs = classified.where(f"class_name != '{NORMAL}'").selectExpr(
        "series_id",
        "class_name",
        "window_no AS first_window",
        "window_no AS last_window",
        "confidence AS total",
    )
    runs = _merge_adjacent_runs(runs, f"shiftright(first_window, {block_bits})")
    block = 1 << block_bits
    at_edge = f"first_window % {block} = 0 OR (last_window + 1) % {block} = 0"
    return _merge_adjacent_runs(runs, f"IF({at_edge}, NULL, first_window)").selectExpr(
        "series_id",
        "first_window",
        "last_window",
        "class_name",
        "total / (last_window - first_window + 1) AS mean_confidence",
    )


def _tile_index(step_no: str, size: int) -> Column:
    """A step's tile. Tile 0 lies on both sides of step 0, so a series' start is not copied."""
    tile = floor_div(step_no, size)
    return F.when(tile < 0, tile + 1).otherwise(tile)


def _deduplicate_skewed_steps(steps: DataFrame, tile: Column) -> DataFrame:
    """The same steps, but settled in advance where repeats would swell a partition of tiles.

    A shuffle by tile brings all rows of a step to one task, whereas `settle` by itself drops
    repeats where they are read. Finding floods takes a scan of the key columns, and collects a row
    per shuffle partition. It is an estimate, on which only the cost depends, never the result.
    """
    partition = F.pmod(
        F.hash("series_id", tile), get_shuffle_partitions(steps.sparkSession)
    )
    n_steps = F.approx_count_distinct(F.xxhash64("series_id", "step_no"))
    repeats = steps.groupBy(partition).agg(F.count("*") / n_steps).collect()
    flooded = [
        number
        for number, rows_per_step in repeats
        if rows_per_step > _MAX_ROWS_PER_STEP
    ]
    if not flooded:
        return steps
    if len(flooded) == len(repeats):
        return deduplicate_readings(steps)
    is_flooded = partition.isin(flooded)
    settled = deduplicate_readings(steps.where(is_flooded))
    return settled.union(steps.where(~is_flooded).select(settled.columns))


def _merge_adjacent_runs(runs: DataFrame, scope: str) -> DataFrame:
    """Merge adjoining runs of a scope; they have the same number of other windows before them."""
    covered = """sum(last_window - first_window + 1)
        OVER (PARTITION BY series_id, class_name, scope ORDER BY first_window)"""
    return (
        runs.withColumn("scope", F.expr(scope))
        .withColumn("uncovered", F.expr(f"last_window - {covered}"))
        .groupBy("series_id", "class_name", "scope", "uncovered")
        .agg(
            F.expr("min(first_window) AS first_window"),
            F.expr("max(last_window) AS last_window"),
            F.expr("sum(total) AS total"),
        )
    )
