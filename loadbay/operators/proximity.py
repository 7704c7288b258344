"""Grid-based spatiotemporal proximity search over events of the same kind.

Each point has a unique ``id``, a ``kind``, finite ``x`` and ``y``, and a timestamp ``at``.
The input is scanned several times, so materialize it if it is expensive to compute.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.times import period_index
from loadbay.operators.joins import salted_join
from loadbay.operators.ranking import top_per_group
from loadbay.scratch import materialize

# Cells with more points than this are dense and are sampled before any full pairwise comparison.
DENSE_CELL_THRESHOLD = 16

# Larger cells mean less point replication in the shuffle, but more comparisons after it.
_CELL_SIZE_FACTOR = 4


@dataclass(frozen=True)
class ProximityThreshold:
    """Maximum distance and time gap between nearby points of the same kind, both inclusive."""

    distance: float
    time: timedelta

    @property
    def micros(self) -> int:
        return self.time // timedelta(microseconds=1)


def _grid_index(coordinate: Column, cell_size: float) -> Column:
    # At magnitudes where consecutive doubles are a cell apart, hash each value to its own index.
    is_in_range = F.abs(coordinate) < cell_size * 2**52
    hashed_index = F.shiftright(F.xxhash64(coordinate), 1)
    return F.when(is_in_range, F.floor(coordinate / cell_size)).otherwise(hashed_index)


def _length(dx: Column, dy: Column) -> Column:
    return F.sqrt(dx * dx + dy * dy)


def find_nearby_pairs(points: DataFrame, threshold: ProximityThreshold) -> DataFrame:
    """Return each nearby pair once: ``earlier`` and ``later`` structs, ``distance`` and ``micros``.

    Each point is replicated to the cells that could hold an earlier match, three on average. Cell
    size is a fixed multiple of the threshold, so comparisons scale only with points and pairs.
    """
    cell_size = _CELL_SIZE_FACTOR * threshold.distance
    period_micros = _CELL_SIZE_FACTOR * threshold.micros
    radius = threshold.distance * (1 + 1e-9)
    period = period_index("at", period_micros)
    earliest_period = period_index(
        F.timestamp_micros(F.unix_micros("at") - threshold.micros), period_micros
    )
    point = F.struct(*(name for name in points.columns if name != "kind"))

    def explode_grid_indices(axis: str) -> Column:
        indices = (
            _grid_index(F.col(axis) + offset, cell_size)
            for offset in (-radius, 0.0, radius)
        )
        return F.explode(F.array_distinct(F.array(*indices)))

    indexed_points = points.select(
        "kind",
        _grid_index(F.col("x"), cell_size).alias("column"),
        _grid_index(F.col("y"), cell_size).alias("row"),
        period.alias("period"),
        point.alias("earlier"),
    )
    replicated_points = (
        points.withColumn("column", explode_grid_indices("x"))
        .withColumn("row", explode_grid_indices("y"))
        .withColumn("period", F.explode(F.sequence(earliest_period, period)))
        .select("kind", "column", "row", "period", point.alias("later"))
    )
    candidates = salted_join(
        replicated_points,
        indexed_points,
        ["kind", "column", "row", "period"],
        spread_by="earlier.id",
    )

    earlier, later = F.col("earlier"), F.col("later")
    distance = _length(later["x"] - earlier["x"], later["y"] - earlier["y"])
    micros = F.unix_micros(later["at"]) - F.unix_micros(earlier["at"])
    is_ordered = (micros > 0) | ((micros == 0) & (earlier["id"] < later["id"]))
    return candidates.filter(
        is_ordered & (micros <= threshold.micros) & (distance <= threshold.distance)
    ).select(earlier, later, distance.alias("distance"), micros.alias("micros"))


def _cell_key_columns(threshold: ProximityThreshold) -> list[Column]:
    # The cell diagonal is just under the threshold, and nearby points are at most two cells apart.
    cell_size = 0.7 * threshold.distance
    return [
        _grid_index(F.col("x"), cell_size).alias("column"),
        _grid_index(F.col("y"), cell_size).alias("row"),
        period_index("at", threshold.micros).alias("period"),
        F.col("kind"),
    ]


def fine_cell_key(threshold: ProximityThreshold) -> Column:
    """Return a point's cell key in a grid where all points in a cell are within the threshold."""
    return F.concat_ws(":", *_cell_key_columns(threshold))


def find_cell_edges(
    points: DataFrame,
    threshold: ProximityThreshold,
    dense_threshold: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return edges ``(a, b)`` between fine cells that hold a nearby pair, possibly with duplicates.

    These edges give the same connected components as the nearby point pairs, but dense regions
    have far fewer edges than pairs. A small sample of each cell confirms nearly all edges.
    Unresolved candidates for dense cells are then checked against all points.
    """
    points = points.withColumn("cell", fine_cell_key(threshold))
    samples = top_per_group(
        points, ["cell"], [F.xxhash64("id")], dense_threshold + 1, "place"
    )
    samples = materialize(samples)
    confirmed_edges = find_nearby_pairs(samples, threshold).select(
        F.col("earlier.cell").alias("a"), F.col("later.cell").alias("b")
    )
    dense_cells = samples.filter(F.col("place") > dense_threshold)
    if dense_cells.isEmpty():
        return confirmed_edges

    confirmed_edges = materialize(_distinct_unordered_pairs(confirmed_edges))
    candidates = _distinct_unordered_pairs(
        _neighbour_cells(dense_cells, threshold)
    ).join(confirmed_edges, ["a", "b"], "left_anti")
    return confirmed_edges.unionByName(
        _filter_connected_cell_pairs(
            candidates, points, threshold, (dense_threshold + 1) ** 2
        )
    )


def _distinct_unordered_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _neighbour_cells(points: DataFrame, threshold: ProximityThreshold) -> DataFrame:
    """Pair each point's cell ``a`` with every other cell ``b`` that may be within the threshold."""
    offsets = [
        list(offset)
        for offset in product(range(-2, 3), range(-2, 3), range(-1, 2))
        if any(offset)
    ]
    exploded_df = points.select(
        "cell", *_cell_key_columns(threshold), F.explode(F.lit(offsets)).alias("step")
    )
    neighbour_indices = (
        F.col(name) + F.col("step")[i]
        for i, name in enumerate(["column", "row", "period"])
    )
    return exploded_df.select(
        F.col("cell").alias("a"),
        F.concat_ws(":", *neighbour_indices, "kind").alias("b"),
    )


def _make_box(get_bounds: Callable[[Column], Column]) -> Column:
    axes = {"x": F.col("x"), "y": F.col("y"), "t": F.unix_micros("at")}
    return F.struct(*(get_bounds(values).alias(axis) for axis, values in axes.items()))


def _point_box() -> Column:
    return _make_box(lambda value: F.array(value, value))


def _bounding_box() -> Column:
    return _make_box(lambda values: F.array(F.min(values), F.max(values)))


def _boxes_within_threshold(
    box_a: Column, box_b: Column, threshold: ProximityThreshold
) -> Column:
    def gap(axis: str) -> Column:
        return F.greatest(
            F.lit(0), box_a[axis][0] - box_b[axis][1], box_b[axis][0] - box_a[axis][1]
        )

    return (_length(gap("x"), gap("y")) <= threshold.distance) & (
        gap("t") <= threshold.micros
    )


def _filter_connected_cell_pairs(
    pairs: DataFrame, points: DataFrame, threshold: ProximityThreshold, sample_size: int
) -> DataFrame:
    """Keep the cell pairs that contain a nearby pair of points.

    Only points within the threshold of the other cell's bounding box are compared, and points at
    the same location are collapsed into one time range. When there are many candidate locations, a
    small sample nearly always confirms the edge. Only unconfirmed pairs are compared exhaustively.
    """
    boxes = materialize(points.groupBy("cell").agg(_bounding_box().alias("box")))
    pairs = pairs.join(boxes.toDF("a", "box_a"), "a").join(
        boxes.toDF("b", "box_b"), "b"
    )
    pairs = materialize(
        pairs.filter(_boxes_within_threshold(F.col("box_a"), F.col("box_b"), threshold))
    )

    def get_candidate_locations(side: str, other_side: str) -> DataFrame:
        cell_points = points.join(pairs, F.col("cell") == F.col(side))
        candidates = cell_points.filter(
            _boxes_within_threshold(_point_box(), F.col(f"box_{other_side}"), threshold)
        )
        locations = candidates.groupBy("a", "b", "x", "y").agg(
            _bounding_box().alias(f"spot_{side}")
        )
        return materialize(locations.drop("x", "y"))

    def find_edges(locations_a: DataFrame, locations_b: DataFrame) -> DataFrame:
        joined_df = salted_join(
            locations_a, locations_b, ["a", "b"], spread_by="spot_b"
        )
        is_nearby = _boxes_within_threshold(F.col("spot_a"), F.col("spot_b"), threshold)
        return joined_df.filter(is_nearby).select("a", "b").distinct()

    sides = {
        "spot_a": get_candidate_locations("a", "b"),
        "spot_b": get_candidate_locations("b", "a"),
    }
    samples = (
        top_per_group(
            locations, ["a", "b"], [F.xxhash64(name)], sample_size, "place"
        ).drop("place")
        for name, locations in sides.items()
    )
    confirmed_edges = materialize(find_edges(*samples))
    unresolved = (
        locations.join(confirmed_edges, ["a", "b"], "left_anti")
        for locations in sides.values()
    )
    return confirmed_edges.unionByName(find_edges(*unresolved))
