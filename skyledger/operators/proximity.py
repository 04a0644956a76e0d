"""Searches around each point whose cost does not grow with the square of a town's size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import AXES, chord_squared, distance_m, reach
from skyledger.operators.grid import (
    CELL,
    bounding_box,
    farthest_in_box,
    nearest_in_box,
    prefix_columns,
    with_cell,
    explode_nearby_cells,
)
from skyledger.operators.narrowing import (
    MAX_PAIRS,
    OTHER_AXES,
    area_id,
    is_within_radius,
    narrowed_pairs,
    prune_by_bounding_box,
)
from skyledger.operators.skew import join_lookup
from skyledger.runtime import stage

# Searches start from cells down to this size. Crowded ones are split further, without a limit.
_MIN_CELL_SIZE_M = 64
_SIZED_CELL_KEY = ["size", *CELL]


def may_have_dense_areas(
    points: DataFrame, radius_m: int, max_pairs: int = MAX_PAIRS
) -> bool:
    """Whether some of ``points`` lie so densely that ``totals_within`` should look for crowds."""
    cells = (
        with_cell(points.select(*AXES).distinct(), 2 * reach(radius_m))
        .groupBy(*CELL)
        .count()
    )
    return not cells.filter(F.col("count") ** 2 > max_pairs).isEmpty()


def sum_within_radius(
    points: DataFrame,
    others: DataFrame,
    radius_m: int,
    on: Sequence[str] = (),
    max_pairs: int | None = MAX_PAIRS,
) -> DataFrame:
    """For each distinct point with any ``others`` within ``radius_m``, the sums of their measures.

    Where points crowd, what all those of an area have in reach is summed once for them. Without
    ``max_pairs`` no crowds are looked for, which saves a pass if there are known to be none.
    """
    measures = [name for name in others.columns if name not in (*on, *AXES)]
    sums = [F.sum(name).alias(name) for name in measures]
    limit = reach(radius_m)
    area = area_id([*on, *CELL]).alias("area")
    probes = explode_nearby_cells(points, limit, 2 * limit).select(
        *points.columns, area
    )
    nearby = with_cell(others, 2 * limit).select(area, *AXES, *measures)
    nearby = prefix_columns(nearby, "other_", keep=("area", *measures))

    def condense(rows: DataFrame) -> DataFrame:
        return (
            prune_by_bounding_box(rows, radius_m)
            .groupBy("area", *OTHER_AXES)
            .agg(*sums)
        )

    if max_pairs is None:
        pairs = probes.join(nearby, "area")
    else:
        pairs = narrowed_pairs(probes, nearby, condense, max_pairs)
    return pairs.filter(is_within_radius(radius_m)).groupBy(*points.columns).agg(*sums)


def nearest_neighbours(
    points: DataFrame, count: int, radius_m: int, max_pairs: int = MAX_PAIRS
) -> DataFrame:
    """Each named point's ``count`` nearest others within ``radius_m``, ties going by name.

    Places that share a position share one search. It finds one more than is needed, since each of
    them then has to leave itself out.
    """
    enough = count + 1
    gridded = _explode_grid_levels(
        stage(_top_n_per_key(points, AXES, enough, "name"), "points"), radius_m
    )
    searches = stage(_compute_search_areas(gridded, enough, radius_m), "searches")
    boxes = searches.groupBy("area", "size").agg(
        F.max("margin").alias("margin"), *bounding_box()
    )
    nearby = (
        explode_nearby_cells(boxes, F.col("margin"), F.col("size"), "low_", "high_")
        .join(prefix_columns(gridded, "other_", keep=_SIZED_CELL_KEY), _SIZED_CELL_KEY)
        .filter(nearest_in_box("other_") <= F.col("margin") ** 2)
        .select("area", "other_name", *OTHER_AXES)
    )

    def contenders(rows: DataFrame) -> DataFrame:
        """Drop each place that, even at its nearest, trails enough others at their farthest."""
        best, worst = (
            F.struct(distance_m(bound("other_")).alias("metres"), "other_name")
            for bound in (nearest_in_box, farthest_in_box)
        )
        leaders = _top_n_per_key(
            rows.select("area", worst.alias("bar")), ["area"], enough, "bar"
        )
        bars = leaders.groupBy("area").agg(F.max("bar").alias("bar"))
        return join_lookup(rows, bars, ["area"]).filter(best <= F.col("bar"))

    found = (
        narrowed_pairs(searches.select("area", *AXES), nearby, contenders, max_pairs)
        .withColumn("distance_m", distance_m(chord_squared("", "other_")))
        .filter(F.col("distance_m") <= radius_m)
    )
    order = ("distance_m", "other_name")
    in_order = F.sort_array(F.collect_list(F.struct(*order))).alias("closest")
    closest = _top_n_per_key(found, AXES, enough, *order).groupBy(*AXES).agg(in_order)
    others = F.filter("closest", lambda entry: entry.other_name != F.col("name"))
    ranked = join_lookup(points, closest, AXES).select(
        "name", F.posexplode(F.slice(others, 1, count)).alias("index", "entry")
    )
    return ranked.select(
        "name",
        (F.col("index") + 1).alias("position"),
        F.col("entry.other_name").alias("neighbour"),
        "entry.distance_m",
    )


def _top_n_per_key(
    rows: DataFrame, keys: Sequence[str], count: int, *order: str
) -> DataFrame:
    """The first rows of each key, with their ``turn``. The rest never reach the shuffle."""
    turn = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("turn", turn).filter(F.col("turn") <= count)


def _explode_grid_levels(points: DataFrame, radius_m: int) -> DataFrame:
    """Each point once per cell ``size``, halving from the radius down."""
    levels = max(radius_m // _MIN_CELL_SIZE_M, 1).bit_length()
    sizes = [reach(radius_m) / 2**level for level in range(levels)]
    return with_cell(points.withColumn("size", F.explode(F.lit(sizes))), F.col("size"))


def _compute_search_areas(gridded: DataFrame, enough: int, radius_m: int) -> DataFrame:
    """Per position, the ``margin`` sure to hold ``enough`` points, and its ``area`` and ``size``.

    The finest cell around a position that still has that many bounds its search, so a dense town
    costs no more per place than open country.
    """
    limit = reach(radius_m)
    sufficient = F.col("points") >= enough
    cells = gridded.groupBy(*_SIZED_CELL_KEY).agg(
        F.count("*").alias("points"), *bounding_box()
    )
    usable = cells.filter(sufficient | (F.col("size") == limit))
    # The extra metre keeps every point whose rounded distance could tie with the last one taken.
    margin = F.least(F.when(sufficient, F.sqrt(farthest_in_box("")) + 1), F.lit(limit))
    options = join_lookup(gridded.filter(F.col("turn") == 1), usable, _SIZED_CELL_KEY)
    choice = F.struct(
        "size", margin.alias("margin"), area_id(_SIZED_CELL_KEY).alias("area")
    )
    return (
        options.groupBy(*AXES)
        .agg(F.min(choice).alias("finest"))
        .select(*AXES, "finest.*")
    )
