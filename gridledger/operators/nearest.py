"""Exact geospatial nearest-neighbour search using a hierarchical grid.

A fixed grid would pair every point with all nearby sites, which is quadratic where both are dense.
Instead, each point starts with the few coarse cells within its search radius. Each level prunes
the cells that cannot contain a site closer than the best candidate so far, until every cell holds
only a small number of sites. Cells are cubes in 3D Cartesian space, so the poles and the
antimeridian need no special handling.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridledger.operators.groups import keep_first_per_group

EARTH_RADIUS_M = 6_371_000
SITES_PER_CELL = 48

# Distances are compared in whole metres, so a site that is slightly farther can still tie.
_TIE_MARGIN_M = 1.01
_AXES = ("x", "y", "z")
_POINT_COLUMNS = ["id", "scope", "lat", "lon", *_AXES]
_CELL_KEY = ["scope", *(f"cell_{axis}" for axis in _AXES)]


def find_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    radius_m: int,
    sites_per_cell: int = SITES_PER_CELL,
) -> DataFrame:
    """Find each point's nearest site in the same scope and within ``radius_m``.

    Returns ``(id, site_id, distance_m)``, omitting points with no such site. Both inputs must have
    the columns ``id``, ``scope``, ``latitude`` and ``longitude``. Great-circle distances are
    rounded to whole metres, and ties are broken by the lowest site id.
    """
    unique_sites = sites.groupBy("scope", "latitude", "longitude").agg(
        expr("min(id) AS id")
    )
    sites = _to_cartesian(unique_sites)
    search_radius_m = radius_m + _TIE_MARGIN_M
    cell_sizes = _choose_cell_sizes(sites, search_radius_m, sites_per_cell)

    candidates = _to_cartesian(points)
    for axis in _AXES:
        min_cell_sql, max_cell_sql = (
            f"floor(({axis} {sign} {search_radius_m}) / {cell_sizes[0]})"
            for sign in "-+"
        )
        candidates = candidates.selectExpr(
            "*", f"explode(sequence({min_cell_sql}, {max_cell_sql})) AS cell_{axis}"
        )
    for coarse_size, fine_size in zip(cell_sizes, cell_sizes[1:]):
        candidates = _refine_candidate_cells(candidates, sites, coarse_size, fine_size)

    indexed_sites = sites.selectExpr(
        "scope",
        *_cell_index_exprs(cell_sizes[-1]),
        "id AS site_id",
        "lat AS site_lat",
        "lon AS site_lon",
    )
    haversine_sql = (
        "pow(sin((site_lat - lat) / 2), 2) "
        "+ cos(lat) * cos(site_lat) * pow(sin((site_lon - lon) / 2), 2)"
    )
    distance_sql = (
        f"round({2 * EARTH_RADIUS_M} * asin(sqrt(least({haversine_sql}, 1))))"
    )
    pairs = candidates.join(indexed_sites, _CELL_KEY).selectExpr(
        "id", "site_id", f"CAST({distance_sql} AS bigint) AS distance_m"
    )
    return keep_first_per_group(
        pairs.filter(f"distance_m <= {radius_m:d}"), ["id"], ["distance_m", "site_id"]
    )


def _to_cartesian(locations: DataFrame) -> DataFrame:
    radian_exprs = ["radians(latitude) AS lat", "radians(longitude) AS lon"]
    return locations.selectExpr("id", "scope", *radian_exprs).selectExpr(
        "*",
        f"{EARTH_RADIUS_M} * cos(lat) * cos(lon) AS x",
        f"{EARTH_RADIUS_M} * cos(lat) * sin(lon) AS y",
        f"{EARTH_RADIUS_M} * sin(lat) AS z",
    )


def _cell_index_exprs(cell_size: int | str, prefix: str = "cell") -> list[str]:
    return [f"floor({axis} / {cell_size}) AS {prefix}_{axis}" for axis in _AXES]


def _choose_cell_sizes(
    sites: DataFrame, search_radius_m: float, sites_per_cell: int
) -> list[int]:
    """Return cell sizes in metres, from the search diameter down until no cell is over capacity."""
    cell_sizes = [
        2**power for power in range(math.ceil(math.log2(2 * search_radius_m)), -1, -2)
    ]
    num_dense_levels = (
        sites.selectExpr(
            "*", f"explode(array({', '.join(map(str, cell_sizes))})) AS edge"
        )
        .groupBy("edge", "scope", *map(expr, _cell_index_exprs("edge")))
        .count()
        .filter(f"count > {sites_per_cell:d}")
        .agg(expr("size(collect_set(edge))"))
        .first()[0]
    )
    return cell_sizes[: num_dense_levels + 1]


def _refine_candidate_cells(
    candidates: DataFrame, sites: DataFrame, coarse_size: int, fine_size: int
) -> DataFrame:
    """Replace each point's candidate cells with the subcells that may contain its nearest site."""
    subcells = sites.groupBy(
        "scope",
        *map(
            expr, _cell_index_exprs(coarse_size) + _cell_index_exprs(fine_size, "part")
        ),
    ).agg(
        *(expr(f"min({axis}) AS low_{axis}") for axis in _AXES),
        *(expr(f"max({axis}) AS high_{axis}") for axis in _AXES),
        *(expr(f"min_by({axis}, id) AS seen_{axis}") for axis in _AXES),
    )
    bbox_sq_distance_sql = " + ".join(
        f"pow(greatest(low_{a} - {a}, {a} - high_{a}, 0), 2)" for a in _AXES
    )
    sample_sq_distance_sql = " + ".join(f"pow(seen_{a} - {a}, 2)" for a in _AXES)
    return (
        candidates.join(subcells, _CELL_KEY)
        .selectExpr(
            *_POINT_COLUMNS,
            *(f"part_{axis} AS cell_{axis}" for axis in _AXES),
            f"sqrt({bbox_sq_distance_sql}) AS at_least",
            f"sqrt({sample_sq_distance_sql}) AS at_most",
        )
        .selectExpr("*", "min(at_most) OVER (PARTITION BY id) AS best")
        .filter(f"at_least <= best + {_TIE_MARGIN_M}")
        .select(*candidates.columns)
    )
