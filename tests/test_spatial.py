"""Test spatial analyses against brute force on synthetic coordinates, including the antimeridian and both poles."""

import math
import random
import re
from collections import defaultdict
from itertools import combinations, product
from statistics import mean, median

import pytest

from airshed.operators.proximity import join_nearest, join_within_radius
from airshed.operators.regions import assign_regions
from airshed.plans.spatial import neighbours, variogram
from airshed.plans.spatial.hotspots import find_hotspots
from airshed.plans.spatial.surface import interpolate_surface
from tests.brute_force import group_by_label, great_circle_km, find_components
from tests.builders import make_daily_df, daily_row, make_df
from tests.comparison import assert_rows_equal, get_physical_plan

KM_PER_DEGREE = 6371 * math.pi / 180


@pytest.fixture(scope="module")
def positions() -> list[tuple[float, float]]:
    rng = random.Random(5)
    coordinates = {(90.0, 0.0), (-90.0, 10.0), (10.0, 180.0), (10.0, -180.0)}
    for lat, lon, lon_spread in [
        (44.3, 0, 0.1),
        (0, 0, 0.07),
        (10, 180, 0.07),
        (78, 15, 0.3),
        (89.93, 0, 180),
    ]:
        for sign, _ in product((1, -1), range(25)):
            wrapped_lon = (lon + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180
            coordinates.add((sign * (lat + rng.uniform(-0.07, 0.07)), wrapped_lon))
    return sorted(coordinates)


def make_centre_and_point_dfs(spark, centres, points):
    return make_df(spark, centres, lat="double", lon="double"), make_df(
        spark, points, near_lat="double", near_lon="double"
    )


def test_radius_join_finds_each_pair_once(spark, positions):
    result = join_within_radius(
        *make_centre_and_point_dfs(spark, positions, positions), 3.0
    ).drop("distance_km")
    assert_rows_equal(
        result,
        [
            (*a, *b)
            for a, b in product(positions, positions)
            if great_circle_km(a, b) <= 3
        ],
    )


def test_nearest_join_expands_search_radius_and_keeps_ties(spark, positions):
    centres = [*positions, (30.0, 0.0), (60.0, 60.0)]
    points = [*positions[::6], (30.0, 0.001), (30.0, -0.001)]
    expected = []
    for centre in centres:
        distances_m = {
            point: round(1000 * great_circle_km(centre, point)) for point in points
        }
        expected += [
            (*centre, *point)
            for point, d in distances_m.items()
            if d == min(distances_m.values()) <= 5_000
        ]
    result = join_nearest(*make_centre_and_point_dfs(spark, centres, points), 5_000)
    assert_rows_equal(result.select("lat", "lon", "near_lat", "near_lon"), expected)


def test_regions_merge_when_linked_by_single_pair_of_boundary_points(spark, positions):
    def make_meridian_points(lon, offsets_km):
        return [(20 + offset / KM_PER_DEGREE, lon) for offset in offsets_km]

    just_within_radius = make_meridian_points(
        50.0, [0, 0.01, 0.02, 0.03, 2.029, 2.04, 2.05]
    )
    just_outside_radius = make_meridian_points(
        51.0, [0, 0.01, 0.02, 0.03, 2.031, 2.04, 2.05]
    )
    points = [*positions, *just_within_radius, *just_outside_radius]
    result = assign_regions(
        make_df(spark, points + points[:9], lat="double", lon="double"), 2.0
    ).collect()
    assert len(result) == len(points) + 9
    expected = find_components(
        (a, b) for a, b in product(points, points) if great_circle_km(a, b) <= 2
    )
    assert (
        group_by_label(((row.lat, row.lon), row.component) for row in result)
        == expected
    )


def test_no_hotspots_when_all_locations_have_equal_values(spark):
    daily_df = make_daily_df(
        spark,
        [
            daily_row("2021-01-01", pm2_5=0.1, location=location)
            for location in range(10)
        ],
    )
    assert find_hotspots(daily_df).isEmpty()


@pytest.mark.parametrize("pack_size", [3, 1_000])
def test_neighbour_medians_exclude_all_positions_of_same_location(
    spark, positions, monkeypatch, pack_size
):
    monkeypatch.setattr(neighbours, "PACK_SIZE", pack_size)
    rng = random.Random(6)
    stations = {
        (rng.randrange(n_locations), *rng.choice(positions)): float(rng.randrange(12))
        for n_locations in [1, 40, 9_999] * 250
    }
    rows = [
        daily_row("2021-01-01", pm2_5=value, location=s[0], lat=s[1], lon=s[2])
        for s, value in stations.items()
    ]
    expected = []
    for station, value in stations.items():
        nearby_values = [
            v
            for other, v in stations.items()
            if other[0] != station[0] and great_circle_km(station[1:], other[1:]) <= 3
        ]
        if nearby_values:
            expected.append(
                (
                    *station,
                    value,
                    len(nearby_values),
                    median(nearby_values),
                    value - median(nearby_values),
                )
            )
    result = neighbours.compare_with_neighbours(make_daily_df(spark, rows))
    assert_rows_equal(result.drop("date"), expected)
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput.*", get_physical_plan(result, "formatted")
    )
    assert shuffle_inputs and not any(
        "values#" in columns for columns in shuffle_inputs
    )


@pytest.mark.parametrize(("sites_per_tile", "level"), [(7, 0.0), (500, 1e9)])
def test_variogram_counts_each_location_pair_once(
    spark, positions, monkeypatch, sites_per_tile, level
):
    monkeypatch.setattr(variogram, "SITES_PER_TILE", sites_per_tile)
    rng = random.Random(7)
    lag_bins = defaultdict(list)
    stations = {
        (
            f"2021-01-{rng.choice([1, 31]):02}",
            rng.randrange(n),
            *rng.choice(positions),
        ): rng.randrange(12)
        for n in [1, 40, 9_999] * 250
    }
    for (a, value_a), (b, value_b) in combinations(stations.items(), 2):
        if (
            a[0] == b[0]
            and a[1] != b[1]
            and (distance_m := round(1_000 * great_circle_km(a[2:], b[2:]))) < 10_000
        ):
            lag_bins[distance_m // 500 * 500].append(
                (float(distance_m), (value_a - value_b) ** 2 / 2)
            )
    expected = [
        (2021, 1, lag, len(pairs), *map(mean, zip(*pairs, strict=True)))
        for lag, pairs in lag_bins.items()
    ]
    rows = [
        daily_row(s[0], pm2_5=level + value, location=s[1], lat=s[2], lon=s[3])
        for s, value in stations.items()
    ]
    assert_rows_equal(variogram.compute_variogram(make_daily_df(spark, rows)), expected)


def test_surface_interpolation_wraps_at_antimeridian(spark):
    stations = {(10.0, 179.995): 10.0, (10.0, -180.0): 30.0, (10.01, -179.99): 20.0}
    contributions_by_node = defaultdict(list)
    for row, col in product(
        range(630, 650), [*range(-11_520, -11_510), *range(11_510, 11_520)]
    ):
        for position, value in stations.items():
            if (distance := great_circle_km(position, (row / 64, col / 64))) <= 2:
                contributions_by_node[row, col].append(
                    (max(distance, 0.05) ** -2, value)
                )
    expected = [
        (
            2021,
            1,
            *node,
            len(contributions),
            sum(w * v for w, v in contributions) / sum(w for w, _ in contributions),
        )
        for node, contributions in contributions_by_node.items()
    ]
    rows = [
        daily_row("2021-01-01", pm2_5=value, lat=lat, lon=lon)
        for (lat, lon), value in stations.items()
    ]
    assert_rows_equal(
        interpolate_surface(make_daily_df(spark, rows)), expected, tolerance=1e-7
    )
