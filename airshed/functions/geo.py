"""Great-circle distances and a spatial grid that handles the poles and the antimeridian."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.functions.numeric import as_column

EARTH_RADIUS_KM = 6371.0

# Pad bounding boxes by a few centimetres so that floating-point error cannot exclude points on the boundary.
_MARGIN_DEGREES = 1e-6


def distance_km(
    lat: Column | str,
    lon: Column | str,
    other_lat: Column | str,
    other_lon: Column | str,
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(as_column(other_lat) - as_column(lat)) / 2)
    sin_half_dlon = F.sin(F.radians(as_column(other_lon) - as_column(lon)) / 2)
    haversine = F.pow(sin_half_dlat, 2) + F.cos(F.radians(lat)) * F.cos(
        F.radians(other_lat)
    ) * F.pow(sin_half_dlon, 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def to_unit_vector(lat: Column | str, lon: Column | str) -> dict[str, Column]:
    """Convert coordinates to an Earth-centred unit vector, so repeated distance checks need no trigonometry."""
    lat, lon = F.radians(lat), F.radians(lon)
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def is_within_radius(other: Column, radius_km: float) -> Column:
    """Check whether the position in the struct ``other`` is within ``radius_km`` of the row's position.

    Both must have the fields from ``to_unit_vector``. Accurate to a few micrometres at a radius of one kilometre.
    """
    x, y, z = (other[axis] * F.col(axis) for axis in "xyz")
    return x + y + z >= math.cos(radius_km / EARTH_RADIUS_KM)


def radius_to_lat_delta(radius_km: float) -> float:
    """Convert a radius to a latitude offset in degrees."""
    return math.degrees(radius_km / EARTH_RADIUS_KM) + _MARGIN_DEGREES


def radius_to_lon_delta(lat: Column | str, radius_km: float) -> Column:
    """Convert a radius to the maximum longitude offset in degrees, or 180 if the circle contains a pole."""
    lat_delta = radius_to_lat_delta(radius_km)
    lon_delta = F.degrees(
        F.asin(math.sin(math.radians(lat_delta)) / F.cos(F.radians(lat)))
    )
    return F.when(F.abs(lat) + lat_delta < 90 - _MARGIN_DEGREES, lon_delta).otherwise(
        180.0
    )


@dataclass(frozen=True)
class Grid:
    """Spatial grid of latitude bands, each split into the fewest cells with sides of at most ``side_km``.

    Each cell has a 64-bit ID, which supports cell sizes down to a few centimetres.
    """

    side_km: float

    @classmethod
    def with_diameter(cls, diameter_km: float) -> "Grid":
        """Create a grid in which any two points in a cell are less than ``diameter_km`` apart."""
        return cls(diameter_km * 0.7)

    @property
    def _degrees(self) -> float:
        return math.degrees(self.side_km / EARTH_RADIUS_KM)

    def band(self, lat: Column) -> Column:
        """Return the band index for a latitude. Band 0 starts at the equator."""
        return F.floor(lat / self._degrees)

    def band_size(self, band: Column) -> Column:
        """Return the number of cells in a band, based on the edge closest to the equator."""
        widest_lat = (F.abs(band + 0.5) - 0.5) * self._degrees
        return F.greatest(
            F.ceil(360 / self._degrees * F.cos(F.radians(widest_lat))), F.lit(1)
        )

    @staticmethod
    def step(lon: Column, band_size: Column) -> Column:
        """Return the cell index of a longitude within a band, before wrapping at the antimeridian."""
        return F.floor(lon / 360 * band_size)

    @staticmethod
    def number(band: Column, lon_index: Column, band_size: Column) -> Column:
        """Encode a band and longitude index as a cell ID."""
        return band * 2**32 + F.pmod(lon_index, band_size)

    def cell(self, lat: Column | str, lon: Column | str) -> Column:
        """Return the ID of the cell containing a point."""
        band = self.band(as_column(lat))
        band_size = self.band_size(band)
        return self.number(band, self.step(as_column(lon), band_size), band_size)
