"""Metric spaces for nearest-neighbour search. A site is a struct of a space's coordinates."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan, conv, floor, sqrt, struct

from gridgauge.functions.geography import cartesian_km, great_circle_km


@dataclass(frozen=True)
class Space:
    """A distance metric and the spatial indexing functions used to find nearby sites.

    ``position`` maps sites to 3D coordinates whose Euclidean distance never exceeds ``distance``.
    ``curve`` maps sites to a space-filling curve; its locality affects only performance.
    """

    coordinates: tuple[str, ...]
    distance: Callable[[Column, Column], Column]
    position: Callable[[Column], Sequence[Column]]
    curve: Callable[[Column], Column]

    def site(self) -> Column:
        """Return the coordinate columns as a struct named ``site``."""
        return struct(*self.coordinates).alias("site")


def _z_order_key(*unit_coords: Column) -> Column:
    """Interleave the bits of values in [0, 1], spacing them by parsing in a higher base."""
    num_dims = len(unit_coords)
    scale = 2 ** (62 // num_dims) - 1
    spaced_bits = (
        conv(F.bin(floor(coord * scale)), 2**num_dims, 10).cast("long")
        for coord in unit_coords
    )
    return sum(bits * 2**axis for axis, bits in enumerate(spaced_bits))


# Degrees on a spherical Earth, with distances in kilometres.
GLOBE = Space(
    ("latitude", "longitude"),
    distance=lambda a, b: great_circle_km(
        a.latitude, a.longitude, b.latitude, b.longitude
    ),
    position=lambda site: cartesian_km(site.latitude, site.longitude),
    curve=lambda site: _z_order_key(
        (site.latitude + 90) / 180, (site.longitude + 180) / 360
    ),
)


def euclidean_space(x: str, y: str, z: str) -> Space:
    """Build a Euclidean space over three features, ideally with zero mean and unit variance."""
    axes = (x, y, z)
    return Space(
        axes,
        distance=lambda a, b: sqrt(sum((a[axis] - b[axis]) ** 2 for axis in axes)),
        position=lambda site: [site[axis] for axis in axes],
        curve=lambda site: _z_order_key(
            *(atan(site[axis]) / math.pi + 0.5 for axis in axes)
        ),
    )
