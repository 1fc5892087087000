"""Expressions for a block group's FIPS codes and coordinates.

A block group key has twelve digits: state (2), county (3), tract (6) and block group (1).
"""

from __future__ import annotations

from blocklens.config import BLOCK_GROUP_COL
from blocklens.functions.sql import Sql

STATE_CODE = f"substring({BLOCK_GROUP_COL}, 1, 2)"
COUNTY_CODE = f"substring({BLOCK_GROUP_COL}, 1, 5)"
TRACT_CODE = f"substring({BLOCK_GROUP_COL}, 1, 11)"

# Join keys for the county lookup. The model pads only the state code, so a county code that lost
# its leading zeros never matches. The second key shows which rows would match if both were padded.
LOOKUP_COUNTY_CODE = "concat(lpad(state_fips, 2, '0'), county_fips)"
PADDED_LOOKUP_COUNTY_CODE = (
    "concat(lpad(state_fips, 2, '0'), lpad(county_fips, 3, '0'))"
)

HAS_VALID_COORDINATES = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"

EARTH_RADIUS_KM = 6371.0


def to_cartesian(radius: float) -> dict[str, Sql]:
    """Convert latitude and longitude to `x`, `y` and `z` on a sphere centred at the origin."""
    xy_radius = f"{radius!r}D * cos(radians(latitude))"
    return {
        "x": f"{xy_radius} * cos(radians(longitude))",
        "y": f"{xy_radius} * sin(radians(longitude))",
        "z": f"{radius!r}D * sin(radians(latitude))",
    }
