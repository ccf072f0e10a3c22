"""Column expressions: geohash, distances, text and number parsing."""

from geopix.functions.geohash import (
    GEOHASH_ALPHABET,
    cell_bounds,
    geohash,
    geohash_cell_xy,
    lat_bits,
    lon_bits,
    with_geohash,
)
from geopix.functions.distance import (
    EARTH_RADIUS_M,
    haversine_m,
    planar_deg,
)
from geopix.functions.text import (
    first_word,
    parse_decimal,
    parse_wkt_point,
    tag_array,
)

__all__ = [
    "EARTH_RADIUS_M",
    "GEOHASH_ALPHABET",
    "cell_bounds",
    "first_word",
    "geohash",
    "geohash_cell_xy",
    "haversine_m",
    "lat_bits",
    "lon_bits",
    "parse_decimal",
    "parse_wkt_point",
    "planar_deg",
    "tag_array",
    "with_geohash",
]
