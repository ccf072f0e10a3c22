"""Standard geohash as native Spark column expressions.

A geohash of precision ``p`` holds ``5p`` bits that alternate between
longitude and latitude, longitude first.  Longitude gets ``ceil(5p/2)`` bits
and latitude ``floor(5p/2)``.  Each coordinate is quantised once,
``gx = floor((lon + 180) / 360 * 2^bits)`` (capped so that 180 falls in the
last cell), and characters are read five interleaved bits at a time.

Every character takes a 3-bit chunk from one coordinate and a 2-bit chunk
from the other (longitude leads on even characters, latitude on odd ones), so
a character is a lookup of ``chunk3 * 4 + chunk2`` in a 32-letter table
derived from the alphabet.  The whole code stays inside whole-stage codegen:
no UDF, no higher-order function.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard geohash base-32 alphabet, in digit order 0..31.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

MAX_PRECISION = 12


def lon_bits(precision: int) -> int:
    """Number of longitude bits in a geohash of ``precision`` characters."""
    return (5 * precision + 1) // 2


def lat_bits(precision: int) -> int:
    """Number of latitude bits in a geohash of ``precision`` characters."""
    return (5 * precision) // 2


def _interleave_chunks(a: int, b: int) -> int:
    """Five-bit value for a 3-bit leading chunk ``a`` and 2-bit chunk ``b``."""
    return (
        ((a >> 2) & 1) << 4
        | ((b >> 1) & 1) << 3
        | ((a >> 1) & 1) << 2
        | (b & 1) << 1
        | (a & 1)
    )


# Character for index a * 4 + b, where a is the 3-bit chunk of the coordinate
# that leads the character and b the 2-bit chunk of the other one.
_CHUNK_TABLE = "".join(
    GEOHASH_ALPHABET[_interleave_chunks(i // 4, i % 4)] for i in range(32)
)


def check_precision(precision: int) -> int:
    if isinstance(precision, bool) or not isinstance(precision, int):
        raise TypeError(f"geohash precision must be an int, got {precision!r}")
    if not 1 <= precision <= MAX_PRECISION:
        raise ValueError(f"geohash precision must lie in 1..{MAX_PRECISION}, got {precision}")
    return precision


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_point(lat, lon) -> Column:
    """True when both coordinates are present, not NaN and in range."""
    lat, lon = _col(lat), _col(lon)
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )


def quantise(coord: Column, low: float, span: float, bits: int) -> Column:
    """Index of the ``2^bits`` equal slots of [low, low + span] holding ``coord``.

    Not guarded: callers apply :func:`valid_point` first, because
    ``least(x, NULL)`` would silently return ``x``.
    """
    n = 1 << bits
    q = F.floor((coord - F.lit(low)) / F.lit(span) * F.lit(float(n))).cast("long")
    return F.when(q >= F.lit(n - 1), F.lit(n - 1)).otherwise(q)


def geohash_cell_xy(lat, lon, precision: int) -> tuple[Column, Column]:
    """Integer cell coordinates (gx, gy) at ``precision``; null when invalid."""
    check_precision(precision)
    lat, lon = _col(lat), _col(lon)
    ok = valid_point(lat, lon)
    gx = F.when(ok, quantise(lon, -180.0, 360.0, lon_bits(precision)))
    gy = F.when(ok, quantise(lat, -90.0, 180.0, lat_bits(precision)))
    return gx, gy


def geohash_from_xy(gx: Column, gy: Column, precision: int) -> Column:
    """Geohash string of the cell (gx, gy) at ``precision`` (null if gx is null)."""
    check_precision(precision)
    # Indexing an array literal is much cheaper per row than substr of a string literal.
    table = F.array(*[F.lit(ch) for ch in _CHUNK_TABLE])
    nlon, nlat = lon_bits(precision), lat_bits(precision)
    used_lon = used_lat = 0
    chars = []
    for c in range(precision):
        if c % 2 == 0:
            lead, lead_left = gx, nlon - used_lon - 3
            tail, tail_left = gy, nlat - used_lat - 2
            used_lon += 3
            used_lat += 2
        else:
            lead, lead_left = gy, nlat - used_lat - 3
            tail, tail_left = gx, nlon - used_lon - 2
            used_lat += 3
            used_lon += 2
        a = F.shiftright(lead, lead_left).bitwiseAND(F.lit(7))
        b = F.shiftright(tail, tail_left).bitwiseAND(F.lit(3))
        idx = F.coalesce((a * F.lit(4) + b).cast("int"), F.lit(0))
        chars.append(table[idx])
    # Array indexing must never see a null index, so a missing cell is
    # turned into a null text by the extra null-or-empty piece.
    missing = F.when(gx.isNull() | gy.isNull(), F.lit(None).cast("string")).otherwise(F.lit(""))
    return F.concat(*chars, missing)


def geohash(lat, lon, precision: int = 6) -> Column:
    """Standard geohash of (lat, lon) at ``precision``; null for a missing or bad point."""
    gx, gy = geohash_cell_xy(lat, lon, precision)
    return geohash_from_xy(gx, gy, precision)


def with_geohash(df, name: str = "spatial_index", precision: int = 6,
                 lat: str = "latitude", lon: str = "longitude"):
    """``df`` plus its geohash column ``name``, computed in two projections.

    The cell coordinates are projected first and the characters read from
    them, so each coordinate is quantised once per row instead of once per
    character; this roughly halves the cost of :func:`geohash` on large scans.
    """
    gx, gy = geohash_cell_xy(lat, lon, precision)
    staged = df.withColumns({"_gh_x": gx, "_gh_y": gy})
    return staged.withColumn(name, geohash_from_xy(F.col("_gh_x"), F.col("_gh_y"), precision)).drop(
        "_gh_x", "_gh_y"
    )


# --- planning helpers: small, per-request arithmetic on the driver ---------


def quantise_value(value: float, low: float, span: float, bits: int) -> int:
    """Python twin of :func:`quantise`, for building predicates."""
    n = 1 << bits
    q = math.floor((value - low) / span * float(n))
    return min(max(q, 0), n - 1)


def cell_string(gx: int, gy: int, precision: int) -> str:
    """Geohash text of integer cell (gx, gy) at ``precision``."""
    nlon, nlat = lon_bits(precision), lat_bits(precision)
    out = []
    value = 0
    nbits = 0
    lon_left, lat_left = nlon, nlat
    for i in range(5 * precision):
        if i % 2 == 0:
            lon_left -= 1
            bit = (gx >> lon_left) & 1
        else:
            lat_left -= 1
            bit = (gy >> lat_left) & 1
        value = (value << 1) | bit
        nbits += 1
        if nbits == 5:
            out.append(GEOHASH_ALPHABET[value])
            value = nbits = 0
    return "".join(out)


def cell_bounds(gx: int, gy: int, precision: int) -> tuple[float, float, float, float]:
    """(south, west, north, east) of integer cell (gx, gy) at ``precision``."""
    w = 360.0 / (1 << lon_bits(precision))
    h = 180.0 / (1 << lat_bits(precision))
    return (-90.0 + gy * h, -180.0 + gx * w, -90.0 + (gy + 1) * h, -180.0 + (gx + 1) * w)


def check_geohash_prefix(prefix: str) -> str:
    """Lower-case a geohash prefix and reject anything that is not 1..12 geohash letters."""
    if not isinstance(prefix, str):
        raise TypeError(f"geohash prefix must be text, got {prefix!r}")
    p = prefix.lower()
    if not 1 <= len(p) <= MAX_PRECISION or any(ch not in GEOHASH_ALPHABET for ch in p):
        raise ValueError(f"not a geohash prefix of 1..{MAX_PRECISION} letters: {prefix!r}")
    return p
