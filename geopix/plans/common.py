"""Defaults shared by the jobs, and SQL fragments for the DuckDB statements."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from geopix.functions.distance import EARTH_RADIUS_M
from geopix.functions.geohash import GEOHASH_ALPHABET, lat_bits, lon_bits
from geopix.sources.tables import read_table


def first_place(spark: SparkSession, tables_dir: str) -> tuple[float, float]:
    """(latitude, longitude) of the place with the smallest place_id: the default centre."""
    row = (
        read_table(spark, tables_dir, "places")
        .orderBy(F.col("place_id").asc())
        .select("latitude", "longitude")
        .first()
    )
    if row is None:
        raise ValueError("the places table is empty, so there is no default centre")
    return float(row["latitude"]), float(row["longitude"])


# --- SQL text (DuckDB dialect) -------------------------------------------------

FIRST_PLACE_LAT_SQL = "(SELECT latitude FROM places ORDER BY place_id LIMIT 1)"
FIRST_PLACE_LON_SQL = "(SELECT longitude FROM places ORDER BY place_id LIMIT 1)"


def geohash_sql(lat: str, lon: str, precision: int) -> str:
    """Standard geohash in SQL, written bit by bit from the bisection definition."""
    nlon, nlat = lon_bits(precision), lat_bits(precision)
    valid = (
        f"({lat} IS NOT NULL AND {lon} IS NOT NULL AND NOT isnan({lat}) AND NOT isnan({lon}) "
        f"AND {lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180)"
    )
    gx = f"least(CAST(floor(({lon} + 180.0) / 360.0 * {2 ** nlon}.0) AS BIGINT), {2 ** nlon - 1})"
    gy = f"least(CAST(floor(({lat} + 90.0) / 180.0 * {2 ** nlat}.0) AS BIGINT), {2 ** nlat - 1})"
    chars = []
    for c in range(precision):
        terms = []
        for j in range(5):
            i = 5 * c + j
            if i % 2 == 0:
                bit = f"(({gx} >> {nlon - 1 - i // 2}) & 1)"
            else:
                bit = f"(({gy} >> {nlat - 1 - i // 2}) & 1)"
            terms.append(f"({bit} << {4 - j})")
        chars.append(f"substr('{GEOHASH_ALPHABET}', CAST({' + '.join(terms)} AS INTEGER) + 1, 1)")
    return f"(CASE WHEN {valid} THEN {' || '.join(chars)} END)"


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (
        f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin(radians({lon2} - {lon1}) / 2), 2))"
    )
    return f"(2 * {EARTH_RADIUS_M} * asin(sqrt(CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END)))"


def planar_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return f"sqrt(({lon1} - {lon2}) * ({lon1} - {lon2}) + ({lat1} - {lat2}) * ({lat1} - {lat2}))"


def first_word_sql(title: str) -> str:
    return f"nullif(regexp_extract({title}, '^[\\s\\p{{Z}}]*([^\\s\\p{{Z}}]+)', 1), '')"


def tag_list_sql(tags: str) -> str:
    """Distinct trimmed, lower-cased, non-empty tags of a comma-joined text."""
    return (
        f"list_distinct(list_filter(list_transform(string_split(coalesce({tags}, ''), ','), "
        f"lambda t: lower(regexp_replace(t, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'))), lambda t: t <> ''))"
    )


# Upload validation in SQL: one row per raw row with parsed _lat/_lon and reject_reason.
DECIMAL_RE = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _trim(x: str) -> str:
    return _TRIM.format(x=x)


def _decimal(x: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_RE}') THEN TRY_CAST({t} AS DOUBLE) END)"


def checked_uploads_sql(source: str) -> str:
    """SELECT over ``source`` adding _lat, _lon and reject_reason, as the validation rules state."""
    wkt_re = rf"POINT ?\(({DECIMAL_RE})\s+({DECIMAL_RE})\)"
    texts = (
        f"(latitude IS NOT NULL AND longitude IS NOT NULL AND {_trim('latitude')} <> '' "
        f"AND {_trim('longitude')} <> '')"
    )
    wkt_present = f"(location_wkt IS NOT NULL AND {_trim('location_wkt')} <> '')"
    wkt_ok = f"regexp_full_match(location_wkt, '{wkt_re}')"
    wx = f"(CASE WHEN {wkt_ok} THEN TRY_CAST(regexp_extract(location_wkt, '{wkt_re}', 1) AS DOUBLE) END)"
    wy = f"(CASE WHEN {wkt_ok} THEN TRY_CAST(regexp_extract(location_wkt, '{wkt_re}', 2) AS DOUBLE) END)"
    return f"""
SELECT *,
  CASE WHEN NOT coalesce(regexp_full_match(image_id, 'img_[0-9]{{5,}}'), false) THEN 'bad_image_id'
       WHEN NOT {texts} AND NOT {wkt_present} THEN 'missing_location'
       WHEN _lat IS NULL OR _lon IS NULL THEN 'bad_number'
       WHEN NOT (_lat BETWEEN -90 AND 90 AND _lon BETWEEN -180 AND 180) THEN 'out_of_range'
  END AS reject_reason
FROM (
  SELECT *,
    CASE WHEN {texts} THEN {_decimal('latitude')} ELSE {wy} END AS _lat,
    CASE WHEN {texts} THEN {_decimal('longitude')} ELSE {wx} END AS _lon
  FROM {source}
)
"""


def wkt_xy_sql(col: str) -> tuple[str, str]:
    wkt_re = rf"POINT ?\(({DECIMAL_RE})\s+({DECIMAL_RE})\)"
    ok = f"regexp_full_match({col}, '{wkt_re}')"
    x = f"(CASE WHEN {ok} THEN TRY_CAST(regexp_extract({col}, '{wkt_re}', 1) AS DOUBLE) END)"
    y = f"(CASE WHEN {ok} THEN TRY_CAST(regexp_extract({col}, '{wkt_re}', 2) AS DOUBLE) END)"
    return x, y


def request_reject_sql() -> str:
    centre_bad = (
        "(latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude) "
        "OR isinf(latitude) OR isinf(longitude) OR latitude < -90 OR latitude > 90 "
        "OR longitude < -180 OR longitude > 180)"
    )
    return f"""CASE WHEN {centre_bad} THEN 'bad_centre'
     WHEN kind = 'radius' AND (radius_km IS NULL OR isnan(radius_km) OR radius_km < 0) THEN 'bad_radius'
     WHEN kind = 'nearest' AND (k IS NULL OR k < 0) THEN 'bad_k'
     WHEN kind = 'radius' AND result_limit < 0 THEN 'bad_limit'
     WHEN kind NOT IN ('radius', 'nearest') THEN 'bad_kind' END"""
