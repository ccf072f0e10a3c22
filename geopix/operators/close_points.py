"""Points within a short distance of each other, counted tile by tile.

The map is cut into quarters until no tile holds more than ``TILE_POINTS`` points, so
empty regions make few tiles and crowded spots many small ones.  Each point goes to its
own tile and to those that its circle reaches into.  Where the circle covers a whole
tile, only the point's weight goes there, summed up with that of others.

A tile then holds all that it needs to count around its own points.  Its points are
sorted by strips of latitude and by longitude, so what lies surely inside a circle is
the difference of two running sums, and only points near the circle's rim are measured.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopix.functions.distance import EARTH_RADIUS_M

#: Coordinates are counted in steps of 180 / 2^31 degrees, about a centimetre.
DEEPEST = 31
STEP = math.pi / (1 << DEEPEST)
AROUND = 1 << (DEEPEST + 1)

#: A tile with more points is cut into quarters.
TILE_POINTS = 16_384

#: Depths that one pass over the points looks at.
DEPTHS_PER_PASS = 6

#: Most points near rims that are measured at once.
MEASURED_AT_ONCE = 1 << 20

#: Height of strips, as a multiple of the radius divided by the root of the points in a circle.
HEIGHT = 3

# What a row is to its tile.
OWN, NEAR = 1, 2

_DEALT = "tile int, latitude double, longitude double, weight long, role byte"


def _crowded_tiles(points: DataFrame) -> set[tuple[int, int, int]]:
    """Depth, x and y of all tiles with too many points, which are far fewer than the points."""
    found, top, rest = {(0, 0, 0), (0, 1, 0)}, 1, points.select("x", "y")
    while top < DEEPEST:
        low = min(top + DEPTHS_PER_PASS, DEEPEST) - 1
        cell = [F.shiftright(c, DEEPEST - low).alias(c) for c in "xy"]
        levels = rest.groupBy(*cell).count().select("x", "y", "count", F.explode(F.sequence(F.lit(top), F.lit(low))).alias("depth"))
        above = [F.expr(f"shiftright({c}, {low} - depth)").alias(c) for c in "xy"]
        crowded = levels.groupBy("depth", *above).agg(F.sum("count").alias("n")).where(F.col("n") > TILE_POINTS).drop("n").collect()
        found |= {tuple(r) for r in crowded}
        deepest = [(r.x, r.y) for r in crowded if r.depth == low]
        if not deepest:
            break
        tiles = F.broadcast(points.sparkSession.createDataFrame(deepest, "tile_x long, tile_y long"))
        rest = rest.join(tiles, [cell[0] == F.col("tile_x"), cell[1] == F.col("tile_y")], "left_semi")
        top = low + 1
    return found


def _tiles(crowded: set[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """All tiles (depth, x, y) from the two halves of the Earth down, and the first of each one's quarters (-1: not cut)."""
    tiles, quarters = [(0, 0, 0), (0, 1, 0)], []
    for tile in tiles:  # grows meanwhile
        quarters.append(len(tiles) if tile in crowded else -1)
        if tile in crowded:
            depth, x, y = tile
            tiles += [(depth + 1, 2 * x + i, 2 * y + j) for i in (0, 1) for j in (0, 1)]
    return np.array(tiles, "int64"), np.array(quarters, "int64")


def _deal(tiles: np.ndarray, quarters: np.ndarray, radius_m: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Send each point to the tiles that its circle touches."""
    angle = min(radius_m / EARTH_RADIUS_M, math.pi)
    limit = math.sin(angle / 2) ** 2

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        half = 0.5 * (1 << (DEEPEST - tiles[:, 0]))
        middle_x, middle_y = ((2 * tiles[:, i] + 1) * half for i in (1, 2))
        covered = np.zeros(len(tiles), "int64")
        for batch in batches:
            x, y, weight = (batch[c].to_numpy() for c in ("x", "y", "weight"))
            lat = np.radians(batch["latitude"].to_numpy())
            with np.errstate(divide="ignore", invalid="ignore"):
                wide = np.arcsin(np.sin(angle) / np.cos(lat))
            wide = np.where(np.abs(lat) + angle < math.pi / 2, wide, math.pi) / STEP + 2
            high = angle / STEP + 2
            point, tile = np.tile(np.arange(len(batch)), 2), np.repeat([0, 1], len(batch))
            while len(point):
                dx, dy = np.abs(x[point] + 0.5 - middle_x[tile]), np.abs(y[point] + 0.5 - middle_y[tile])
                dx = np.minimum(dx, AROUND - dx)
                met = (dx <= half[tile] + wide[point]) & (dy <= half[tile] + high)
                point, tile, dx, dy = point[met], tile[met], dx[met], dy[met]
                last = quarters[tile] < 0
                p, t, dx, dy = point[last], tile[last], dx[last], dy[last]
                own = (dx < half[t]) & (dy < half[t])
                far_y, far_x = (dy + half[t] + 1) * STEP, np.minimum((dx + half[t] + 1) * STEP, math.pi)
                # No latitude of the tile has a cosine larger than this.
                cosine = np.minimum(np.cos(lat[p]) + far_y, 1)
                inside = np.sin(np.minimum(far_y, math.pi) / 2) ** 2 + np.cos(lat[p]) * cosine * np.sin(far_x / 2) ** 2 <= limit * (1 - 1e-9)
                np.add.at(covered, t[inside], weight[p[inside]])
                sent = own | ~inside
                p = p[sent]
                yield pd.DataFrame({
                    "tile": t[sent], "latitude": batch["latitude"].to_numpy()[p], "longitude": batch["longitude"].to_numpy()[p],
                    "weight": weight[p], "role": (OWN * own + NEAR * ~inside)[sent],
                })
                point = np.repeat(point[~last], 4)
                tile = (quarters[tile[~last]][:, None] + np.arange(4)).ravel()
        some = np.flatnonzero(covered)
        yield pd.DataFrame({"tile": some, "latitude": np.nan, "longitude": np.nan, "weight": covered[some], "role": 0})

    return dealt


def _steps(lat: np.ndarray, lon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    x = np.floor((lon + 180) / 360 * AROUND).astype("int64")
    y = np.floor((lat + 90) / 180 * (1 << DEEPEST)).astype("int64")
    return np.minimum(x, AROUND - 1), np.minimum(y, (1 << DEEPEST) - 1)


class _Strips:
    """Weighted points by strips of latitude, ``2^shift`` steps high, and by longitude inside them."""

    def __init__(self, lat: np.ndarray, lon: np.ndarray, weight: np.ndarray, shift: int):
        x, y = _steps(lat, lon)
        self.first = int(y.min() >> shift)
        strip = (y >> shift) - self.first
        order = np.argsort(strip * AROUND + x)
        self.keys = (strip * AROUND + x)[order]
        self.lat, self.lon, self.weight = np.radians(lat[order]), np.radians(lon[order]), weight[order]
        self.cosine = np.cos(self.lat)
        self.sums = np.concatenate([[0], np.cumsum(self.weight)])
        self.starts = np.searchsorted(self.keys, np.arange(int(strip.max()) + 2) * AROUND)

    def rank(self, strip: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Points of the strip west of ``x``, which may lie up to once around the Earth further."""
        start, turns = self.starts[strip], x >> (DEEPEST + 1)
        rank = np.searchsorted(self.keys, strip * AROUND + (x & (AROUND - 1))) - start
        return rank + turns * (self.starts[strip + 1] - start) if turns.any() else rank

    def weight_to(self, strip: np.ndarray, rank: np.ndarray) -> np.ndarray:
        start, end = self.starts[strip], self.starts[strip + 1]
        if (rank >= 0).all() and (rank <= end - start).all():
            return self.sums[start + rank]
        turns, rest = np.divmod(rank, end - start)
        return self.sums[start + rest] + turns * (self.sums[end] - self.sums[start])


def _shift(lat: np.ndarray, lon: np.ndarray, angle: float) -> int:
    """Strips are the thinner the more points a circle holds, so that few of them lie near its rim."""
    side = max(angle / STEP, 1.0)
    x, y = _steps(lat, lon)
    cell = np.floor(y / side) * (1 << 32) + np.floor(x * max(np.cos(np.radians(lat)).min(), 1e-3) / side)
    met = np.unique(cell, return_counts=True)[1].astype(float)
    height = side * min(0.5, HEIGHT / math.sqrt(3 * (met**2).sum() / met.sum()))
    spread = (int(y.max()) - int(y.min())) >> 22  # no more than some million strips
    return max(int(math.log2(max(height, 1))), spread.bit_length())


def weight_within(
    lat: np.ndarray, lon: np.ndarray, there_lat: np.ndarray, there_lon: np.ndarray, weight: np.ndarray, radius_m: float
) -> np.ndarray:
    """For each point, the weight of the points ``there`` at most ``radius_m`` away."""
    found = np.zeros(len(lat), "int64")
    if not len(there_lat):
        return found
    angle = min(radius_m / EARTH_RADIUS_M, math.pi)
    limit = math.sin(angle / 2) ** 2
    shift = _shift(there_lat, there_lon, angle)
    strips = _Strips(there_lat, there_lon, weight, shift)
    all_x, all_y = _steps(lat, lon)
    phi, lam = np.radians(lat), np.radians(lon)
    cosine = np.cos(phi)
    high = int(angle / STEP) + 2
    lowest = ((all_y - high) >> shift) - strips.first
    for n in range(((2 * high) >> shift) + 2):
        strip = np.clip(lowest + n, 0, len(strips.starts) - 2)
        asked = np.flatnonzero((strip == lowest + n) & (strips.starts[strip + 1] > strips.starts[strip]))
        if not len(asked):
            continue
        strip, p, x = strip[asked], phi[asked], all_x[asked]
        south = ((strip + strips.first) << shift) * STEP - math.pi / 2
        north = south + (1 << shift) * STEP
        near = np.maximum(np.maximum(south - p, p - north) - STEP, 0)
        far = np.maximum(np.abs(p - south), np.abs(north - p)) + STEP
        cosines = np.cos(south), np.cos(north)
        most = np.where((south < 0) & (north > 0), 1.0, np.maximum(*cosines))
        # Half the width of the circle, at least and at most, anywhere in the strip.
        with np.errstate(divide="ignore", invalid="ignore"):
            wide = (limit * (1 + 1e-9) + 1e-18 - np.sin(near / 2) ** 2) / np.maximum(cosine[asked] * np.minimum(*cosines), 0)
            slim = (limit * (1 - 1e-9) - np.sin(far / 2) ** 2) / (cosine[asked] * most)
        wide = np.where(np.isnan(wide), 1, np.clip(wide, 0, 1))
        slim = np.where(np.isnan(slim), 0, np.clip(slim, 0, 1))
        outer = np.minimum((2 * np.arcsin(np.sqrt(wide)) / STEP).astype("int64") + 3, AROUND // 2)
        inner = np.maximum((2 * np.arcsin(np.sqrt(slim)) / STEP).astype("int64") - 3, 0)
        ranks = [strips.rank(strip, x + d) for d in (-outer, -inner, inner, outer)]
        found[asked] += strips.weight_to(strip, ranks[2]) - strips.weight_to(strip, ranks[1])
        for begin, end in (ranks[:2], ranks[2:]):
            some = np.flatnonzero(end > begin)
            ends = np.cumsum((end - begin)[some])
            done = 0
            while done < len(some):
                before = ends[done - 1] if done else 0
                upto = max(int(np.searchsorted(ends, before + MEASURED_AT_ONCE, "right")), done + 1)
                part = some[done:upto]
                length = (end - begin)[part]
                who = np.repeat(part, length)
                rank = np.arange(len(who)) + np.repeat(begin[part] - (ends[done:upto] - length - before), length)
                start = strips.starts[strip[part]]
                points = strips.starts[strip[part] + 1] - start
                if (begin[part] < 0).any() or (end[part] > points).any():  # around the Earth
                    rank %= np.repeat(points, length)
                there, who = np.repeat(start, length) + rank, asked[who]
                a = np.sin((strips.lat[there] - phi[who]) / 2) ** 2
                a += cosine[who] * strips.cosine[there] * np.sin((strips.lon[there] - lam[who]) / 2) ** 2
                hit = np.minimum(a, 1) <= limit
                np.add.at(found, who[hit], strips.weight[there[hit]])
                done = upto
    return found


def _count_tile(radius_m: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def counted(rows: pd.DataFrame) -> pd.DataFrame:
        role = rows["role"].to_numpy()
        own, near = rows[(role & OWN) > 0].sort_values("longitude"), rows[(role & NEAR) > 0]  # searches in order are faster
        sides = [side[c].to_numpy() for side in (own, near) for c in ("latitude", "longitude")]
        within = weight_within(*sides, near["weight"].to_numpy(), radius_m) + rows["weight"].to_numpy()[role == 0].sum()
        return own[["latitude", "longitude", "weight"]].assign(within=within)

    return counted


def count_close_points(points: DataFrame, radius_m: float) -> DataFrame:
    """``latitude``, ``longitude`` and ``weight`` of all points, and ``within``: the weight at most ``radius_m`` away, their own included.

    ``points`` are different ones and carry ``x`` and ``y``, their steps from the west and the south.
    """
    spark = points.sparkSession
    tiles, quarters = _tiles(_crowded_tiles(points))
    # A set number of tasks: few rows can be much work.
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    dealt = points.select("latitude", "longitude", "weight", "x", "y").mapInPandas(_deal(tiles, quarters, radius_m), _DEALT)
    return dealt.repartition(tasks, "tile").groupBy("tile").applyInPandas(
        _count_tile(radius_m), "latitude double, longitude double, weight long, within long"
    )
