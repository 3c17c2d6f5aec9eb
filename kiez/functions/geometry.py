"""Geometry columns in Spark and their Arrow round trip.

A shape column (``geom``) has the type ``ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>``:
parts, rings (or paths), vertices, ``[x, y]``.  It is the nesting of GeoJSON
MultiPolygon coordinates, so GeoJSON text parses straight into it.  A point
is ``[[[[x, y]]]]`` and a line ``[[path]]``.  Layers also carry the bounding
box as plain columns ``xmin, ymin, xmax, ymax`` so that Parquet statistics
and Catalyst can prune on it without touching the nested data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EARTH_RADIUS = 6378137.0

XY = T.ArrayType(T.DoubleType())
PATH = T.ArrayType(XY)
PART = T.ArrayType(PATH)
GEOM = T.ArrayType(PART)
ARROW_GEOM = pa.list_(pa.list_(pa.list_(pa.list_(pa.float64()))))

BBOX = ["xmin", "ymin", "xmax", "ymax"]


# Expressions are written as Spark SQL text and turned into a Column with a
# single ``F.expr`` call: the same plan as the functional API, without one
# JVM round trip per sub-expression.  Arguments are SQL expressions, usually
# a column name.

# ----------------------------------------------------------- projections

def lon_to_x_sql(lon: str) -> str:
    return f"({EARTH_RADIUS!r} * radians({lon}))"


def lat_to_y_sql(lat: str) -> str:
    return f"({EARTH_RADIUS!r} * ln(tan(pi() / 4 + radians({lat}) / 2)))"


def x_to_lon_sql(x: str) -> str:
    return f"degrees({x} / {EARTH_RADIUS!r})"


def y_to_lat_sql(y: str) -> str:
    return f"degrees(2 * atan(exp({y} / {EARTH_RADIUS!r})) - pi() / 2)"


def lon_to_x(lon: str) -> Column:
    return F.expr(lon_to_x_sql(lon))


def lat_to_y(lat: str) -> Column:
    return F.expr(lat_to_y_sql(lat))


def x_to_lon(x: str) -> Column:
    return F.expr(x_to_lon_sql(x))


def y_to_lat(y: str) -> Column:
    return F.expr(y_to_lat_sql(y))


def _map_vertices_sql(geom: str, fn) -> str:
    return (f"transform({geom}, m_p -> transform(m_p, m_r -> transform(m_r, m_v -> "
            f"array({fn('m_v[0]', 'm_v[1]')}))))")


def project_geom(geom: str) -> Column:
    """``[lon, lat]`` degree positions to EPSG:3857 ``[x, y]`` (extra ordinates dropped)."""
    return F.expr(_map_vertices_sql(geom, lambda a, b: f"{lon_to_x_sql(a)}, {lat_to_y_sql(b)}"))


def unproject_geom(geom: str) -> Column:
    """EPSG:3857 ``[x, y]`` to ``[lon, lat]`` degrees."""
    return F.expr(_map_vertices_sql(geom, lambda a, b: f"{x_to_lon_sql(a)}, {y_to_lat_sql(b)}"))


# ------------------------------------------------------------ measures

def vertices_sql(geom: str) -> str:
    return f"flatten(flatten({geom}))"


def vertices(geom: str) -> Column:
    return F.expr(vertices_sql(geom))


def bbox_columns(geom: str) -> list[Column]:
    v = vertices_sql(geom)
    return [F.expr(f"array_min(transform({v}, b_v -> b_v[0])) AS xmin"),
            F.expr(f"array_min(transform({v}, b_v -> b_v[1])) AS ymin"),
            F.expr(f"array_max(transform({v}, b_v -> b_v[0])) AS xmax"),
            F.expr(f"array_max(transform({v}, b_v -> b_v[1])) AS ymax")]


def with_bbox(df: DataFrame, geom: str = "geom") -> DataFrame:
    return df.select("*", *bbox_columns(geom))


def ring_area_sql(r: str) -> str:
    """Signed shoelace area of a closed ring, relative to its first vertex."""
    term = (f"({r}[a_i][0] - {r}[0][0]) * ({r}[a_i + 1][1] - {r}[0][1]) "
            f"- ({r}[a_i + 1][0] - {r}[0][0]) * ({r}[a_i][1] - {r}[0][1])")
    return (f"(CASE WHEN size({r}) >= 4 THEN aggregate(sequence(0, size({r}) - 2), 0D, "
            f"(a_s, a_i) -> a_s + {term}) / 2 ELSE 0D END)")


def ring_area(r: str) -> Column:
    return F.expr(ring_area_sql(r))


def polygon_area_sql(geom: str) -> str:
    """Area of a polygon: shells minus holes."""
    ring = ring_area_sql("pa_r")
    part = (f"aggregate(transform(pa_p, (pa_r, pa_i) -> abs({ring}) * CASE WHEN pa_i = 0 THEN 1D ELSE -1D END), "
            f"0D, (pa_t, pa_a) -> pa_t + pa_a)")
    return f"aggregate({geom}, 0D, (pa_s, pa_p) -> pa_s + {part})"


def polygon_area(geom: str) -> Column:
    return F.expr(polygon_area_sql(geom))


def polygon_moments_sql(geom: str) -> str:
    """``struct(a, mx, my)``: signed area moments about the first vertex,
    shells positive and holes negative."""
    ox = f"{geom}[0][0][0][0]"
    oy = f"{geom}[0][0][0][1]"
    x1, y1 = f"(c_r[c_i][0] - {ox})", f"(c_r[c_i][1] - {oy})"
    x2, y2 = f"(c_r[c_i + 1][0] - {ox})", f"(c_r[c_i + 1][1] - {oy})"
    c = f"({x1} * {y2} - {x2} * {y1})"
    zero = "named_struct('a', 0D, 'mx', 0D, 'my', 0D)"
    moments = (f"aggregate(sequence(0, size(c_r) - 2), {zero}, "
               f"(c_m, c_i) -> named_struct('a', c_m.a + {c} / 2, 'mx', c_m.mx + ({x1} + {x2}) * {c} / 6, "
               f"'my', c_m.my + ({y1} + {y2}) * {c} / 6))")
    per_ring = (f"transform(filter(c_part, c_q -> size(c_q) >= 4), (c_r, c_k) -> "
                f"named_struct('m', {moments}, 'k', c_k))")
    add = ("(c_acc, c_w) -> named_struct("
           "'a', c_acc.a + CASE WHEN c_w.k = 0 THEN 1D ELSE -1D END * abs(c_w.m.a), "
           "'mx', c_acc.mx + CASE WHEN c_w.k = 0 THEN 1D ELSE -1D END * signum(c_w.m.a) * c_w.m.mx, "
           "'my', c_acc.my + CASE WHEN c_w.k = 0 THEN 1D ELSE -1D END * signum(c_w.m.a) * c_w.m.my)")
    return f"aggregate({geom}, {zero}, (c_t, c_part) -> aggregate({per_ring}, c_t, {add}))"


def with_centroid(df: DataFrame, geom: str = "geom", cx: str = "cx", cy: str = "cy") -> DataFrame:
    """Add the area centroid (holes subtracted, parts weighted by area)."""
    m = df.selectExpr("*", f"{polygon_moments_sql(geom)} AS _mom")
    return m.selectExpr(*[f"`{c}`" for c in df.columns],
                        f"{geom}[0][0][0][0] + try_divide(_mom.mx, _mom.a) AS {cx}",
                        f"{geom}[0][0][0][1] + try_divide(_mom.my, _mom.a) AS {cy}")


def n_positions(geom: str) -> Column:
    return F.expr(f"size({vertices_sql(geom)})")


# ----------------------------------------------------------------- WKT

def _path_sql(path: str, v: str) -> str:
    return (f"concat('(', array_join(transform({path}, {v} -> concat(cast({v}[0] AS STRING), ' ', "
            f"cast({v}[1] AS STRING))), ', '), ')')")


def _part_sql(part: str) -> str:
    return f"concat('(', array_join(transform({part}, w_r -> {_path_sql('w_r', 'w_v')}), ', '), ')')"


def wkt_sql(geom_type: str, geom: str) -> str:
    return (f"CASE WHEN {geom_type} = 'Point' THEN concat('POINT (', cast({geom}[0][0][0][0] AS STRING), ' ', "
            f"cast({geom}[0][0][0][1] AS STRING), ')') "
            f"WHEN {geom_type} = 'LineString' THEN concat('LINESTRING ', {_path_sql(geom + '[0][0]', 'w_l')}) "
            f"WHEN {geom_type} = 'Polygon' THEN concat('POLYGON ', {_part_sql(geom + '[0]')}) "
            f"WHEN {geom_type} = 'MultiPolygon' THEN concat('MULTIPOLYGON (', "
            f"array_join(transform({geom}, w_p -> {_part_sql('w_p')}), ', '), ')') "
            f"WHEN {geom_type} = 'GeometryCollection' THEN 'GEOMETRYCOLLECTION EMPTY' END")


def wkt(geom_type: str, geom: str) -> Column:
    """Well-known text for Point, LineString, Polygon and MultiPolygon."""
    return F.expr(wkt_sql(geom_type, geom))


def polygon_type_sql(geom: str) -> str:
    return (f"CASE WHEN size({geom}) = 0 THEN 'GeometryCollection' WHEN size({geom}) = 1 THEN 'Polygon' "
            f"ELSE 'MultiPolygon' END")


def polygon_type(geom: str) -> Column:
    return F.expr(polygon_type_sql(geom))


def geojson_geometry(geom_type: str, geom: str) -> Column:
    """GeoJSON geometry text of a shape column already in degrees."""
    coords = (f"CASE WHEN {geom_type} = 'Point' THEN to_json({geom}[0][0][0]) "
              f"WHEN {geom_type} = 'LineString' THEN to_json({geom}[0][0]) "
              f"WHEN {geom_type} = 'Polygon' THEN to_json({geom}[0]) ELSE to_json({geom}) END")
    return F.expr(f"concat('{{\"type\": \"', {geom_type}, '\", \"coordinates\": ', {coords}, '}}')")


# ------------------------------------------------------- Arrow round trip

def shapes_from_arrow(arr) -> list:
    """Arrow geometry column -> list of shapes (``None`` for NULL)."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    if n == 0:
        return []
    nulls = arr.is_null().to_numpy(zero_copy_only=False)
    o1 = arr.offsets.to_numpy()
    l2 = arr.values
    o2 = l2.offsets.to_numpy()
    l3 = l2.values
    o3 = l3.offsets.to_numpy()
    l4 = l3.values
    o4 = l4.offsets.to_numpy()
    vals = l4.values.to_numpy(zero_copy_only=False)
    # A slice shares its values with the whole column, so only its own points are read.
    first, last = (o3[o2[o1[k]]] for k in (0, n))
    starts = o4[first:last]
    if len(starts):
        xy = np.column_stack([vals[starts], vals[starts + 1]]).astype(float)
    else:
        xy = np.zeros((0, 2))
    out = []
    for i in range(n):
        if nulls[i]:
            out.append(None)
            continue
        parts = []
        for p in range(o1[i], o1[i + 1]):
            parts.append([xy[o3[r] - first:o3[r + 1] - first] for r in range(o2[p], o2[p + 1])])
        out.append(parts)
    return out


def shapes_to_arrow(shapes) -> pa.Array:
    data = [None if s is None else [[np.asarray(r, dtype=float).tolist() for r in p] for p in s]
            for s in shapes]
    return pa.array(data, type=ARROW_GEOM)


def map_batches(df: DataFrame, fn, new_fields: list[T.StructField], keep: list[str] | None = None) -> DataFrame:
    """Run ``fn(batch) -> dict[name, pa.Array]`` over Arrow batches.

    The output keeps the columns ``keep`` (default: all input columns) and
    adds ``new_fields``.  This is the one door through which per-shape
    arithmetic enters a plan; callers select the columns they need first so
    that only those cross into Python.
    """
    from kiez.session import ship_package

    ship_package(df.sparkSession)
    keep = list(df.columns) if keep is None else keep
    schema = T.StructType([df.schema[c] for c in keep] + new_fields)
    names = [f.name for f in new_fields]
    arrow_types = {f.name: _arrow_type(f.dataType) for f in new_fields}

    def run(batches):
        for batch in batches:
            extra = fn(batch) if batch.num_rows else {k: [] for k in names}
            cols = [batch.column(batch.schema.get_field_index(c)) for c in keep]
            cols += [pa.array(extra[k], type=arrow_types[k]) if not isinstance(extra[k], pa.Array)
                     else extra[k] for k in names]
            yield pa.RecordBatch.from_arrays(cols, names=keep + names)

    return df.mapInArrow(run, schema)


def _arrow_type(dt: T.DataType):
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(dt)


def points_from_columns(df: DataFrame, x: str | None = None, y: str | None = None, scale: float = 1.0,
                        text: str | None = None) -> DataFrame:
    """Add a point ``geom`` and its box from numeric columns (``x``, ``y``,
    divided by ``scale``, e.g. 1e7 for scaled integer degrees) or from
    ``POINT (x y)`` text; unparsable text gives a NULL point."""
    if text is not None:
        pat = r"^\s*POINT\s*\(\s*([-+0-9.eE]+)\s+([-+0-9.eE]+)\s*\)\s*$"
        df = df.select("*", F.regexp_extract(F.col(text), pat, 1).alias("_px"),
                       F.regexp_extract(F.col(text), pat, 2).alias("_py"))
        xs = "try_cast(nullif(_px, '') AS DOUBLE)"
        ys = "try_cast(nullif(_py, '') AS DOUBLE)"
    else:
        xs = f"(CAST({x} AS DOUBLE) / CAST({float(scale)!r} AS DOUBLE))"
        ys = f"(CAST({y} AS DOUBLE) / CAST({float(scale)!r} AS DOUBLE))"
    geom = f"CASE WHEN {xs} IS NOT NULL AND {ys} IS NOT NULL THEN array(array(array(array({xs}, {ys})))) END"
    d = df.selectExpr("*", f"{geom} AS geom").drop("_px", "_py")
    return d.selectExpr("*", "geom[0][0][0][0] AS xmin", "geom[0][0][0][1] AS ymin",
                        "geom[0][0][0][0] AS xmax", "geom[0][0][0][1] AS ymax")
