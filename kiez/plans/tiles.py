"""Areas of interest cut into web map tiles, so that a map page loads only what it shows."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiez.functions import geometry as G
from kiez.functions import planar
from kiez.plans import aois as A
from kiez.plans.workspace import Workspace

HALF_WORLD = math.pi * 6378137.0
ZOOMS = (14, 15, 16)
LEAST_AREA = 0.01  # square map units below which a piece is rounding


def _cut_batch(batch):
    shapes = G.shapes_from_arrow(batch.column(batch.schema.get_field_index("geom")))
    zoom, tx, ty = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("zoom", "tile_x", "tile_y"))
    pieces = []
    for shape, z, i, j in zip(shapes, zoom, tx, ty):
        side = 2 * HALF_WORLD / 2 ** int(z)
        west, east = i * side - HALF_WORLD, (i + 1) * side - HALF_WORLD
        north, south = HALF_WORLD - j * side, HALF_WORLD - (j + 1) * side
        points = np.vstack([p[0] for p in shape])
        if points[:, 0].min() >= west and points[:, 0].max() <= east and points[:, 1].min() >= south and points[:, 1].max() <= north:
            pieces.append(shape)
            continue
        square = np.array([[west, south], [east, south], [east, north], [west, north], [west, south]])
        pieces.append(planar.intersection(shape, [[square]]))
    return {"piece": G.shapes_to_arrow(pieces)}


def cut_into_tiles(areas: DataFrame, zooms: tuple[int, ...] = ZOOMS) -> DataFrame:
    """``zoom, tile_x, tile_y, aoi_id, area, geom`` for every tile that an area (``aoi_id, geom`` and box) reaches.

    Tiles are counted from the north-west corner of the square world.
    """
    a = areas.select("aoi_id", "geom", *G.BBOX, F.explode(F.array(*[F.lit(z) for z in zooms])).alias("zoom"))
    side = f"({2 * HALF_WORLD!r} / pow(2, zoom))"

    def tiles(low: str, high: str) -> str:
        return f"explode(sequence(CAST(floor(({low}) / {side}) AS INT), CAST(floor(({high}) / {side}) AS INT)))"

    a = a.selectExpr("*", f"{tiles(f'xmin + {HALF_WORLD!r}', f'xmax + {HALF_WORLD!r}')} AS tile_x")
    a = a.selectExpr("zoom", "tile_x", f"{tiles(f'{HALF_WORLD!r} - ymax', f'{HALF_WORLD!r} - ymin')} AS tile_y", "aoi_id", "geom")
    keys = ["zoom", "tile_x", "tile_y", "aoi_id"]
    cut = G.map_batches(a, _cut_batch, [T.StructField("piece", G.GEOM)], keep=keys).withColumnRenamed("piece", "geom")
    return cut.select(*keys, G.polygon_area("geom").alias("area"), "geom").where(F.col("area") > LEAST_AREA)


def tile_aois(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of the areas of interest by map tile, as GeoJSON geometries.

    They are stored by zoom and sorted by tile, so that a reader of one tile
    skips nearly all row groups.  Earlier tiles are replaced.
    """
    ws = Workspace(spark, root)
    pieces = cut_into_tiles(A.export_table(ws)).select("*", G.unproject_geom("geom").alias("_lonlat"))
    out = pieces.select("zoom", "tile_x", "tile_y", "aoi_id", "area",
                        G.geojson_geometry(G.polygon_type_sql("geom"), "_lonlat").alias("geojson"))
    order = ["zoom", "tile_x", "tile_y"]
    out.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite") \
        .partitionBy("zoom").parquet(ws.path("aoi_tiles"))
    return spark.read.parquet(ws.path("aoi_tiles")).select(*order, "aoi_id", "area", "geojson")
