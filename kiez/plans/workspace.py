"""Stored base tables of one extract, built once per Spark application and
anew whenever the extract's files change.

The pipeline's shared stages (current elements, layers, POIs, preclusters,
clusterings, hulls) are written as Parquet tables under the session's
shared checkpoint folder the first time a job needs them and read back from
there afterwards.  Downstream plans therefore start from a Parquet scan
with pushed filters instead of re-deriving (and re-planning) the whole
lineage, and a lost executor only recomputes from the last stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiez.session import input_digest, storage_root

_STORED: dict[str, set[str]] = {}


class Workspace:
    """Named, stored intermediate tables for the extract in ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        app = spark.sparkContext.applicationId
        self.digest = input_digest(spark, root)
        self.base = f"{storage_root(spark)}/kiez-work/{app}/{self.digest}"
        self._done = _STORED.setdefault(self.base, set())

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def stored(self, name: str, build, writer=None) -> DataFrame:
        """The table ``name``; built by ``build()`` and written on first use.

        Joins merge it.  Spark judges stored tables by their compressed files and by few of their
        columns, and would send large ones whole to the driver.
        """
        p = self.path(name)
        if name not in self._done:
            df = build()
            if writer is not None:
                writer(df, p)
            else:
                df.write.mode("overwrite").parquet(p)
            self._done.add(name)
        return self.spark.read.parquet(p).hint("merge")

    # ------------------------------------------------------------ inputs

    def raw(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{table}.parquet")

    def current(self, kind: str) -> DataFrame:
        from kiez.sources import osm

        return self.stored(f"current_{kind}", lambda: osm.current_versions(self.raw(osm.TABLES[kind])))

    def currents(self) -> dict[str, DataFrame]:
        return {k: self.current(k) for k in ("node", "way", "relation")}

    # ------------------------------------------------------------ layers

    def layers(self) -> DataFrame:
        from kiez.sources.layers import build_layers

        return self.stored("layers", lambda: build_layers(self.currents()))

    def layer(self, name: str) -> DataFrame:
        return self.layers().where(F.col("layer") == name)

    # -------------------------------------------------------------- POIs

    def pois(self) -> DataFrame:
        from kiez.plans import pois as P

        return self.stored("pois", lambda: P.poi_table(self.layers()), writer=P.store_layer)

    def fixed_clusters(self, eps: float = 35.0, min_pts: int = 3) -> DataFrame:
        from kiez.plans import pois as P

        name = f"fixed_{int(eps * 1000)}_{min_pts}"
        return self.stored(name, lambda: P.cluster_pois(self.pois(), eps, min_pts).drop("geom"))

    def preclusters(self) -> DataFrame:
        from kiez.plans import pois as P

        return self.stored("preclusters", lambda: P.precluster_table(self.pois()))

    def adaptive(self) -> DataFrame:
        from kiez.plans import pois as P

        return self.stored("adaptive", lambda: P.adaptive_clusters(self.pois(), self.preclusters(),
                                                                   members=self.members_within()))

    def hulls(self) -> DataFrame:
        from kiez.plans import pois as P

        return self.stored("hulls", lambda: P.cluster_hulls(self.adaptive(), self.pois()))

    def members_within(self) -> DataFrame:
        from kiez.plans import pois as P

        return self.stored("members_within", lambda: P.pois_within_hulls(self.pois(), self.preclusters()))
