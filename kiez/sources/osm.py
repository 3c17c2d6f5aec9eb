"""Raw OSM element tables: current versions, history, quarantine, merges,
tag pruning and the prefilter.

Element tables carry ``id``, a flat ``tags`` list of alternating keys and
values, ``version`` and author metadata.  The same id may appear several
times: exact repeats from overlapping extract tiles and older versions
appended late.  The current element is the row with the highest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiez.functions import tags as tg
from kiez.session import cut_lineage

TABLES = {"node": "osm_node", "way": "osm_way", "relation": "osm_relation"}
KINDS = ("node", "way", "relation")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def read_elements(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three raw element tables of an extract folder."""
    return {k: read_table(spark, root, t) for k, t in TABLES.items()}


def current_versions(df: DataFrame) -> DataFrame:
    """One row per id: the row with the highest version.

    ``max_by`` is a plain aggregate, so Spark combines map-side before the
    shuffle on ``id``; repeats and old versions never travel twice.
    """
    cols = [c for c in df.columns]
    return (df.groupBy("id")
            .agg(F.max_by(F.struct(*cols), F.col("version")).alias("_r"))
            .select("_r.*"))


def history_versions(df: DataFrame, current: DataFrame) -> DataFrame:
    """Distinct older versions: every (id, version) below the current one."""
    cur = current.select("id", F.col("version").alias("_current_version"))
    return (df.dropDuplicates(["id", "version"])
            .join(cur, "id")
            .filter(F.col("version") < F.col("_current_version"))
            .drop("_current_version"))


def current_elements(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {k: current_versions(v) for k, v in raw.items()}


def element_status(cur: dict[str, DataFrame]) -> DataFrame:
    """``kind, id, version, n_tags, status`` for every current element.

    A node without a position is ``no_position``; a way referring to a node
    with no current row or no position is ``missing_node``; a way with fewer
    than two refs is ``too_short``; a relation with a way or node member that
    has no current row is ``missing_member``.
    """
    nodes, ways, rels = cur["node"], cur["way"], cur["relation"]
    node_pos = nodes.select(F.col("id").alias("ref"),
                            (F.col("lat").isNotNull() & F.col("lon").isNotNull()).alias("has_pos"))
    node_rows = nodes.select(
        F.lit("node").alias("kind"), "id", "version",
        F.floor(F.size("tags") / 2).cast("int").alias("n_tags"),
        F.when(F.col("lat").isNull() | F.col("lon").isNull(), "no_position").otherwise("ok").alias("status"))

    refs = ways.select(F.col("id").alias("way_id"), F.explode("nodes").alias("ref"))
    missing = (refs.join(node_pos, "ref", "left")
               .groupBy("way_id")
               .agg(F.sum(F.when(F.coalesce(F.col("has_pos"), F.lit(False)), 0).otherwise(1)).alias("n_missing")))
    way_rows = (ways.join(missing, ways["id"] == missing["way_id"], "left")
                .select(F.lit("way").alias("kind"), "id", "version",
                        F.floor(F.size("tags") / 2).cast("int").alias("n_tags"),
                        F.when(F.coalesce(F.col("n_missing"), F.lit(0)) > 0, "missing_node")
                        .when(F.size("nodes") < 2, "too_short").otherwise("ok").alias("status")))

    members = rels.select(F.col("id").alias("rel_id"),
                          F.explode(F.arrays_zip("member_types", "member_ids")).alias("m"))
    members = members.select("rel_id", F.col("m.member_types").alias("mtype"),
                             F.col("m.member_ids").alias("ref")).filter(F.col("mtype").isin("way", "node"))
    known = (nodes.select(F.lit("node").alias("mtype"), F.col("id").alias("ref"))
             .unionByName(ways.select(F.lit("way").alias("mtype"), F.col("id").alias("ref")))
             .withColumn("found", F.lit(True)))
    rel_missing = (members.join(known, ["mtype", "ref"], "left")
                   .groupBy("rel_id")
                   .agg(F.sum(F.when(F.col("found").isNull(), 1).otherwise(0)).alias("n_missing")))
    rel_rows = (rels.join(rel_missing, rels["id"] == rel_missing["rel_id"], "left")
                .select(F.lit("relation").alias("kind"), "id", "version",
                        F.floor(F.size("tags") / 2).cast("int").alias("n_tags"),
                        F.when(F.coalesce(F.col("n_missing"), F.lit(0)) > 0, "missing_member")
                        .otherwise("ok").alias("status")))
    return node_rows.unionByName(way_rows).unionByName(rel_rows)


def load_osm_extract(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Load an extract into current element tables under ``out``.

    Writes ``current_node``, ``current_way``, ``current_relation``, ``history``
    (older versions as whole rows, with their kind) and ``quarantine`` (elements whose
    status is not ``ok``).  Every write overwrites, so a rerun after a stop
    never appends.  Returns the status of every current element, read back
    from what was written.
    """
    raw = read_elements(spark, root)
    cur = current_elements(raw)
    for kind in KINDS:
        cur[kind].write.mode("overwrite").parquet(f"{out}/current_{kind}")
    stored = {k: spark.read.parquet(f"{out}/current_{k}") for k in KINDS}
    hist = None
    for kind in KINDS:
        h = history_versions(raw[kind], stored[kind]).withColumn("kind", F.lit(kind))
        hist = h if hist is None else hist.unionByName(h, allowMissingColumns=True)
    hist.write.mode("overwrite").parquet(f"{out}/history")
    status = element_status(stored)
    status.write.mode("overwrite").parquet(f"{out}/status")
    status = spark.read.parquet(f"{out}/status")
    status.filter(F.col("status") != "ok").write.mode("overwrite").parquet(f"{out}/quarantine")
    return status


# ------------------------------------------------------------------ merge

def _kind_rows(cur: dict[str, DataFrame]) -> DataFrame:
    out = None
    for kind in KINDS:
        d = cur[kind].select(F.lit(kind).alias("kind"), "id", "version", "ts")
        out = d if out is None else out.unionByName(d)
    return out


def upsert_versions(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` rows (``kind, id, version, ts``) into ``stored``.

    An incoming row wins only with a higher version; equal versions are the
    same row; new ids are inserted; nothing is deleted.  Taking the highest
    version per key is associative and idempotent, so replays and any split
    of the batch give the same table.
    """
    both = stored.unionByName(batch)
    return (both.groupBy("kind", "id")
            .agg(F.max_by(F.struct("version", "ts"), F.col("version")).alias("_r"))
            .select("kind", "id", F.col("_r.version").alias("version"), F.col("_r.ts").alias("ts")))


def upsert_stored(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Upsert ``batch`` into the table stored at ``path`` and replace it.

    The merged rows are stored beside it first, since a table can't be
    overwritten while it is read.
    """
    cut_lineage(upsert_versions(spark.read.parquet(path), batch)).write.mode("overwrite").parquet(path)


def merge_osm_versions(spark: SparkSession, root: str, out: str, cutoff: str = "2020-01-01T00:00:00Z") -> DataFrame:
    """Build the current table from rows before ``cutoff`` (an ISO instant
    with its zone, independent of the session time zone), store it as
    ``out``, then upsert every later row into the stored table."""
    raw = read_elements(spark, root)
    t = F.lit(cutoff).cast("timestamp")
    early = {k: current_versions(v.filter(F.col("ts") < t)) for k, v in raw.items()}
    _kind_rows(early).write.mode("overwrite").parquet(out)
    late = {k: v.filter(F.col("ts") >= t) for k, v in raw.items()}
    upsert_stored(spark, out, _kind_rows(late))
    return spark.read.parquet(out)


# ------------------------------------------------------------- tag pruning

def prune_tags(tags: str = "tags", keep=tg.KEPT_KEYS):
    """Keep only ``[key, value]`` pairs whose key is listed, in order."""
    keys = ", ".join(f"'{k}'" for k in keep)
    pairs = tg.tag_pairs_sql(tags)
    return F.expr(f"flatten(transform(filter({pairs}, t_s -> t_s.k IN ({keys})), t_s -> array(t_s.k, t_s.v)))")


def pruned_elements(cur: dict[str, DataFrame]) -> DataFrame:
    out = None
    for kind in KINDS:
        d = cur[kind].select(F.lit(kind).alias("kind"), "id", prune_tags("tags").alias("tags"))
        out = d if out is None else out.unionByName(d)
    return out


# --------------------------------------------------------------- prefilter

_PREFILTER_KEYS = ["access", "building", "highway", "water", "waterway", "tunnel", "natural",
                   "boundary", "type", "amenity", "shop", "leisure", "landuse"]


def _tagged(df: DataFrame) -> DataFrame:
    d = tg.with_tag_columns(df, keys=_PREFILTER_KEYS, prefix="t_")
    dropped = F.coalesce(F.col("t_access").isin("private", "no"), F.lit(False))
    prof = F.lit(False)
    for key, values in tg.DEFAULT_PROFILE.items():
        prof = prof | F.coalesce(F.col(f"t_{key}").isin(values), F.lit(False))
    tagged = (F.col("t_building").isNotNull() | F.col("t_highway").isNotNull()
              | F.col("t_water").isNotNull() | F.col("t_waterway").isNotNull()
              | F.col("t_tunnel").isNotNull()
              | F.coalesce(F.col("t_natural") == "water", F.lit(False))
              | F.coalesce(F.col("t_boundary") == "administrative", F.lit(False))
              | F.coalesce(F.col("t_type").isin("multipolygon", "boundary"), F.lit(False))
              | prof)
    return d.select("*", dropped.alias("dropped"), (~dropped & tagged).alias("is_tagged"))


def prefilter_elements(cur: dict[str, DataFrame]) -> DataFrame:
    """``kind, id, reason`` for every element that survives the prefilter.

    Elements with access 'private' or 'no' are dropped.  Others are kept as
    'tagged' when they carry a tag that a later stage reads; elements not
    kept so survive as 'member' when they are nodes of a kept way, members
    of a kept relation, or nodes of such member ways.  All steps are joins.
    """
    nodes = _tagged(cur["node"]).select("id", "dropped", "is_tagged")
    ways = _tagged(cur["way"]).select("id", "nodes", "dropped", "is_tagged")
    rels = _tagged(cur["relation"]).select("id", "member_types", "member_ids", "dropped", "is_tagged")

    kept_rels = rels.filter("is_tagged")
    rel_members = (kept_rels.select(F.explode(F.arrays_zip("member_types", "member_ids")).alias("m"))
                   .select(F.col("m.member_types").alias("mtype"), F.col("m.member_ids").alias("id")))
    member_ways = (ways.filter(~F.col("dropped") & ~F.col("is_tagged"))
                   .join(rel_members.filter(F.col("mtype") == "way").select("id").distinct(), "id", "left_semi"))
    member_rels = (rels.filter(~F.col("dropped") & ~F.col("is_tagged"))
                   .join(rel_members.filter(F.col("mtype") == "relation").select("id").distinct(), "id", "left_semi"))
    kept_ways = ways.filter("is_tagged").select("id", "nodes").unionByName(member_ways.select("id", "nodes"))
    node_refs = (kept_ways.select(F.explode("nodes").alias("id"))
                 .unionByName(rel_members.filter(F.col("mtype") == "node").select("id"))
                 .distinct())
    member_nodes = nodes.filter(~F.col("dropped") & ~F.col("is_tagged")).join(node_refs, "id", "left_semi")

    return (nodes.filter("is_tagged").select(F.lit("node").alias("kind"), "id", F.lit("tagged").alias("reason"))
            .unionByName(member_nodes.select(F.lit("node").alias("kind"), "id", F.lit("member").alias("reason")))
            .unionByName(ways.filter("is_tagged").select(F.lit("way").alias("kind"), "id", F.lit("tagged").alias("reason")))
            .unionByName(member_ways.select(F.lit("way").alias("kind"), "id", F.lit("member").alias("reason")))
            .unionByName(kept_rels.select(F.lit("relation").alias("kind"), "id", F.lit("tagged").alias("reason")))
            .unionByName(member_rels.select(F.lit("relation").alias("kind"), "id", F.lit("member").alias("reason"))))
