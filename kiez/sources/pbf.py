"""OSM PBF extracts as a Spark data source.

``spark.read.format("osmpbf").option("kind", "node").load(path)`` yields the
element-table layout (``id, lat, lon, tags, version, changeset, ts, uid,
user`` for nodes; ``nodes`` for ways; member lists for relations), with
positions as 1e-7 degree integers and tags as flat key/value lists.

The file is a sequence of length-prefixed blobs.  Planning reads only the
small blob headers (seeking over the bodies) and cuts the data blobs into
partitions of consecutive blocks; each executor task opens the file, reads
its blocks, inflates them and decodes the protobuf messages itself.  The
wire format is decoded by hand (varints, packed fields), so no generated
protobuf classes are needed.
"""

from __future__ import annotations

import struct
import zlib
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

NODE_SCHEMA = ("id bigint, lat bigint, lon bigint, tags array<string>, version int, changeset bigint, "
               "ts timestamp, uid bigint, user string")
WAY_SCHEMA = ("id bigint, nodes array<bigint>, tags array<string>, version int, changeset bigint, "
              "ts timestamp, uid bigint, user string")
RELATION_SCHEMA = ("id bigint, member_types array<string>, member_ids array<bigint>, member_roles array<string>, "
                   "tags array<string>, version int, changeset bigint, ts timestamp, uid bigint, user string")
SCHEMAS = {"node": NODE_SCHEMA, "way": WAY_SCHEMA, "relation": RELATION_SCHEMA}
MEMBER_TYPES = ["node", "way", "relation"]
BLOCKS_PER_PARTITION = 16


# ------------------------------------------------------------ wire format

def _varint(buf: bytes, pos: int):
    result = shift = 0
    while True:
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if b < 0x80:
            return result, pos
        shift += 7


def _zigzag(v: int) -> int:
    return (v >> 1) ^ -(v & 1)


def _fields(buf: bytes):
    """Yield ``(field, wire_type, value)``; length-delimited values are bytes."""
    pos, end = 0, len(buf)
    while pos < end:
        key, pos = _varint(buf, pos)
        field, wt = key >> 3, key & 7
        if wt == 0:
            v, pos = _varint(buf, pos)
        elif wt == 2:
            n, pos = _varint(buf, pos)
            v = buf[pos:pos + n]
            pos += n
        elif wt == 1:
            v = struct.unpack_from("<q", buf, pos)[0]
            pos += 8
        elif wt == 5:
            v = struct.unpack_from("<i", buf, pos)[0]
            pos += 4
        else:
            raise ValueError(f"unsupported protobuf wire type {wt}")
        yield field, wt, v


def _packed(buf: bytes, signed: bool = False, delta: bool = False) -> list[int]:
    out, pos, acc = [], 0, 0
    while pos < len(buf):
        v, pos = _varint(buf, pos)
        if signed:
            v = _zigzag(v)
        elif v >= 1 << 63:
            v -= 1 << 64
        if delta:
            acc += v
            v = acc
        out.append(v)
    return out


def _signed(v: int, bits: int = 64) -> int:
    return v - (1 << bits) if v >= 1 << (bits - 1) else v


# ----------------------------------------------------------------- blobs

def blob_index(path: str) -> list[tuple[int, int]]:
    """``(offset, size)`` of every OSMData blob body, reading headers only."""
    out = []
    with open(path, "rb") as f:
        while True:
            head = f.read(4)
            if len(head) < 4:
                break
            n = struct.unpack(">I", head)[0]
            header = f.read(n)
            kind, size = None, 0
            for field, _, v in _fields(header):
                if field == 1:
                    kind = v.decode()
                elif field == 3:
                    size = v
            if kind == "OSMData":
                out.append((f.tell(), size))
            f.seek(size, 1)
    return out


def _inflate(blob: bytes) -> bytes:
    raw = data = None
    for field, _, v in _fields(blob):
        if field == 1:
            raw = v
        elif field == 3:
            data = v
    if raw is not None:
        return raw
    if data is not None:
        return zlib.decompress(data)
    raise ValueError("only raw and zlib-compressed PBF blobs are supported")


def _info(buf: bytes, strings, date_gran: int):
    version, ts, changeset, uid, user = None, None, None, None, None
    for field, _, v in _fields(buf):
        if field == 1:
            version = _signed(v, 32)
        elif field == 2:
            ts = datetime.fromtimestamp(_signed(v) * date_gran / 1000.0, tz=timezone.utc)
        elif field == 3:
            changeset = _signed(v)
        elif field == 4:
            uid = _signed(v, 32)
        elif field == 5:
            user = strings[v]
    return version, changeset, ts, uid, user


def _tags(keys, vals, strings):
    out = []
    for k, v in zip(keys, vals):
        out.extend([strings[k], strings[v]])
    return out


def decode_block(block: bytes, kind: str):
    """Rows of one kind from a PrimitiveBlock."""
    strings, groups = [], []
    gran, lat_off, lon_off, date_gran = 100, 0, 0, 1000
    for field, _, v in _fields(block):
        if field == 1:
            strings = [s.decode("utf-8") for f2, _, s in _fields(v) if f2 == 1]
        elif field == 2:
            groups.append(v)
        elif field == 17:
            gran = v
        elif field == 19:
            lat_off = _signed(v)
        elif field == 20:
            lon_off = _signed(v)
        elif field == 18:
            date_gran = v

    def e7(offset, value):
        return (offset + gran * value) // 100

    for g in groups:
        for field, _, v in _fields(g):
            if field == 2 and kind == "node":
                yield from _dense(v, strings, e7, lat_off, lon_off, date_gran)
            elif field == 1 and kind == "node":
                nid, keys, vals, info, lat, lon = 0, [], [], None, 0, 0
                for f2, _, x in _fields(v):
                    if f2 == 1:
                        nid = _zigzag(x)
                    elif f2 == 2:
                        keys = _packed(x)
                    elif f2 == 3:
                        vals = _packed(x)
                    elif f2 == 4:
                        info = _info(x, strings, date_gran)
                    elif f2 == 8:
                        lat = _zigzag(x)
                    elif f2 == 9:
                        lon = _zigzag(x)
                version, changeset, ts, uid, user = info or (None,) * 5
                yield (nid, e7(lat_off, lat), e7(lon_off, lon), _tags(keys, vals, strings),
                       version, changeset, ts, uid, user)
            elif field == 3 and kind == "way":
                wid, keys, vals, info, refs = 0, [], [], None, []
                for f2, _, x in _fields(v):
                    if f2 == 1:
                        wid = _signed(x)
                    elif f2 == 2:
                        keys = _packed(x)
                    elif f2 == 3:
                        vals = _packed(x)
                    elif f2 == 4:
                        info = _info(x, strings, date_gran)
                    elif f2 == 8:
                        refs = _packed(x, signed=True, delta=True)
                version, changeset, ts, uid, user = info or (None,) * 5
                yield (wid, refs, _tags(keys, vals, strings), version, changeset, ts, uid, user)
            elif field == 4 and kind == "relation":
                rid, keys, vals, info, roles, mids, types = 0, [], [], None, [], [], []
                for f2, _, x in _fields(v):
                    if f2 == 1:
                        rid = _signed(x)
                    elif f2 == 2:
                        keys = _packed(x)
                    elif f2 == 3:
                        vals = _packed(x)
                    elif f2 == 4:
                        info = _info(x, strings, date_gran)
                    elif f2 == 8:
                        roles = _packed(x)
                    elif f2 == 9:
                        mids = _packed(x, signed=True, delta=True)
                    elif f2 == 10:
                        types = _packed(x)
                version, changeset, ts, uid, user = info or (None,) * 5
                yield (rid, [MEMBER_TYPES[t] for t in types], mids, [strings[r] for r in roles],
                       _tags(keys, vals, strings), version, changeset, ts, uid, user)


def _dense(buf, strings, e7, lat_off, lon_off, date_gran):
    ids, lats, lons, kv = [], [], [], []
    vers, tss, css, uids, users = [], [], [], [], []
    for field, _, v in _fields(buf):
        if field == 1:
            ids = _packed(v, signed=True, delta=True)
        elif field == 8:
            lats = _packed(v, signed=True, delta=True)
        elif field == 9:
            lons = _packed(v, signed=True, delta=True)
        elif field == 10:
            kv = _packed(v)
        elif field == 5:
            for f2, _, x in _fields(v):
                if f2 == 1:
                    vers = _packed(x)
                elif f2 == 2:
                    tss = _packed(x, signed=True, delta=True)
                elif f2 == 3:
                    css = _packed(x, signed=True, delta=True)
                elif f2 == 4:
                    uids = _packed(x, signed=True, delta=True)
                elif f2 == 5:
                    users = _packed(x, signed=True, delta=True)
    k = 0
    for i, nid in enumerate(ids):
        tags = []
        while k < len(kv) and kv[k] != 0:
            tags.extend([strings[kv[k]], strings[kv[k + 1]]])
            k += 2
        k += 1
        ts = datetime.fromtimestamp(tss[i] * date_gran / 1000.0, tz=timezone.utc) if tss else None
        yield (nid, e7(lat_off, lats[i]), e7(lon_off, lons[i]), tags,
               vers[i] if vers else None, css[i] if css else None, ts,
               uids[i] if uids else None, strings[users[i]] if users else None)


# ----------------------------------------------------------- data source

class _Blocks(InputPartition):
    def __init__(self, blocks):
        super().__init__(blocks)
        self.blocks = blocks


class _Reader(DataSourceReader):
    def __init__(self, path: str, kind: str, per_partition: int):
        self.path, self.kind, self.per_partition = path, kind, per_partition

    def partitions(self):
        idx = blob_index(self.path)
        chunks = [idx[i:i + self.per_partition] for i in range(0, len(idx), self.per_partition)]
        return [_Blocks(c) for c in chunks] or [_Blocks([])]

    def read(self, partition):
        with open(self.path, "rb") as f:
            for offset, size in partition.blocks:
                f.seek(offset)
                yield from decode_block(_inflate(f.read(size)), self.kind)


class OsmPbfDataSource(DataSource):
    """Read one element kind (option ``kind``: node, way or relation) of an
    OSM PBF file given as the load path."""

    @classmethod
    def name(cls):
        return "osmpbf"

    def schema(self):
        return SCHEMAS[self.options.get("kind", "node")]

    def reader(self, schema):
        return _Reader(self.options["path"], self.options.get("kind", "node"),
                       int(self.options.get("blocksPerPartition", BLOCKS_PER_PARTITION)))


def read_osm(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Nodes, ways and relations of a PBF extract as element tables.  The
    file must be readable at the same path from every executor."""
    from kiez.session import ship_package

    ship_package(spark)
    spark.dataSource.register(OsmPbfDataSource)
    return {k: spark.read.format("osmpbf").option("kind", k).load(path) for k in SCHEMAS}


# ----------------------------------------------------------------- writer

def _key(field: int, wt: int) -> bytes:
    return _uvarint((field << 3) | wt)


def _uvarint(v: int) -> bytes:
    if v < 0:
        v += 1 << 64
    out = bytearray()
    while True:
        b = v & 0x7F
        v >>= 7
        if v:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _zz(v: int) -> int:
    return (v << 1) ^ (v >> 63)


def _ld(field: int, payload: bytes) -> bytes:
    return _key(field, 2) + _uvarint(len(payload)) + payload


def _pack(values, signed=False, delta=False) -> bytes:
    out, prev = bytearray(), 0
    for v in values:
        x = v - prev if delta else v
        prev = v
        out += _uvarint(_zz(x) if signed else x)
    return bytes(out)


def encode_extract(nodes, ways, relations, block_size: int = 1000) -> bytes:
    """A PBF file (zlib blocks, dense nodes) holding element rows given as
    dicts in the element-table layout; used to build test extracts."""
    def block(rows, kind):
        strings = [""]
        index = {"": 0}

        def sid(s):
            if s not in index:
                index[s] = len(strings)
                strings.append(s)
            return index[s]

        def info(r):
            ms = int(r["ts"].timestamp() * 1000) if r.get("ts") else 0
            return (_key(1, 0) + _uvarint(r["version"]) + _key(2, 0) + _uvarint(ms // 1000)
                    + _key(3, 0) + _uvarint(r["changeset"]) + _key(4, 0) + _uvarint(r["uid"])
                    + _key(5, 0) + _uvarint(sid(r["user"])))

        if kind == "node":
            kv = []
            for r in rows:
                for i in range(0, len(r["tags"]) - 1, 2):
                    kv += [sid(r["tags"][i]), sid(r["tags"][i + 1])]
                kv.append(0)
            dinfo = (_ld(1, _pack([r["version"] for r in rows]))
                     + _ld(2, _pack([int(r["ts"].timestamp()) for r in rows], True, True))
                     + _ld(3, _pack([r["changeset"] for r in rows], True, True))
                     + _ld(4, _pack([r["uid"] for r in rows], True, True))
                     + _ld(5, _pack([sid(r["user"]) for r in rows], True, True)))
            dense = (_ld(1, _pack([r["id"] for r in rows], True, True)) + _ld(5, dinfo)
                     + _ld(8, _pack([r["lat"] for r in rows], True, True))
                     + _ld(9, _pack([r["lon"] for r in rows], True, True))
                     + _ld(10, _pack(kv)))
            group = _ld(2, dense)
        elif kind == "way":
            group = b""
            for r in rows:
                keys = [sid(r["tags"][i]) for i in range(0, len(r["tags"]) - 1, 2)]
                vals = [sid(r["tags"][i + 1]) for i in range(0, len(r["tags"]) - 1, 2)]
                w = (_key(1, 0) + _uvarint(r["id"]) + _ld(2, _pack(keys)) + _ld(3, _pack(vals))
                     + _ld(4, info(r)) + _ld(8, _pack(r["nodes"], True, True)))
                group += _ld(3, w)
        else:
            group = b""
            for r in rows:
                keys = [sid(r["tags"][i]) for i in range(0, len(r["tags"]) - 1, 2)]
                vals = [sid(r["tags"][i + 1]) for i in range(0, len(r["tags"]) - 1, 2)]
                rel = (_key(1, 0) + _uvarint(r["id"]) + _ld(2, _pack(keys)) + _ld(3, _pack(vals))
                       + _ld(4, info(r)) + _ld(8, _pack([sid(x) for x in r["member_roles"]]))
                       + _ld(9, _pack(r["member_ids"], True, True))
                       + _ld(10, _pack([MEMBER_TYPES.index(t) for t in r["member_types"]])))
                group += _ld(4, rel)
        table = b"".join(_ld(1, s.encode("utf-8")) for s in strings)
        return _ld(1, table) + _ld(2, group) + _key(18, 0) + _uvarint(1000)

    def blob(kind_name, payload):
        body = _key(2, 0) + _uvarint(len(payload)) + _ld(3, zlib.compress(payload))
        header = _ld(1, kind_name.encode()) + _key(3, 0) + _uvarint(len(body))
        return struct.pack(">I", len(header)) + header + body

    out = blob("OSMHeader", _ld(4, b"DenseNodes"))
    for kind, rows in (("node", nodes), ("way", ways), ("relation", relations)):
        for i in range(0, len(rows), block_size):
            out += blob("OSMData", block(rows[i:i + block_size], kind))
    return out
