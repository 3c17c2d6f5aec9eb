"""OSM tag access on the flat ``[key, value, key, value, ...]`` lists of the
raw element tables, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default point-of-interest profile: the values of each key that make an
# element a point of interest (matched exactly, case and spaces included).
AMENITY = [
    "arts_centre", "bank", "bar", "cafe", "casino", "cinema", "community_centre",
    "fast_food", "ferry_terminal", "food_court", "fountain", "ice_cream",
    "internet_cafe", "library", "marketplace", "nightclub", "pharmacy",
    "post_office", "pub", "restaurant", "studio", "theatre", "townhall",
]
SHOP = [
    "bag", "bakery", "beverages", "books", "boutique", "butcher", "chemist",
    "chocolate", "clothes", "coffee", "collector", "confectionery", "cosmetics",
    "deli", "department_store", "electrical", "electronics", "fashion",
    "frozen_food", "games", "gift", "greengrocer", "hairdresser", "hardware",
    "healthfood", "ice_cream", "jewelry", "laundry", "leather", "mall",
    "medical_supply", "music", "pasta", "pastry", "pet", "seafood", "shoes",
    "spices", "sports", "stationery", "supermarket", "swimming_pool", "tailor",
    "tea", "ticket", "tobacco", "toys", "watches",
]
LEISURE = [
    "adult_gaming_centre", "amusement_arcade", "beach_resort", "fitness_centre",
    "ice_rink", "sports_centre", "water_park",
]
LANDUSE = ["retail"]

DEFAULT_PROFILE = {"amenity": AMENITY, "shop": SHOP, "leisure": LEISURE, "landuse": LANDUSE}

# Tag keys that later stages read; everything else is pruned.
KEPT_KEYS = [
    "building", "amenity", "shop", "leisure", "landuse", "access", "type",
    "highway", "oneway", "water", "waterway", "tunnel", "natural", "name",
    "boundary", "admin_level",
]

# Tag columns carried by the point, line and polygon layers.
LAYER_KEYS = [
    "name", "amenity", "shop", "leisure", "landuse", "access", "building",
    "water", "waterway", "tunnel", "natural", "highway", "oneway", "place",
    "boundary", "admin_level", "type",
]


def tag_pairs_sql(tags: str) -> str:
    return (f"filter(transform({tags}, (t_x, t_i) -> named_struct('k', t_x, 'v', try_element_at({tags}, t_i + 2))), "
            f"(t_p, t_j) -> t_j % 2 = 0 AND t_p.k IS NOT NULL)")


def tag_pairs(tags: str = "tags") -> Column:
    """``[key, value, ...]`` as an array of ``struct(k, v)``."""
    return F.expr(tag_pairs_sql(tags))


def tag_map_sql(tags: str = "tags") -> str:
    kv = tag_pairs_sql(tags)
    return (f"map_from_entries(filter({kv}, (t_q, t_n) -> "
            f"array_position(transform({kv}, t_r -> t_r.k), t_q.k) = t_n + 1))")


def tag_map(tags: str = "tags") -> Column:
    """``MAP<key, value>`` holding the first value of every key."""
    return F.expr(tag_map_sql(tags))


def with_tag_columns(df: DataFrame, tags: str = "tags", keys=LAYER_KEYS, prefix: str = "") -> DataFrame:
    """Add one column per tag key, read from a map built once per row."""
    m = df.selectExpr("*", f"{tag_map_sql(tags)} AS _tagmap")
    return m.selectExpr(*[f"`{c}`" for c in df.columns], *[f"_tagmap['{k}'] AS {prefix}{k}" for k in keys])


def in_profile(profile: dict[str, list[str]] = DEFAULT_PROFILE) -> Column:
    """True when some key's value is on that key's own list."""
    cond = F.lit(False)
    for key, values in profile.items():
        cond = cond | F.coalesce(F.col(key).isin(values), F.lit(False))
    return cond


def in_pooled_profile(profile: dict[str, list[str]] = DEFAULT_PROFILE) -> Column:
    """True when some key's value is on the union of all lists."""
    pooled = sorted({v for values in profile.values() for v in values})
    cond = F.lit(False)
    for key in profile:
        cond = cond | F.coalesce(F.col(key).isin(pooled), F.lit(False))
    return cond


def not_private(access: Column | None = None) -> Column:
    """Access is not exactly 'private' (NULL and 'no' pass)."""
    access = F.col("access") if access is None else access
    return ~access.eqNullSafe(F.lit("private"))
