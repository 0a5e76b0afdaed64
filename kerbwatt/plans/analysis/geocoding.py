"""Geocode charging sites against the street directory and measure their distance to addresses.

Each site gets the centroid of the address points that match it at the finest available level:
house number, then street, zone or district. ``precision`` records the match level, so that a map
can distinguish exact coordinates from approximate ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatt.functions.names import basic
from kerbwatt.functions.numbers import parse_decimal_comma, parse_integer
from kerbwatt.functions.text import empty_to_null, trimmed
from kerbwatt.operators.columns import union_by_name, with_columns_no_pushdown
from kerbwatt.operators.covering import greedy_cover
from kerbwatt.operators.folding import with_normalized_names
from kerbwatt.operators.joins import lookup, unique_rows
from kerbwatt.operators.ordering import keep_first
from kerbwatt.operators.proximity import with_nearest_distance
from kerbwatt.runtime import materialize

# Join keys for each precision level, ordered from finest to coarsest.
_JOIN_KEYS_BY_PRECISION = {
    "portal": ("cod_dis", "street", "house"),
    "calle": ("cod_dis", "street"),
    "barrio": ("cod_bar",),
    "distrito": ("cod_dis",),
}
_STREET_LEVEL_PRECISIONS = ("portal", "calle")


def _with_street_and_house(rows: DataFrame) -> DataFrame:
    """Parse the normalized ``address``: ``C/ LUNA, 12 B`` gives street ``CALLE LUNA``, house 12."""
    street = F.regexp_replace(
        trimmed(F.substring_index("address", ",", 1)), r"\AC/ ", "CALLE "
    )
    house_number = F.regexp_extract("address", r"\A[^,]*+, *+([0-9]++)", 1).try_cast(
        "bigint"
    )
    return with_columns_no_pushdown(
        rows, {"street": empty_to_null(street), "house": house_number}
    )


def clean_address_points(address_points: DataFrame) -> DataFrame:
    """Parse codes, coordinates and addresses; drop points with invalid or (0, 0) coordinates."""
    code_cols = {name: parse_integer(name) for name in ("cod_dis", "cod_bar")}
    coord_cols = {name: parse_decimal_comma(name) for name in ("lat", "lon")}
    typed_df = with_columns_no_pushdown(
        with_normalized_names(address_points, basic, address="ubicacion"),
        code_cols | coord_cols,
    )
    valid_df = typed_df.filter(
        "abs(lat) <= 90 AND abs(lon) <= 180 AND (lat != 0 OR lon != 0)"
    )
    return _with_street_and_house(valid_df).drop("ubicacion", "address")


def _with_district_by_name(chargers_df: DataFrame, zone_list: DataFrame) -> DataFrame:
    """Fill in missing district codes by district name, if the name maps to exactly one code."""
    districts_df = zone_list.select(
        basic("nomdis").alias("district_key"), parse_integer("coddis").alias("code")
    )
    district_lookup_df = unique_rows(districts_df.dropna().distinct(), ["district_key"])
    joined_df = lookup(chargers_df, district_lookup_df, ["district_key"])
    return joined_df.withColumn("cod_dis", F.coalesce("cod_dis", "code"))


def _centroids_for_site_keys(
    points: DataFrame, sites_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the centroid of ``points`` for each value of ``keys`` present in ``sites_df``.

    Most addresses have no site. Aggregating the site keys together with the points filters out
    unused keys before the lookup shuffles them again, without broadcasting a key list.
    """
    combined_df = union_by_name(
        [
            points.select(*keys, "lat", "lon"),
            sites_df.selectExpr(*keys, "true AS is_site"),
        ]
    )
    mean_coords = F.avg("lat").alias("latitud"), F.avg("lon").alias("longitud")
    centroids_df = combined_df.groupBy(*keys).agg(
        *mean_coords, F.bool_or("is_site").alias("is_wanted")
    )
    return centroids_df.filter("is_wanted AND latitud IS NOT NULL").drop("is_wanted")


def geocode(
    chargers_df: DataFrame, zone_list: DataFrame, points: DataFrame
) -> DataFrame:
    """Return every site record with its coordinates and ``precision``, or nulls if unmatched.

    ``points`` comes from :func:`clean_address_points` and should be materialized.
    """
    passthrough_cols = ("row_id", "id_punto", "direccion_completa")
    source_df = materialize(
        chargers_df.select(
            *passthrough_cols, "cod_dis", "cod_bar", "distrito", "ubicacion"
        )
    )
    normalized_df = with_normalized_names(
        source_df, basic, district_key="distrito", address="ubicacion"
    )
    parsed_df = _with_street_and_house(_with_district_by_name(normalized_df, zone_list))
    unmatched_df = materialize(
        parsed_df.select(*passthrough_cols, "cod_dis", "cod_bar", "street", "house")
    )
    matched_dfs = []
    for precision, keys in _JOIN_KEYS_BY_PRECISION.items():
        joined_df = materialize(
            lookup(
                unmatched_df, _centroids_for_site_keys(points, unmatched_df, keys), keys
            )
        )
        matched_dfs.append(
            joined_df.filter("latitud IS NOT NULL").withColumn(
                "precision", F.lit(precision)
            )
        )
        # Only unmatched sites fall back to the next coarser level.
        unmatched_df = joined_df.filter("latitud IS NULL").select(*unmatched_df.columns)
    return union_by_name([*matched_dfs, unmatched_df]).select(
        *passthrough_cols, "latitud", "longitud", "precision"
    )


def _with_nearest_site_distance(points: DataFrame, geocoded_df: DataFrame) -> DataFrame:
    """Add the distance to the nearest site whose latest record has house or street precision."""
    latest_df = keep_first(
        geocoded_df.filter("id_punto IS NOT NULL"), ["id_punto"], [F.desc("row_id")]
    )
    street_level_df = latest_df.filter(
        F.col("precision").isin(*_STREET_LEVEL_PRECISIONS)
    )
    sites_df = street_level_df.selectExpr("latitud AS lat", "longitud AS lon")
    return with_nearest_distance(points, sites_df, "metres")


def access_by_zone(
    geocoded_df: DataFrame, points: DataFrame, radius_m: float
) -> DataFrame:
    """Compute address coverage within ``radius_m`` and nearest-site distances for each zone.

    Only the latest record of each site is used, and only if it has house or street precision.
    """
    address_count = F.count(F.lit(1))
    covered_count = F.count_if(F.col("metres") <= radius_m)
    return (
        _with_nearest_site_distance(points.select("cod_bar", "lat", "lon"), geocoded_df)
        .groupBy("cod_bar")
        .agg(
            address_count.alias("n_direcciones"),
            covered_count.alias("n_cubiertas"),
            (covered_count / address_count).alias("pct_cubiertas"),
            F.avg("metres").alias("distancia_media_m"),
            F.max("metres").alias("distancia_max_m"),
        )
    )


def proposed_sites(
    geocoded_df: DataFrame, points: DataFrame, radius_m: float
) -> DataFrame:
    """Select addresses for new sites in each zone by greedy set cover, largest gain first.

    An address is covered if it is within ``radius_m`` of an existing site in any zone or a proposed
    site in its own zone. Each proposal includes its rank, the number of newly covered addresses and
    the zone's cumulative coverage. Addresses without a zone are excluded.
    """
    zone_points_df = points.filter("cod_bar IS NOT NULL").select(
        "cod_bar", "point_id", "lat", "lon"
    )
    addresses_df = materialize(
        _with_nearest_site_distance(zone_points_df, geocoded_df).select(
            F.col("cod_bar").alias("group"),
            F.col("point_id").alias("id"),
            "lat",
            "lon",
            F.coalesce(F.col("metres") > radius_m, F.lit(True)).alias("is_open"),
        )
    )
    count_exprs = F.expr("count(*) AS addresses"), F.expr(
        "count_if(NOT is_open) AS covered"
    )
    proposals_df = greedy_cover(addresses_df, radius_m)
    return lookup(
        proposals_df, addresses_df.groupBy("group").agg(*count_exprs), ["group"]
    ).selectExpr(
        "group AS cod_bar",
        "turn AS puesto",
        "id AS point_id",
        "lat AS latitud",
        "lon AS longitud",
        "gain AS n_nuevas",
        "(covered + total) / addresses AS pct_cubiertas",
    )
