"""Charging site analysis: operator market shares and suggestions for unmatched zone names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatt.functions.names import basic
from kerbwatt.operators.columns import alias_columns
from kerbwatt.operators.folding import with_normalized_names
from kerbwatt.operators.fuzzy import match_nearest_names
from kerbwatt.operators.joins import lookup
from kerbwatt.plans.silver.chargers import SUPPLY_AGGREGATES, unmatched_places
from kerbwatt.runtime import materialize


def market_shares(chargers: DataFrame) -> DataFrame:
    """Compute each operator's supply and share of installed power per district."""
    raw_operators = chargers.groupBy("cod_dis", "operador").agg(
        *alias_columns(SUPPLY_AGGREGATES)
    )
    merge_aggs = {name: f"sum({name})" for name in SUPPLY_AGGREGATES} | {
        "potencia_max_kw": "max(potencia_max_kw)"
    }
    operators = materialize(
        with_normalized_names(
            materialize(raw_operators), basic, operator_key="operador"
        )
        .groupBy("cod_dis", F.col("operator_key").alias("operador"))
        .agg(*alias_columns(merge_aggs))
    )
    districts = operators.groupBy("cod_dis").agg(
        F.sum("potencia_total_kw").alias("district_kw")
    )
    return (
        lookup(operators, districts, ["cod_dis"], match_nulls=True)
        .withColumn("pct_potencia", F.try_divide("potencia_total_kw", "district_kw"))
        .drop("district_kw")
    )


def name_suggestions(
    chargers: DataFrame, zone_list: DataFrame, max_edits: int
) -> DataFrame:
    """Fuzzy-match each unmatched zone name to the closest zone list name in its district.

    Both names are returned normalized with :func:`basic`.
    """
    unmatched = (
        unmatched_places(chargers)
        .filter("barrio IS NOT NULL")
        .withColumns({"distrito": basic("distrito"), "barrio": basic("barrio")})
        .groupBy("distrito", "barrio")
        .agg(F.sum("count").alias("n_puntos"))
    )
    candidates = zone_list.select(
        basic("nomdis").alias("distrito"), basic("nombre").alias("barrio")
    )
    return match_nearest_names(
        unmatched, candidates, "distrito", "barrio", max_edits
    ).withColumnsRenamed({"suggestion": "sugerencia", "distance": "distancia"})
