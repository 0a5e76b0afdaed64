"""Subject-area fact tables, one per silver source, keyed to the zone and month dimensions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from kerbwatt.operators.columns import alias_columns
from kerbwatt.operators.ordering import with_surrogate_ids
from kerbwatt.plans.silver.demography import INCOME
from kerbwatt.plans.silver.fleet import HISTORY_COUNTS

WIDE_TABLE = "fact_indicadores_zonales"
FLEET_HISTORY_TABLE = "fact_vehiculos_historico"

ZONE = "fk_cod_bar"
DISTRICT = "fk_cod_dis"
MONTH = "fk_id_tiempo"
ZONE_NAMES = ("nombre_barrio", "nombre_distrito")

NO2_MEANS = ("no2_media_mes_barrio", "no2_media_mes_barrio_weighted")
TRAFFIC_MEASURES = ("trafico_medio_laborable", "n_cinturones")
TENURE_SHARES = ("pct_alquiler_principal", "pct_propiedad_principal")
FLEET_SHARES = ("pct_eco", "pct_cero", "pct_electricos")

# Maps silver key columns to their star schema names.
_KEY_NAMES = {
    "cod_bar": ZONE,
    "cod_barrio": ZONE,
    "cod_dis": DISTRICT,
    "cod_distrito": DISTRICT,
    "coddis": DISTRICT,
    "id_tiempo": MONTH,
    "ano": "anio",
    "ejercicio": "anio",
}


class Fact(NamedTuple):
    """A fact table without surrogate ids: its ``rows``, natural ``keys`` and output ``columns``."""

    rows: DataFrame
    keys: Sequence[str]
    id_column: str
    columns: Sequence[str]

    def numbered(self, subset: Sequence[str] | None = None) -> DataFrame:
        """Add surrogate ids. If ``subset`` is given, other output columns are not computed."""
        output_cols = self.columns if subset is None else subset
        projected = self.rows.select(*dict.fromkeys([*self.keys, *output_cols]))
        return with_surrogate_ids(projected, self.keys, self.id_column).select(
            self.id_column, *output_cols
        )


def rename_to_star_keys(df: DataFrame) -> DataFrame:
    """Rename a silver table's zone, district, month and year columns to their star schema names."""
    return df.toDF(*(_KEY_NAMES.get(name, name) for name in df.columns))


def demographic_means(age_measures: Iterable[str]) -> dict[str, str]:
    """Build ``avg`` expressions for income and age measures; ``indice_x`` reads ``indice_de_x``."""
    means = {name: f"avg({name.replace('_', '_de_')})" for name in age_measures}
    return {"renta_media_hogar": f"avg({INCOME})", **means}


def charger_fact(chargers: DataFrame) -> Fact:
    """Build the charger fact: one row per site record, including those not matched to a zone."""
    sites = rename_to_star_keys(chargers).select(
        "row_id",
        ZONE,
        DISTRICT,
        "id_punto",
        "operador",
        "ubicacion",
        "direccion_completa",
        "emplazamiento",
        "numero_equipos",
        "potencia_total_kw",
        "potencia_max_kw",
        "latitud",
        "longitud",
    )
    return Fact(sites, ["row_id"], "id_fact_recarga", sites.columns)


def demography_fact(demography: DataFrame, housing: DataFrame) -> Fact:
    """Build the demography fact: one row per zone and district, with housing data if available."""
    age_measures = (
        "indice_juventud",
        "indice_envejecimiento",
        "indice_dependencia",
        "proporcion_juventud",
        "proporcion_envejecimiento",
    )
    dwelling_exprs = {
        name: f"double({name})"
        for name in ("viv_total", "viv_alquiler", "viv_propiedad")
    }
    zones = (
        rename_to_star_keys(demography)
        .groupBy(ZONE, DISTRICT)
        .agg(*alias_columns(demographic_means(age_measures)))
        .join(
            rename_to_star_keys(housing).select(
                ZONE, *TENURE_SHARES, *alias_columns(dwelling_exprs)
            ),
            ZONE,
            "left",
        )
    )
    return Fact(zones, [ZONE, DISTRICT], "id_fact_dem", zones.columns)


def mapped_fleet_history(fleet_history: DataFrame, geography: DataFrame) -> DataFrame:
    """Filter the fleet history to zones present in the geography dimension."""
    return rename_to_star_keys(fleet_history).join(
        rename_to_star_keys(geography).select(ZONE), ZONE, "left_semi"
    )


def fleet_history_fact(fleet_history: DataFrame) -> Fact:
    """Build the fleet history fact: one row per known zone, year and spelling of its names."""
    keys = [ZONE, "anio", DISTRICT, "barrio", "distrito"]
    output_cols = [ZONE, DISTRICT, "anio", *HISTORY_COUNTS, *FLEET_SHARES]
    return Fact(fleet_history, keys, "id_fact_veh_hist", output_cols)


def _monthly_fact(df: DataFrame, id_column: str, measures: Iterable[str]) -> Fact:
    zone_months = rename_to_star_keys(df).select(
        ZONE, DISTRICT, MONTH, "anio", "mes", *measures
    )
    return Fact(zone_months, [ZONE, MONTH], id_column, zone_months.columns)


def air_quality_fact(air_quality: DataFrame) -> Fact:
    """Build the air quality fact for all loaded years: one row per zone and month with valid NO2."""
    measures = (*NO2_MEANS, "dias_validos_total", "n_estaciones")
    return _monthly_fact(air_quality, "id_fact_aire", measures)


def traffic_fact(traffic: DataFrame) -> Fact:
    """Build the traffic fact: one row per zone and month with allocated traffic."""
    return _monthly_fact(traffic, "id_fact_trafico", TRAFFIC_MEASURES)
