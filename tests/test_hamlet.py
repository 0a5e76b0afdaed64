"""Query tests on a synthetic four-zone town, with hand-calculated expected values.

Only demand, rental share and existing sites differ between the zones:

    zone      demand  rented  sites   scaled          score
    11 Sol        40     0.5      2   1     1     0   66.67
    12 Luna       20     0.1      0   0.5   0     1   50
    21 Marte       0     0.3      1   0     0.5   0.5 33.33

Zone 22 is in zone_list but missing from zone_geography. In January, NO2 is lowest in Sol and
highest in Luna.
"""

import shutil
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from kerbwatt import cli
from kerbwatt.operators.screening import DataQualityError
from kerbwatt.settings import Settings
from kerbwatt.sources.raw import SCHEMAS
from tests.comparing import collect_sorted_rows

QUERIES = cli.discover_queries()
ZONES = [
    ("11", "1", "Sol", "Norte"),
    ("12", "1", "Luna", "Norte"),
    ("21", "2", "Marte", "Sur"),
]
TENURES = [
    "Total",
    "No aplicable por ser vivienda no principal",
    "Propiedad",
    "Alquiler",
    "Otro régimen de tenencia",
]


def make_register_row(year, zone_index, label, count):
    code, district, name, district_name = ZONES[zone_index]
    zone_fields = district, district_name, code, name
    return (
        str(year),
        *zone_fields,
        "Turismo",
        label,
        "Gasolina",
        "2020",
        str(count),
        year,
    )


def make_reading_row(line_number, station, daily_values):
    value_flag_pairs = (
        (daily_values.get(day), "V" if day in daily_values else "N")
        for day in range(1, 32)
    )
    return (
        line_number,
        "28",
        "79",
        station,
        "8",
        f"{station}_8_8",
        "2025",
        "1",
        *sum(value_flag_pairs, ()),
    )


def make_sheet_rows(first_row, *rows):
    return [("a.xlsx", row_idx, cells) for row_idx, cells in enumerate(rows, first_row)]


RAW_TABLES = {
    "zone_list": [*ZONES, ("22", "2", "Venus", "Sur")],
    "zone_geography": [
        (code, district, district_name, name, district, "1", "100")
        for code, district, name, district_name in ZONES
    ],
    "charging_sites": [
        (
            1,
            7,
            "Ión",
            "Norte",
            "Sol",
            "1",
            "C/ Alta, 2",
            None,
            "2",
            "2 equipos de 1 kW",
            None,
        ),
        (2, 7, "Rayo", "Norte", "Sol", "1", "Calle Alta, 9", None, "1", "6 kW", None),
        (3, 8, " ion", "Sur", "Marte", "1", None, None, "1", "50 kW", None),
        (4, 9, "ION", "Sur", "Venus", "2", None, None, "3", "sin datos", None),
        (5, 10, None, "norte", "Lunna", "2", "Calle Baja, 1", None, None, None, None),
    ],
    "vehicle_register": [
        *(
            make_register_row(2022 + year_offset, 0, "ECO", 10 + 10 * year_offset)
            for year_offset in range(4)
        ),
        make_register_row(2025, 0, "C", 60),
        make_register_row(2023, 1, "CERO", 20),
        make_register_row(2025, 1, "CERO", 20),
        make_register_row(2025, 2, "C", 5),
    ],
    "air_stations": [
        ("1", "alta", None, None, None, "1", "Norte", "11", "Sol", None),
        *(
            (code, "alta", None, None, None, "1", "Norte", "12", "Luna", None)
            for code in "233"
        ),
    ],
    "air_readings": [
        make_reading_row(1, "1", {1: "5", 2: "10", 6: "15"}),
        make_reading_row(2, "2", {31: "30"}),
    ],
    "traffic_report": [(4, ";;Conjunto;Exterior a M-40"), (5, "2025;Enero;1.000;400")],
    "belt_weights": [("11", "1", "Sol", "Norte", "Interior_M40", "0.5")],
    "housing_grid": make_sheet_rows(
        5,
        [None] * 3 + TENURES,
        ["Total"] * 8,
        [None, "01. Norte", "011. Sol", "100", "0", "50", "50", "0"],
        [None, "01. Norte", "012. Luna", "200", "100", "90", "10", "0"],
        [None, "02. Sur", "021. Marte", "10", "0", "7", "3", "0"],
        [None, "02. Sur", "023. Ceres", "10", "0", "1", "1", "1"],
    ),
    "section_outline_grid": make_sheet_rows(
        5, ["01. NORTE"], ["01.1 Sol", "1 a 2"], ["01.2 Luna", "3"]
    ),
    # All incomes are equal, but their weighted means differ in the last floating-point digit.
    "section_indicator_grid": make_sheet_rows(
        5,
        [None, None, "Densidad (Habitantes / Ha.)", "Media"],
        ["01. Norte", "001", "0.1", "30000"],
        [None, "002", "0.2", "30000"],
        [None, "003", "1", "30000"],
    ),
    "source_files": [],
    "address_points": [
        (1, "CALLE ALTA, 002 B", "1", "11", "40", "-3"),
        (2, "calle altá ,4", "01", "11", "40,002", "-3"),
        (3, "Plaza Mayor", "1", "12", "40,01", "-3"),
        (4, "Calle Alta, 2", "1", "11", "0", "0"),
        (5, "Calle Baja, 1", "2", "21", "41", "-3"),
    ],
}
METRES_PER_DEGREE = 111_194.926_644_56


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("hamlet")
    for table, rows in RAW_TABLES.items():
        records = [dict(zip(SCHEMAS[table].names, row, strict=True)) for row in rows]
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table]))
        pq.write_table(arrow_table, data_dir / f"{table}.parquet")
    return str(data_dir)


def assert_rows(df, columns, expected_rows):
    actual_rows = collect_sorted_rows(df, *columns.split())
    assert len(actual_rows) == len(expected_rows), actual_rows
    for actual, expected in zip(actual_rows, expected_rows):
        assert actual == pytest.approx(expected, abs=1e-6)


# Query name -> (filter condition, columns to select, expected rows).
WAREHOUSE_QUERY_CASES = {
    "profile_coverage": ("true", "*", [(36, 36, 36, 36, 24, 1, 2, 24, 24, 24, 36, 36)]),
    "profile_by_period": (
        "mes < 3",
        "*",
        [(202501, 2025, 1, 3, 2, 1, 3, 2), (202502, 2025, 2, 3, 0, 0, 3, 2)],
    ),
    "check_expectations": (
        "failing_rows > 0",
        "*",
        [
            ("dim_puntos_recarga", "has_power", 5, 2),
            ("dim_puntos_recarga", "zone_matched", 5, 1),
        ],
    ),
    "orphan_zone_keys": ("true", "*", [(None,), (22,)]),
    "top_zones_month": (
        "true",
        "puesto fk_cod_bar scoring scoring_no2",
        [(1, 11, 66.67, 50), (2, 12, 50, 62.5), (3, 21, 33.33, 33.33)],
    ),
    "top_zones_rented": (
        "true",
        "puesto nombre_barrio pct_alquiler_principal viv_alquiler num_puntos_recarga",
        [(1, "Sol", 0.5, 50, 2), (2, "Marte", 0.3, 3, 1), (3, "Luna", 0.1, 10, None)],
    ),
    "top_zones_per_district": (
        "true",
        "fk_cod_dis puesto fk_cod_bar scoring_final puntos break_even_anios",
        [
            (1, 1, 11, 200 / 3, 3, 1.48),
            (1, 2, 12, 50, 1, 1.76),
            (2, 1, 21, 100 / 3, 1, 2.17),
        ],
    ),
    "score_breakdown": (
        "fk_cod_bar = 12 AND meses_con_dato > 0",
        "criterio aportacion meses_con_dato",
        [("alquiler", 0, 12), ("demanda", 50 / 3, 12), ("recarga", 100 / 3, 12)],
    ),
    "score_sensitivity": (
        "scenario = 'recarga'",
        "fk_cod_bar scoring puesto cambio",
        [(11, 50, 2, -1), (12, 62.5, 1, 1), (21, 37.5, 3, 0)],
    ),
    "no2_rank_shift": (
        "true",
        "fk_cod_bar scoring_no2 meses_con_no2 puesto_no2 cambio",
        [(11, 2350 / 36, 1, 1, 0), (12, 612.5 / 12, 1, 2, 0), (21, 100 / 3, 0, 3, 0)],
    ),
    "criteria_correlation": (
        "criterio_a = 'demanda_ev'",
        "criterio_b n_barrios correlacion",
        [
            ("indice_juventud", 2, None),
            ("no2_medio", 2, -1),
            ("num_puntos_recarga", 3, 0.5),
            ("pct_alquiler", 3, 0.5),
            ("renta_media", 2, None),
            ("trafico_medio", 1, None),
        ],
    ),
    "charger_supply_gap": (
        "anio = 2028",
        "fk_cod_bar kw_necesarios kw_instalados kw_deficit cobertura",
        [(11, 22.75, 8, 14.75, 8 / 22.75), (12, 1.3, 0, 1.3, 0), (21, 0, 50, 0, None)],
    ),
    "district_rollup": (
        "true",
        "nivel fk_cod_dis n_barrios scoring_medio demanda_ev num_puntos_recarga inversion_total",
        [
            ("ciudad", None, 3, 50, 60, 3, 50_000),
            ("distrito", 1, 2, 175 / 3, 60, 2, 40_000),
            ("distrito", 2, 1, 100 / 3, 0, 1, 10_000),
        ],
    ),
    "fleet_growth": (
        "anio = 2025",
        "fk_cod_bar total_vehiculos pct_eco_cero incremento crecimiento",
        [(11, 100, 0.4, 10, 1 / 3), (12, 20, 1, None, None), (21, 5, 0, None, None)],
    ),
    "forecast_backtest": (
        "true",
        "*",
        [(11, 3, 40, 40, 30, True), (12, 1, 20, 20, 20, False)],
    ),
    "operator_shares": (
        "true",
        "*",
        [
            (None, None, 1, None, None, None, None),
            (1, "ION", 1, 2, 2, 1, 0.25),
            (1, "RAYO", 1, 1, 6, 6, 0.75),
            (2, "ION", 2, 4, 50, 50, 1),
        ],
    ),
}

RAW_QUERY_CASES = {
    "check_housing_rules": (
        "NOT passed",
        "rule_name violations",
        [("shares_sum", 1), ("zone_found", 1)],
    ),
    "housing_violations": (
        "true",
        "barrio broken_rules",
        [("Ceres", "zone_found,shares_sum")],
    ),
    "check_unmatched": (
        "true",
        "*",
        [
            ("chargers", "norte", "Lunna", 1),
            ("housing", "Sur", "Ceres", 1),
            ("stations", None, "3", 1),
        ],
    ),
    "check_join_cardinality": ("true", "*", [("active_station", "3", 2)]),
    "fleet_mix": (
        "ejercicio = 2025 AND nivel >= 6",
        "etiqueta vehiculos antiguedad_media",
        [(None, 125, 6), ("CERO", 20, 6), ("ECO", 40, 6), ("RESTO", 65, 6)],
    ),
    "station_data_capture": (
        "id_estacion_site = '1'",
        "dias_con_dato ultimo_dia pct_captura n_huecos hueco_max_dias",
        [(3, date(2025, 1, 6), 3 / 365, 1, 3)],
    ),
    "geocode_charging_sites": (
        "true",
        "row_id latitud precision",
        [
            (1, 40, "portal"),
            (2, 40.001, "calle"),
            (3, 41, "barrio"),
            (4, 41, "distrito"),
            (5, 40.004, "distrito"),
        ],
    ),
    "charger_access": (
        "true",
        "cod_bar n_direcciones n_cubiertas distancia_max_m",
        [
            (11, 2, 2, 0.001 * METRES_PER_DEGREE),
            (12, 1, 0, 0.009 * METRES_PER_DEGREE),
            (21, 1, 0, 0.999 * METRES_PER_DEGREE),
        ],
    ),
}

FACT_TABLE_CASES = {
    "fact_indicadores_zonales": (
        "mes = 1",
        "id_fact no2_media_mes_barrio trafico_medio_laborable viv_total pct_eco potencia_max_kw",
        [
            (1, 10, 300, 100, 0.4, 6),
            (13, 30, None, 200, 0, None),
            (25, None, None, 10, 0, 50),
        ],
    ),
    "fact_scoring": (
        "mes = 2",
        "id_fact scoring_final_prioridad scoring_con_no2",
        [(2, 200 / 3, 200 / 3), (14, 50, 50), (26, 100 / 3, 100 / 3)],
    ),
    "fact_puntos_recarga": (
        "true",
        "id_fact_recarga fk_cod_bar potencia_total_kw",
        [(1, 11, 2), (2, 11, 6), (3, 21, 50), (4, 22, None), (5, None, None)],
    ),
    "fact_demografia": (
        "true",
        "id_fact_dem fk_cod_bar renta_media_hogar viv_total",
        [(1, 11, 30_000, 100), (2, 12, 30_000, 200)],
    ),
    "fact_vehiculos_historico": (
        "anio = 2023",
        "fk_cod_bar vehiculos_eco vehiculos_cero",
        [(11, 20, 0), (12, 0, 20)],
    ),
    "fact_calidad_aire": (
        "true",
        "fk_cod_bar fk_id_tiempo no2_media_mes_barrio dias_validos_total",
        [(11, 202501, 10, 3), (12, 202501, 30, 1)],
    ),
    "fact_trafico": ("true", "*", [(1, 11, 1, 202501, 2025, 1, 300, 1)]),
}


@pytest.mark.parametrize("name", RAW_QUERY_CASES)
def test_query_on_raw_tables(spark, raw, name):
    condition, columns, expected = RAW_QUERY_CASES[name]
    assert_rows(QUERIES[name](spark, raw).where(condition), columns, expected)


@pytest.mark.parametrize("name", ["check_housing_rules", "check_join_cardinality"])
def test_strict_audit_raises_only_on_violations(spark, raw, empty_city, name):
    with pytest.raises(DataQualityError):
        QUERIES[name](spark, raw, Settings(strict=True))
    QUERIES[name](spark, empty_city, Settings(strict=True))
