"""Tests for the silver jobs using small, handwritten inputs."""

from datetime import date

import pytest

from kerbwatt.plans.silver import (
    air,
    chargers,
    demography,
    fleet,
    housing,
    sections,
    traffic,
)
from kerbwatt.plans.silver.geography import build_zone_dimension
from kerbwatt.plans.silver.months import build_month_dimension
from kerbwatt.settings import SectionPatch
from tests.building import grid, raw_table
from tests.comparing import collect_sorted_rows

RUN_DATE = date(2026, 1, 2)


def zone_list(spark, *zones):
    columns = ("cod_bar", "coddis", "nombre", "nomdis")
    return raw_table(spark, "zone_list", *(dict(zip(columns, zone)) for zone in zones))


def collect_audit_reasons(audit):
    return [reason for (reason,) in collect_sorted_rows(audit.findings, "reason")]


def test_geography_quarantines_invalid_codes_before_computing_area_shares(spark):
    zones_df = raw_table(
        spark,
        "zone_geography",
        {"cod_bar": "1234", "coddis": "1", "nombre": "Peñalta Nº 1", "area": "30000,0"},
        {"cod_bar": "7", "coddis": "02", "area": "10000"},
        {"cod_bar": "07", "coddis": "s/d", "area": "5"},
        {"cod_bar": "11", "coddis": "1", "area": "5"},
        {"cod_bar": "011", "coddis": "1", "area": "5"},
    )
    audit = build_zone_dimension(zones_df).audit()
    output_cols = (
        "id_geografia",
        "key_distrito_barrio",
        "key_join_nombre",
        "area_ha",
        "pct_area_madrid",
    )
    assert collect_sorted_rows(audit.rows, *output_cols) == [
        ("BARRIO_007", "02_007", None, 1.0, 0.25),
        ("BARRIO_1234", "01_1234", "penalta no 1_1", 3.0, 0.75),
    ]
    assert collect_audit_reasons(audit) == ["repeated zone code"] * 2 + [
        "unreadable code"
    ]


def test_month_dimension_includes_months_starting_in_date_range(spark):
    months = collect_sorted_rows(
        build_month_dimension(spark, date(2023, 11, 2), date(2024, 2, 1))
    )
    assert [month[1] for month in months] == [202312, 202401, 202402]
    assert months[-1] == (
        3,
        202402,
        2024,
        2,
        "Febrero",
        1,
        date(2024, 2, 1),
        date(2024, 2, 29),
    )
    assert build_month_dimension(spark, date(2024, 5, 2), date(2024, 1, 1)).isEmpty()


def test_parses_unit_powers_from_free_text(spark):
    cases = [
        ("2 equipos de 50 kW y 1 equipo de 7,5 kW", "9", [50, 50, 7.5]),
        ("2 EQUIPON\xa0 22kW", "1", [22, 22]),
        ("CCS 50 kW, Tipo 2 22 kW", "2.0", [50, 50]),
        ("11 kW o 22 kW", "1", [11]),
        ("22 kW", "3", [22, 22, 22]),
        ("22 kW y 22 kW", "2", []),
        ("Batería de 80 kWh, toma 50 kW", "varios", [80]),
        ("50 kW", "-1", []),
        ("0 equipos de 50 kW", "2", [50, 50]),
        ("9" * 20_000 + " plazas; al final, 1 equipo de 3 kW", None, [3]),
        (None, "2", []),
    ]
    sites = (
        {"row_id": row_id, "caracteristicas_equipo": text, "no_equipos": unit_count}
        for row_id, (text, unit_count, _) in enumerate(cases)
    )
    assert collect_sorted_rows(
        chargers.unit_powers(raw_table(spark, "charging_sites", *sites)).rows
    ) == [
        (row_id, unit, kw)
        for row_id, (*_, powers) in enumerate(cases)
        for unit, kw in enumerate(powers, start=1)
    ]


def make_sites_with_descriptions(spark, *texts):
    sites = (
        {"row_id": i, "caracteristicas_equipo": text} for i, text in enumerate(texts, 1)
    )
    return raw_table(spark, "charging_sites", *sites)


def test_unit_count_overflow_is_quarantined_without_dropping_other_units(spark):
    raw_sites_df = make_sites_with_descriptions(
        spark,
        f"2 equipos de 50 kW y {2**63 - 2} equipos de 7 kW y 1 equipo de 3 kW",
        f"{10**30} equipos de 7 kW",
    )
    audit = chargers.unit_powers(raw_sites_df).audit()
    assert collect_sorted_rows(audit.rows) == [
        (1, 1, 50),
        (1, 2, 50),
        (1, 3, 3),
        (2, 1, 7),
    ]
    assert (
        collect_sorted_rows(audit.findings, "reason")
        == [("too many units to number",)] * 2
    )
    sites = chargers.charger_dimension(
        raw_sites_df, chargers.zone_codes_by_name(zone_list(spark)), {}
    )
    assert collect_sorted_rows(sites.rows, "potencias_equipos_kw") == [
        ("[50.0,50.0,3.0]",),
        ("[7.0]",),
    ]


def test_unit_list_is_returned_unless_it_exceeds_row_size_limit(spark):
    raw_sites_df = make_sites_with_descriptions(
        spark,
        "10000001 equipos de 7 kW y 1 equipo de 3 kW",
        "3000000000 equipos de 7 kW",
    )
    sites = chargers.charger_dimension(
        raw_sites_df, chargers.zone_codes_by_name(zone_list(spark)), {}
    )
    audit = sites.audit()
    powers_col = "potencias_equipos_kw"
    result_df = audit.rows.selectExpr(
        "potencia_total_kw", f"length({powers_col})", f"right({powers_col}, 13)"
    )
    assert collect_sorted_rows(result_df) == [
        (70_000_010, 40_000_009, ",7.0,7.0,3.0]"),
        (21e9, None, None),
    ]
    assert collect_audit_reasons(audit).count("too many units to list") == 1


@pytest.mark.parametrize(
    ("corrections", "code"), [({"VESGO": "ALMAREN"}, 12), ({}, None)]
)
def test_site_zone_code_requires_unique_name_match(spark, corrections, code):
    zone_names = {"012": "Almarén ", "13": "Eco", "14": "ECO"}
    zones_df = zone_list(
        spark,
        *((zone_code, "1", name, "Soto") for zone_code, name in zone_names.items()),
    )
    sites = (
        {"row_id": row_id, "distrito": " SOTO", "barrio": name}
        for row_id, name in enumerate(["almaren", "Vesgo", "Eco", None])
    )
    sites_df = chargers.charger_dimension(
        raw_table(spark, "charging_sites", *sites),
        chargers.zone_codes_by_name(zones_df),
        corrections,
    ).rows
    assert collect_sorted_rows(sites_df, "row_id", "cod_bar") == [
        (0, 12),
        (1, code),
        (2, None),
        (3, None),
    ]
    details_df = sites_df.select(
        "direccion_completa", "potencias_equipos_kw", "potencia_total_kw"
    )
    assert details_df.first() == ("SOTO, Madrid, Spain", "[]", None)


def test_fleet_normalizes_values_and_weights_age_by_count(spark):
    zone = {
        "file_year": 2025,
        "ejercicio": "2025",
        "cod_distrito": "1",
        "barrio": "Sol",
    }
    vehicle_groups = [
        ("11", "cero", "2024", "2"),
        ("011", "Eco ", "2020", "3.0"),
        (" 11", "C", "Desconocido", "5"),
        ("11", "ECO", "2001", "n/d"),
        ("0", "CERO", "2024", "100"),
    ]
    input_cols = (
        "cod_barrio",
        "clasificacion_ambiental",
        "ano_matriculacion",
        "contador",
    )
    rows = [zone | dict(zip(input_cols, group)) for group in vehicle_groups]
    dirty_rows = [
        rows[0] | {"barrio": " --"},
        rows[0] | {"ejercicio": None},
        rows[3] | {"barrio": None},
    ]
    totals_df = fleet.aggregate_register(
        raw_table(spark, "vehicle_register", *rows, *dirty_rows), 2026
    )
    fleet_df = fleet.build_fleet_dimension(totals_df, 2025)
    output_cols = (
        "barrio",
        "total_vehiculos",
        "vehiculos_eco_cero",
        "pct_eco_cero",
        "antiguedad_media",
    )
    assert collect_sorted_rows(fleet_df, *output_cols) == [
        (None, 0, 0, None, None),
        ("SOL", 10, 5, 0.5, 4.4),
    ]


def test_housing_keeps_uniquely_matched_zones_with_consistent_totals(spark):
    tenures = [
        "Alquiler",
        "Total",
        "No aplicable por ser  vivienda no principal",
        " Propiedad",
        "Otro régimen de tenencia",
    ]
    header = {5: [None] * 3 + tenures, 6: ["Total"] * 8}
    counts = ["300", "1.200", "200", "600", "100"]
    reports_df = grid(
        spark,
        final=header
        | {
            7: [None, "01. Vega - Soto", "Total", *counts],
            8: [None, "01. Vega - Soto", "011. Alto, Casco", *counts],
            9: [None, "01. Vega - Soto", "012. Sol", *counts],
            10: [None, "01. Vega-Soto", "012. SOL", *counts],
            11: [None, "01. Vega - Soto", "013. Luna", "..", *counts[1:]],
            12: [None, "01. Vega - Soto", "014. Marte", *counts],
            13: [None, None, "013. Luna"],
        },
        draft={
            5: header[5][:-1],
            6: header[6],
            7: [None, "01. Vega-Soto", "013. Luna", *counts],
        },
    )
    zones = (("011", "Alto-Casco"), ("12", "Sol"), ("13", "Luna"))
    zones_df = zone_list(
        spark, *((code, "1", name, "Vega-Soto") for code, name in zones)
    )
    audit = housing.build_housing_by_zone(reports_df, zones_df, RUN_DATE).audit()
    output_cols = ("cod_bar", "viv_principal", "pct_alquiler_principal", "fecha_carga")
    assert collect_sorted_rows(audit.rows, *output_cols) == [(11, 1000, 0.3, RUN_DATE)]
    assert collect_audit_reasons(audit) == [
        "district name is missing",
        "fewer rows than listed zones",
        "file lacks a required column",
        "names are not in the zone list",
        "tenure shares do not add up to 1",
        *["zone is reported more than once"] * 2,
    ]


def test_parses_section_ranges(spark):
    cases = [
        ("De 1 a 3, 7 y 9 a 10", [1, 2, 3, 7, 9, 10]),
        ("De 1 a 2 y de 5 a 6", [1, 2]),
        ("5 a 3", []),
        ("1 a 2 a 3, x, 004", [4]),
        ("2, 2", [2, 2]),
        (None, []),
    ]
    assignments_df = grid(
        spark, one={5 + i: ["01.1 Sol", text] for i, (text, _) in enumerate(cases)}
    )
    assert collect_sorted_rows(
        sections.parse_section_assignments(assignments_df), "row_idx", "seccion"
    ) == [
        (5 + i, section)
        for i, (_, expected) in enumerate(cases)
        for section in expected
    ]


@pytest.fixture
def bridge(spark):
    assignments_df = grid(
        spark,
        a={5: ["01. CENTRO"], 6: [" 01.1 Sol", "De 1 a 3"], 7: ["01.2 Luna", "3 y 4"]},
        b={5: ["01.3 Antes", "9"], 6: ["01. CENTRO"], 7: ["01.4 Tarde", "1 y 1000"]},
    )
    patches = [
        SectionPatch("01", "CENTRO", "01.9", "Parche", section) for section in (1, 5)
    ]
    return sections.build_section_bridge(assignments_df, patches)


def test_bridge_keeps_first_assignment_and_patches_only_missing_sections(bridge):
    assert dict(collect_sorted_rows(bridge, "nexo", "nombre_barrio")) == {
        "01_001": "Sol",
        "01_002": "Sol",
        "01_003": "Sol",
        "01_004": "Luna",
        "01_005": "Parche",
        "01_1000": "Tarde",
    }


@pytest.fixture
def zoned_sections(spark, bridge):
    sheets_df = grid(
        spark,
        a={
            4: ["Distrito", "Sección", "Densidad (Habitantes / Ha.)", "Renta", "Nueva"],
            5: [None, None, " ", "Media", None],
            6: [None, "001", "1", "777"],
            7: ["01. Centro", "Total", "9", "999"],
            8: [None, "001", "1", "10", "8"],
            9: [None, "002", "3", "20"],
            10: [None, "004", "2", "50"],
            11: [None, "077", "2", "50"],
        },
        b={
            5: [None, None, "MEDIA", "Rota", "Densidad (habitantes/ha)"],
            6: ["01", "001", "555", "1", "1"],
            7: [None, "003", None, "..", "4"],
        },
    )
    return demography.validate_section_zones(
        demography.sheet_sections(sheets_df, "media"), bridge
    )


def test_demography_weights_sections_by_density(spark, zoned_sections):
    zones_df = zone_list(
        spark, ("11", "1", "SOL"), ("12", "1", "Luna"), ("25", "2", "Luna")
    )
    audit = demography.demography_by_zone(zoned_sections, zones_df).audit()
    output_cols = ("clave_barrio_dem", "media", "indice_de_juventud")
    assert collect_sorted_rows(audit.rows, *output_cols) == [("1_11", 8.75, 0.0)]
    assert collect_audit_reasons(audit) == [
        "section has no district",
        "section is in no zone",
        "zone name fits no single code",
    ]


def test_income_column_is_configurable(spark):
    sheets_df = grid(
        spark,
        a={5: [None, None, "Media", "Renta neta"], 6: ["01", "001", "44", "9000"]},
    )
    assert demography.sheet_sections(sheets_df, "renta_neta").rows.first().media == 9000


def test_new_numeric_column_is_averaged_and_non_numeric_column_is_reported(
    spark, zoned_sections
):
    zones_df = zone_list(spark, ("11", "1", "Sol"))
    audit = demography.weighted_indicators(zoned_sections.rows, zones_df).audit()
    assert collect_sorted_rows(audit.rows, "indicator", "weighted_mean") == [
        ("media", 8.75),
        ("nueva", 1.0),
    ]
    assert '"indicator":"rota"' in audit.findings.first().record


def test_zone_no2_is_mean_of_station_means(spark):
    month = {"magnitud": "08", "ano": "2025", "mes": "2"}
    daily_values = {
        "d01": "10",
        "v01": "V",
        "d31": "20,0",
        "v31": " V",
        "d02": "99",
        "v02": "v",
    }
    readings_df = raw_table(
        spark,
        "air_readings",
        month | daily_values | {"estacion": "1", "punto_muestreo": "A_8_8"},
        month
        | {
            "estacion": "2",
            "punto_muestreo": " B _8",
            "d05": "45",
            "v05": "V",
            "v06": "V",
        },
        month | daily_values | {"estacion": "3", "punto_muestreo": "C_8_8"},
        month | daily_values | {"estacion": "4", "punto_muestreo": "D_8_8"},
        month
        | daily_values
        | {"estacion": "4", "punto_muestreo": "E_1_8", "magnitud": "1"},
    )
    zone = {
        "cod_dis": "1",
        "cod_bar": "11",
        "nombre_barrio": "Sol",
        "nombre_distrito": "Centro",
    }
    statuses = [
        ("1", "alta"),
        ("01", "ALTA "),
        ("2", "Alta"),
        ("3", "baja"),
        ("4", "alta"),
    ]
    stations_df = raw_table(
        spark,
        "air_stations",
        *(zone | {"estacion": code, "situacion": status} for code, status in statuses),
        zone | {"situacion": "alta"},
    )
    audit = air.active_stations(stations_df, readings_df, RUN_DATE).audit()
    assert collect_audit_reasons(audit) == [
        "station has no site id",
        "station has several site ids",
    ]
    zone_no2_df = air.no2_by_zone(
        audit.rows, air.station_month_no2(readings_df, [2025]), RUN_DATE
    )
    assert collect_sorted_rows(zone_no2_df) == [
        (11, 1, "Sol", "Centro", 202502, 30.0, 3, 2, 25.0, 2025, 2, RUN_DATE)
    ]


def traffic_report(spark, header, *lines):
    numbered_lines = enumerate([header, *lines], start=4)
    rows = ({"line_no": line_no, "line_text": line} for line_no, line in numbered_lines)
    return raw_table(spark, "traffic_report", *rows)


def test_traffic_is_allocated_by_area_weight(spark):
    report_df = traffic_report(
        spark,
        ";; Exterior a M-40;Conjunto",
        "2025;Promedio;9;9",
        "2025; ENERO ;200;1.000",
        "2025;febrero;-;1.000",
        "2025;Semana;1;2",
        "2024;enero;1;2",
    )
    zone = {
        "cod_bar": "11",
        "cod_dis": "1",
        "nombre_barrio": "Sol",
        "nombre_distrito": "Centro",
    }
    weights_df = raw_table(
        spark,
        "belt_weights",
        zone | {"cinturon": "Interior_M40", "peso_area": "0.75"},
        zone | {"cinturon": "Exterior_M40", "peso_area": "0.25"},
        zone | {"cinturon": "exterior", "peso_area": "1", "nombre_barrio": "Aaa"},
        zone | {"cinturon": "Exterior_M40", "peso_area": "1", "cod_bar": "s/d"},
    )
    audit = traffic.build_traffic_by_zone(report_df, weights_df, 2025, RUN_DATE).audit()
    output_cols = (
        "nombre_barrio",
        "id_tiempo",
        "trafico_medio_laborable",
        "n_cinturones",
    )
    assert collect_sorted_rows(audit.rows, *output_cols) == [
        ("Sol", 202501, 650.0, 2),
        ("Sol", 202502, 0.0, 2),
    ]
    assert collect_audit_reasons(audit) == [
        "belt weight has an unreadable code",
        "label is neither a month nor the average",
    ]


def test_traffic_report_missing_required_column_returns_no_rows(spark):
    audit = traffic.parse_monthly_belt_traffic(
        traffic_report(spark, ";;Conjunto", "2025;enero;5")
    ).audit()
    assert audit.rows.isEmpty()
    assert collect_audit_reasons(audit) == [
        "header lacks 'Conjunto' or 'Exterior a M-40'"
    ]
