"""Test analysis behaviour that the SQL specifications do not cover."""

import pytest

from kerbwatt import cli
from kerbwatt.plans.analysis import geocoding, queries, rankings, rollout
from kerbwatt.runtime import create_local_dataframe
from tests.comparing import run_spec, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("shared_gold")


def test_geocode_uses_most_precise_match(spark):
    entrances = [
        ("Calle Luna, 012", "1", "11", "40", "-3"),
        ("CALLE  LUNA ,20", "1", "11", "42,0", "-5"),
        ("Glorieta Sol", "1", "12", "44", "-7"),
        ("Calle Luna, 12", "1", "11", "400", "0"),
        (", 5", "3", None, "1", "1"),
    ]
    sites = [
        ("C/ Luna, 12B", None, 1, 12, (40.0, -3.0, "portal")),
        ("calle luná, s/n", None, 1, 12, (41.0, -4.0, "calle")),
        ("Glorieta Sol, 1", "centro", None, None, (44.0, -7.0, "calle")),
        (None, None, 1, 12, (44.0, -7.0, "barrio")),
        ("Paseo Marte, 1", None, 1, 13, (42.0, -5.0, "distrito")),
        (", 5", None, 3, None, (1.0, 1.0, "distrito")),
        ("Calle Luna, 12", None, 2, 21, (None, None, None)),
        ("Calle Luna, 12", "Doble", None, None, (None, None, None)),
    ]
    chargers_df = create_local_dataframe(
        spark,
        [(row_id, None, None, *site[:4]) for row_id, site in enumerate(sites)],
        "row_id bigint, id_punto bigint, direccion_completa string, ubicacion string, "
        "distrito string, cod_dis bigint, cod_bar bigint",
    )
    districts = [("Centro", "1"), ("CENTRO", "01"), ("Doble", "1"), ("Doble", "2")]
    zone_list_df = create_local_dataframe(
        spark, districts, "nomdis string, coddis string"
    )
    entrance_schema = (
        "ubicacion string, cod_dis string, cod_bar string, lat string, lon string"
    )
    points_df = geocoding.clean_address_points(
        create_local_dataframe(spark, entrances, entrance_schema)
    )
    geocoded_df = geocoding.geocode(chargers_df, zone_list_df, points_df)
    assert [row[-3:] for row in collect_sorted_rows(geocoded_df)] == [
        site[-1] for site in sites
    ]


def geocode_on_single_street(spark, sites, house_numbers):
    """Geocode sites against one street in district 1, with house number ``n`` at latitude ``n``."""
    site_schema = "row_id bigint, id_punto bigint, ubicacion string, cod_dis bigint, cod_bar bigint"
    chargers_df = create_local_dataframe(spark, sites, site_schema).selectExpr(
        "*", "ubicacion AS direccion_completa", "string(NULL) AS distrito"
    )
    zone_list_df = create_local_dataframe(
        spark, [("Centro", "1")], "nomdis string, coddis string"
    )
    entrances = [(f"Calle Luna, {n}", "1", "11", str(n), "1") for n in house_numbers]
    entrance_schema = (
        "ubicacion string, cod_dis string, cod_bar string, lat string, lon string"
    )
    points_df = geocoding.clean_address_points(
        create_local_dataframe(spark, entrances, entrance_schema)
    )
    return geocoding.geocode(chargers_df, zone_list_df, points_df)


def test_each_geocoding_level_joins_only_unmatched_sites_to_pruned_lookup(
    spark, monkeypatch
):
    row_counts, original_lookup = {}, geocoding.lookup

    def lookup_spy(df, lookup_df, keys):
        row_counts[tuple(keys)] = df.count(), lookup_df.count()
        return original_lookup(df, lookup_df, keys)

    monkeypatch.setattr(geocoding, "lookup", lookup_spy)
    addresses = ["Calle Luna, 1", "Calle Luna, 2", "Calle Luna, 99", "Calle Sol, 1"]
    sites = [(n, n, address, 1, 11) for n, address in enumerate(addresses)]
    geocode_on_single_street(spark, sites, range(1, 50))
    assert row_counts["cod_dis", "street", "house"] == (4, 2)
    assert row_counts["cod_dis", "street"] == (2, 1)
    assert row_counts[("cod_bar",)] == (1, 1)
    assert row_counts[("cod_dis",)] == (0, 0)


def test_geocode_preserves_duplicate_and_blank_sites_without_biasing_coordinates(spark):
    sites = 2 * [(1, 7, "Calle Luna, 1", 1, 11), (2, 7, "Calle Luna", 1, None)]
    sites += [
        (3, None, None, None, None),
        (4, None, "", 1, None),
        (None, 8, "C/ Luna", None, 11),
    ]
    geocoded_df = geocode_on_single_street(spark, sites, [1, 1, 4])
    assert collect_sorted_rows(geocoded_df, "row_id", "latitud", "precision") == [
        (None, 2.0, "barrio"),
        *2 * [(1, 1.0, "portal")],
        *2 * [(2, 2.0, "calle")],
        (3, None, None),
        (4, 2.0, "distrito"),
    ]
    unmatched_df = geocode_on_single_street(spark, sites, [])
    assert collect_sorted_rows(
        unmatched_df, "latitud", "longitud", "precision"
    ) == 7 * [(None, None, None)]
    assert geocode_on_single_street(spark, [], [1]).isEmpty()


def test_dashboard_metrics_reconcile_with_source_tables(spark, city):
    metrics = queries.dashboard_extracts(spark, city).toPandas()
    assert not metrics.duplicated(list(metrics.columns.drop("valor"))).any()
    totals = metrics.groupby(["indicador", "periodo", "nivel"]).valor.sum()

    payback = run_spec("charger_payback", city).to_pandas()
    forecast = run_spec("fleet_forecast", city).to_pandas().query("anio == 2028")
    history = run_spec("yearly_fleet", city).to_pandas().query("anio == 2023")
    scores = run_spec("fact_scores", city).to_pandas().query("mes == 3")
    for level in ("barrio", "distrito", "ciudad"):
        assert totals["inversion", 2025, level] == payback.inversion_total.sum()
        assert (
            totals["eco_cero_observado", 2023, level]
            == history.vehiculos_eco_cero.sum()
        )
        assert totals["eco_cero_previsto", 2028, level] == pytest.approx(
            forecast.iloc[:, 2].sum()
        )
    assert totals["scoring_no2", 202503, "ciudad"] == pytest.approx(
        scores.scoring_con_no2.mean()
    )


def test_null_scores_rank_first_and_near_equal_scores_tie(spark):
    zones = [(1, 10.0), (3, 50.0 + 1e-12), (2, 50.0), (4, None)]
    scorecard_df = create_local_dataframe(
        spark, zones, "fk_cod_bar bigint, scoring_final double"
    ).selectExpr("*", "'zone' AS nombre_barrio", "'district' AS nombre_distrito")
    top_zones_df = rankings.top_zones_by_yearly_score(scorecard_df, 3)
    assert collect_sorted_rows(top_zones_df, "puesto", "fk_cod_bar") == [
        (1, 4),
        (2, 2),
        (3, 3),
    ]


def test_budget_phase_upper_bound_is_inclusive(spark):
    zones = [(1, 90.0, 60.0), (2, 80.0, 40.0), (3, 80.0, 250.0), (4, None, 1.0)]
    payback_df = create_local_dataframe(
        spark, zones, "fk_cod_bar bigint, scoring double, inversion_total double"
    ).selectExpr("*", "1L AS puntos", "-1D AS margen_anual")
    phases_df = rollout.budget_phases(payback_df, 100)
    assert collect_sorted_rows(phases_df, "fk_cod_bar", "fase") == [
        (1, 1),
        (2, 1),
        (3, 4),
    ]


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("adoption_model", 0),
        ("allocate_chargers", 0),
        ("charger_access", 0),
        ("check_housing_rules", 5),
        ("criteria_correlation", 21),
        ("district_rollup", 0),
        ("pareto_zones", 0),
        ("profile_extent", 1),
        ("score_sensitivity", 0),
        ("suggest_name_corrections", 0),
        ("weighted_indicators", 0),
        ("zone_segments", 0),
    ],
)
def test_queries_handle_empty_input(spark, empty_city, name, rows):
    assert len(cli.discover_queries()[name](spark, empty_city).collect()) == rows
