"""Test the CLI using the shared test SparkSession."""

import shutil
from datetime import date

import pytest

from kerbwatt import cli
from kerbwatt.plans.silver.layer import Silver
from kerbwatt.settings import SectionPatch, Settings
from kerbwatt.sources.warehouse import Warehouse
from tests.comparing import assert_meets_spec, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_run_forwards_settings_and_parameters(spark, small_city, tmp_path):
    settings_path = tmp_path / "settings.toml"
    output_path = str(tmp_path / "result")
    settings_path.write_text("horizon_year = 2030\n[economics]\ninstall_cost = 1\n")
    options = [
        "--settings",
        str(settings_path),
        "--output",
        output_path,
        "--set",
        "prices=[0.5]",
    ]
    cli.main(["run", "payback_scenarios", small_city, *options])
    result = collect_sorted_rows(
        spark.read.parquet(output_path), "precio_kwh", "puntos", "inversion_total"
    )
    assert result
    assert all(price == 0.5 and chargers == cost for price, chargers, cost in result)


def test_run_writes_to_warehouse_with_current_load_date(spark, small_city, tmp_path):
    start_date = date.today()
    cli.main(["run", "silver_traffic", small_city, "--location", str(tmp_path)])
    traffic_df = Warehouse(spark, str(tmp_path))["silver_trafico_barrio_mes_m40"]
    assert start_date <= traffic_df.first().fecha_carga <= date.today()


def test_feeds_can_be_landed_shown_and_rolled_back(tmp_path_factory, capsys):
    feeds_dir = tmp_path_factory.mktemp("feeds")
    raw_dir = str(tmp_path_factory.mktemp("raw"))
    for zone in ("Sol", "Luna"):
        (feeds_dir / "padron_2025.csv").write_text(f"BARRIO\n{zone}\n")
        cli.main(["land-feeds", str(feeds_dir), raw_dir])
    cli.main(["release", raw_dir, "--restore", "1"])
    assert "release 3" in capsys.readouterr().out
    cli.main(["show", raw_dir, "vehicle_register"])
    assert "Sol" in capsys.readouterr().out
    cli.main(["release", raw_dir, "--unused", "1"])
    assert capsys.readouterr().out.count("/tables/") == 4


def test_follow_processes_pending_inbox_files(spark, small_city, tmp_path_factory):
    inbox, location = (str(tmp_path_factory.mktemp(name)) for name in ("inbox", "feed"))
    shutil.copy(f"{small_city}/vehicle_register.parquet", inbox)
    cli.main(["follow", "fleet_history", small_city, inbox, location])
    feed = cli.FEEDS["fleet_history"](Silver(spark, small_city), location)
    assert_meets_spec(feed.current(), "fleet_totals", small_city)


def test_settings_from_mapping_parses_and_validates_values():
    patch = ["01", "CENTRO", "01.1", "Sol", 9]
    settings = Settings.from_mapping({"year": 2024, "section_patches": [patch]})
    assert settings.section_patches == (SectionPatch(*patch),)
    assert settings.air_years == (2024, 2025)
    with pytest.raises(ValueError, match="horizon_year"):
        Settings.from_mapping({"year": 2030})
