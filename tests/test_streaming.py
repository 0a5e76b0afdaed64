"""Test that each feed matches the batch result despite out-of-order input and a mid-run failure."""

import itertools

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from kerbwatt.plans.silver.layer import Silver
from kerbwatt.streaming.air import ReadingCorrectionsFeed, ZoneNo2Feed
from kerbwatt.streaming.chargers import ChargerSupplyFeed
from kerbwatt.streaming.fleet import FleetHistoryFeed, RegisterFileFeed
from tests.building import raw_table
from tests.comparing import assert_meets_spec, collect_sorted_rows

NUM_BATCHES = 3


def run_feed_with_failure(spark, feed_type, data_dir, work_dir, writes_before_stop):
    """Stream a raw table in three batches, injecting one failure after a write and restarting."""
    input_dir = work_dir / "inbox"
    input_dir.mkdir()
    source_table = pq.read_table(f"{data_dir}/{feed_type.raw_table}.parquet")
    for batch_idx in range(NUM_BATCHES - 1):
        pq.write_table(
            source_table[batch_idx::NUM_BATCHES], input_dir / f"{batch_idx}.parquet"
        )

    original_write = DataFrameWriter.parquet
    write_counter = itertools.count(1)

    def write_with_failure(writer, path):
        original_write(writer, path)
        if next(write_counter) == writes_before_stop:
            raise InterruptedError

    def make_feed():
        return feed_type(Silver(spark, data_dir), str(work_dir / "tables"))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_with_failure)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            make_feed().catch_up(str(input_dir), files_per_batch=1)

    pq.write_table(
        source_table[NUM_BATCHES - 1 :: NUM_BATCHES], input_dir / "last.parquet"
    )
    feed = make_feed()
    feed.catch_up(str(input_dir), files_per_batch=1)
    return feed, source_table


@pytest.mark.parametrize(
    ("feed_type", "spec", "writes_before_stop"),
    [
        (FleetHistoryFeed, "fleet_totals", 2),
        (ZoneNo2Feed, "zone_month_no2", 3),
        (ReadingCorrectionsFeed, "latest_readings", 4),
        (ChargerSupplyFeed, "current_supply", 8),
        (ChargerSupplyFeed, "current_supply", 10),
    ],
)
def test_feed_matches_batch_result_after_restart(
    spark, rough_city, tmp_path, feed_type, spec, writes_before_stop
):
    feed, _ = run_feed_with_failure(
        spark, feed_type, rough_city, tmp_path, writes_before_stop
    )
    assert_meets_spec(feed.current(), spec, rough_city)


def test_every_reading_is_either_counted_or_quarantined(spark, rough_city, tmp_path):
    feed, source_table = run_feed_with_failure(
        spark, ReadingCorrectionsFeed, rough_city, tmp_path, 3
    )
    accepted_count = sum(
        versions for (versions,) in collect_sorted_rows(feed.current(), "versions")
    )
    assert source_table.num_rows - accepted_count == feed.quarantine.read().count() > 0


def test_relocated_site_is_removed_from_old_zone(spark, small_city, tmp_path):
    silver = Silver(spark, small_city)
    old_zone, new_zone = silver.raw["zone_list"].orderBy("cod_bar").take(2)
    feed = ChargerSupplyFeed(silver, str(tmp_path / "tables"))
    for row_id, zone, expected_zone in [
        (2, old_zone, old_zone),
        (3, new_zone, new_zone),
        (1, old_zone, new_zone),
    ]:
        site = {
            "row_id": row_id,
            "id_punto": 7,
            "barrio": zone.nombre,
            "distrito": zone.nomdis,
        }
        raw_table(spark, "charging_sites", site).write.parquet(
            str(tmp_path / "inbox"), "append"
        )
        supply_df = feed.catch_up(str(tmp_path / "inbox"))
        assert collect_sorted_rows(supply_df) == [
            (int(expected_zone.cod_bar), 1, None, None, None)
        ]


def test_redelivered_file_is_loaded_once(spark, small_city, tmp_path):
    feed = RegisterFileFeed(Silver(spark, small_city), str(tmp_path / "tables"))
    input_dir = tmp_path / "inbox"
    valid_csv = b"contador\n5"
    # The first b.csv is corrupted on purpose.
    for batch in [
        [("a.csv", valid_csv)] * 2 + [("b.csv", b"\xff")],
        [("a.csv", valid_csv), ("b.csv", valid_csv)],
    ]:
        files = (
            {"file_name": name, "dataset": "padron", "payload": data}
            for name, data in batch
        )
        raw_table(spark, "source_files", *files).write.parquet(str(input_dir), "append")
        load_status_df = feed.catch_up(str(input_dir))
    assert collect_sorted_rows(load_status_df) == [
        ("a.csv", "loaded", 1, 5),
        ("b.csv", "loaded", 1, 5),
    ]
    assert feed.rows.read().count() == 2
