"""Map census sections to zones using the outline sheets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatt.functions.text import (
    strip_prefix,
    extract_prefix,
    matches,
    replace_literal,
    trimmed,
    zero_pad,
)
from kerbwatt.operators.columns import union_by_name
from kerbwatt.operators.grids import cell, forward_fill, assign_blocks
from kerbwatt.operators.ordering import keep_first
from kerbwatt.operators.reshape import explode_range
from kerbwatt.runtime import create_local_dataframe
from kerbwatt.settings import SectionPatch

_HEADER_ROW = 4

# "01. NAME" is a district heading, and "01.1 Name" is a zone in that district.
_DISTRICT_ID = r"[0-9]{2,}+(?=\.(?![0-9]))"
_ZONE_ID = r"[0-9]{2,}+\.[0-9]++"

_ASSIGNMENT_SCHEMA = (
    "distrito_id string, distrito_nombre string, codigo_barrio string, nombre_barrio string, "
    "seccion bigint"
)


def parse_section_assignments(outline_grid: DataFrame) -> DataFrame:
    """Explode each zone row into one row per section, forward-filling the district heading.

    ``De 1 a 3, 7 y 9`` expands to 1, 2, 3, 7 and 9. Reversed and malformed ranges are skipped.
    """
    label = trimmed(cell(0))
    district = F.struct(
        extract_prefix(label, _DISTRICT_ID).alias("distrito_id"),
        strip_prefix(label, rf"{_DISTRICT_ID}\.").alias("distrito_nombre"),
    )
    outline = outline_grid.filter(F.col("row_idx") > _HEADER_ROW).select(
        "file_name",
        "row_idx",
        label.alias("label"),
        cell(1).alias("ranges"),
        F.when(label.rlike(rf"\A{_DISTRICT_ID}"), district).alias("district"),
    )

    normalized_ranges = replace_literal(
        replace_literal(replace_literal("ranges", "De "), " y ", ","), " "
    )
    range_tokens = (
        forward_fill(assign_blocks(outline), "district")
        .filter(F.col("label").rlike(rf"\A{_ZONE_ID}"))
        .select(
            "file_name",
            "row_idx",
            "district.*",
            extract_prefix("label", _ZONE_ID).alias("codigo_barrio"),
            strip_prefix("label", _ZONE_ID).alias("nombre_barrio"),
            F.explode(F.split(normalized_ranges, ",")).alias("piece"),
        )
        .filter(matches("piece", "[0-9]++(?:a[0-9]++)?"))
    )
    range_start, range_end = (
        F.substring_index("piece", "a", index).try_cast("bigint") for index in (1, -1)
    )
    return explode_range(range_tokens, range_start, range_end, "seccion").drop("piece")


def build_section_bridge(
    outline_grid: DataFrame, patches: Sequence[SectionPatch]
) -> DataFrame:
    """Map each section to its zone, keyed by ``nexo`` (district and section, e.g. ``01_007``).

    Duplicates are resolved by keeping the first assignment in file and row order. Patches sort
    last, so they only apply to sections missing from the outline.
    """
    patches_df = create_local_dataframe(
        outline_grid.sparkSession, patches, _ASSIGNMENT_SCHEMA
    )
    assignments = union_by_name(
        [
            parse_section_assignments(outline_grid).filter("distrito_id IS NOT NULL"),
            patches_df,
        ]
    )
    keyed_df = assignments.withColumn(
        "nexo", F.concat_ws("_", "distrito_id", zero_pad("seccion", 3))
    )
    deduplicated_df = keep_first(
        keyed_df, ["nexo"], [F.asc_nulls_last("file_name"), "row_idx"]
    )
    return deduplicated_df.select(*SectionPatch._fields, "nexo")
