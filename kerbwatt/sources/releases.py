"""Release manifests, which record each table's directory and each view's definition.

A manifest is a small JSON file, ``releases/<number>.json``, created atomically after all of the
release's tables are written. The highest-numbered release is the current one.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from kerbwatt.sources.layout import Layout
from kerbwatt.sources.paths import create_file_atomically, find_last_match, read_text


@dataclass(frozen=True)
class StoredTable:
    """Table metadata, including its relative path (``folder``) and write metrics (``figures``)."""

    folder: str
    schema: Mapping
    layout: Layout
    figures: Mapping[str, int]

    @property
    def fields(self) -> StructType:
        """The table schema as a StructType."""
        return StructType.fromJson(self.schema)


@dataclass(frozen=True)
class Release:
    """A snapshot of tables and views by name. View queries reference either as ``{name}``."""

    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    views: dict[str, str] = field(default_factory=dict)

    @classmethod
    def read(
        cls, spark: SparkSession, location: str, number: int | None = None
    ) -> Release:
        """Read a release by number. Defaults to the latest, or an empty release if none exists."""
        if number is not None:
            manifest_path = find_last_match(
                spark, f"{location}/releases", f"{number:09}.json"
            )
            if manifest_path is None:
                raise FileNotFoundError(f"{location} has no release {number}")
        elif (
            manifest_path := find_last_match(
                spark, f"{location}/releases", "[0-9]*.json"
            )
        ) is None:
            return cls()
        manifest = json.loads(read_text(spark, manifest_path))
        tables = {
            name: StoredTable(**table | {"layout": Layout(**table["layout"])})
            for name, table in manifest["tables"].items()
        }
        return cls(manifest["number"], tables, manifest["views"])

    def write(self, spark: SparkSession, location: str) -> None:
        """Commit this release by writing its manifest. Raise if its number already exists."""
        manifest_json = json.dumps(asdict(self), indent=1, ensure_ascii=False)
        create_file_atomically(
            spark, f"{location}/releases/{self.number:09}.json", manifest_json
        )

    def followed_by(self, changes: Release) -> Release:
        """Return the next release, with ``changes`` merged into this one's tables and views."""
        return Release(
            self.number + 1, self.tables | changes.tables, self.views | changes.views
        )
