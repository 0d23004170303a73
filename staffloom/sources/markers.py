"""Commit manifests for an output directory: one small file per release that lists each table's directories."""

import json
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from staffloom.sources import files

_RELEASES_DIR = "_releases"


@dataclass
class Manifest:
    """Metadata for a release.

    ``tables`` holds each table's directories, schema and bucketing. ``records`` holds counters committed with them.
    """

    version: int = 0
    input_dirs: list[str] = field(default_factory=list)
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    records: dict[str, Any] = field(default_factory=dict)


def read_manifest(
    spark: SparkSession, root: str, version: int | None = None
) -> Manifest:
    """Read the manifest for ``version`` (default: latest). Return an empty manifest if nothing has been published."""
    version = _latest_version(spark, root) if version is None else version
    return (
        Manifest(**json.loads(files.read_text(spark, _path(root, version))))
        if version
        else Manifest()
    )


def write_manifest(spark: SparkSession, root: str, manifest: Manifest) -> files.Own:
    """Commit ``manifest`` as the latest release, raising ``FileExistsError`` if a concurrent job committed first."""
    if _latest_version(spark, root) != manifest.version - 1:
        raise FileExistsError(f"Another job has published to {root} meanwhile")
    return files.create_file(
        spark,
        _path(root, manifest.version),
        json.dumps(asdict(manifest), indent=1).encode(),
    )


def _path(root: str, version: int) -> str:
    return f"{root}/{_RELEASES_DIR}/{version:08d}.json"


def _latest_version(spark: SparkSession, root: str) -> int:
    names = files.list_names(spark, f"{root}/{_RELEASES_DIR}")
    return max(
        (int(name.removesuffix(".json")) for name in names if name.endswith(".json")),
        default=0,
    )
