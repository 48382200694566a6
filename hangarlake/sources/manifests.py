"""An append-only log of small JSON manifests, with constant-cost lookup of the latest version.

Version 1,234,567 is stored at ``001/234/567``, so finding the latest takes three small folder listings.
Manifests are published atomically and are never modified or deleted.
"""

import json

from pyspark.sql import SparkSession

from hangarlake.sources import filesystem

_LEVELS, _DIGITS = 3, 3


def read_latest(spark: SparkSession, folder: str) -> dict | None:
    latest_path = _latest_name(spark, folder, _LEVELS)
    return (
        json.loads(filesystem.read_text(spark, f"{folder}/{latest_path}"))
        if latest_path
        else None
    )


def write_next(spark: SparkSession, folder: str, manifest: dict) -> None:
    latest_path = _latest_name(spark, folder, _LEVELS) or "0"
    next_version = str(int(latest_path.replace("/", "")) + 1).zfill(_LEVELS * _DIGITS)
    next_path = "/".join(
        next_version[start : start + _DIGITS]
        for start in range(0, len(next_version), _DIGITS)
    )
    filesystem.publish_text(spark, f"{folder}/{next_path}", json.dumps(manifest))


def _latest_name(spark: SparkSession, folder: str, levels: int) -> str | None:
    """Return the relative path of the latest manifest, skipping any folders left empty by a crash."""
    for name in filesystem.list_names_descending(spark, folder, "[0-9]" * _DIGITS):
        if levels == 1:
            return name
        if subpath := _latest_name(spark, f"{folder}/{name}", levels - 1):
            return f"{name}/{subpath}"
    return None
