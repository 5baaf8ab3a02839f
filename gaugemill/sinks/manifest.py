"""Read and write the manifest, a small metadata file listing a table's active directories."""

import json

from pyspark.sql import SparkSession

from gaugemill import files

# Writes alternate between two files, so a partial write leaves the previous manifest intact.
_MANIFEST_FILENAMES = ("_manifest_even.json", "_manifest_odd.json")


def read_manifest(spark: SparkSession, table_path: str) -> dict:
    """Return the valid manifest with the highest ``version``, or an empty dict if there is none."""
    manifests = []
    for filename in _MANIFEST_FILENAMES:
        if files.exists(spark, path := f"{table_path}/{filename}"):
            try:
                manifests.append(json.loads(files.read_text(spark, path)))
            except json.JSONDecodeError:
                continue
    return max(manifests, key=lambda manifest: manifest["version"], default={})


def write_manifest(spark: SparkSession, table_path: str, manifest: dict) -> None:
    """Commit ``manifest`` as the current one. Its ``version`` must be the previous one plus 1."""
    files.write_text(
        spark,
        f"{table_path}/{_MANIFEST_FILENAMES[manifest['version'] % 2]}",
        json.dumps(manifest),
    )
