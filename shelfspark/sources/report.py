"""Read and write the dashboard report: three slices of JSON records, published atomically.

Each export writes JSON Lines files to ``<path>/<edition>/<slice>/part-*.json``, then atomically
replaces the manifest at the fixed path ``<path>/current.json``. The manifest lists each slice's
files in record order. Readers see either the previous report or the complete new one. The version
log retains earlier versions.
"""

import json
from functools import partial
from posixpath import basename, dirname
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfspark.sources.files import Folder
from shelfspark.sources.schemas import DOUBLE, BOOLEAN, INT, LONG, STRING, build_schema
from shelfspark.sources.tables import conform_to_schema, empty_dataframe
from shelfspark.sources.versions import Version, VersionLog
from shelfspark.sources.workspace import run_concurrently

MANIFEST = "current.json"
MAX_DOCUMENT_BYTES = 32 * 2**20
# The schema of each slice, with fields in the order the dashboard receives them.
SLICES = {
    "latest": build_schema(
        brand=STRING,
        variant=STRING,
        pack=STRING,
        pack_count=INT,
        container=STRING,
        sugar_class=STRING,
        base_price=DOUBLE,
        unit_price=DOUBLE,
        total_litres=DOUBLE,
        is_flavoured=BOOLEAN,
        clubcard_price_text=STRING,
        scraped_at=STRING,
    ),
    "sugar_tax_spread": build_schema(
        pack=STRING,
        container=STRING,
        pack_count=INT,
        full_per_litre=DOUBLE,
        zero_per_litre=DOUBLE,
        spread_per_litre=DOUBLE,
        spread_pct=DOUBLE,
    ),
    "trend": build_schema(
        date=LONG,
        variant=STRING,
        pack=STRING,
        pack_count=INT,
        base_price=DOUBLE,
        price_per_litre=DOUBLE,
    ),
}


class ReportTooLargeError(ValueError):
    """Raised when the report exceeds the size limit for a single JSON document."""


class Report(NamedTuple):
    """The three report slices. Only the columns declared in ``SLICES`` are published."""

    latest: DataFrame
    sugar_tax_spread: DataFrame
    trend: DataFrame


def write_report(report: Report, path: str, note: str | None = None) -> None:
    """Publish a report, replacing the previous version. Slices are computed concurrently."""
    spark = report.latest.sparkSession
    log = VersionLog(spark, path)
    version_number = log.latest().number + 1
    version_dir = f"edition-{version_number:08d}-{uuid4().hex[:8]}"

    def write_slice(name: str) -> str:
        records = conform_to_schema(getattr(report, name), SLICES[name])
        records.write.json(
            f"{path}/{version_dir}/{name}", encoding="UTF-8", ignoreNullFields=False
        )
        return f"{version_dir}/{name}"

    def list_part_files(folder: str) -> list[str]:
        names = log.folder.names_in(folder)
        return [f"{folder}/{name}" for name in names if name.startswith("part-")]

    folders = run_concurrently(spark, *(partial(write_slice, name) for name in SLICES))
    log.publish(Version(version_number, folders, note))
    files_by_slice = dict(zip(SLICES, map(list_part_files, folders)))
    manifest = {"edition": version_number, "note": note, "slices": files_by_slice}
    log.folder.switch_text(MANIFEST, json.dumps(manifest, indent=1))


def read_report_note(spark: SparkSession, path: str) -> str | None:
    """Return the current report's note, or None if there is no report."""
    folder = Folder(spark, path)
    return (
        json.loads(folder.read_text(MANIFEST))["note"] if folder.has(MANIFEST) else None
    )


def _list_published_files(folder: Folder) -> dict[str, list[str]]:
    """Return the current report's files by slice, omitting missing slices."""
    if not folder.has(MANIFEST):
        raise FileNotFoundError(f"no report has been published at {folder.path}")
    slices = json.loads(folder.read_text(MANIFEST))["slices"].items()
    return {
        name: files for name, files in slices if files and folder.has(dirname(files[0]))
    }


def read_report(spark: SparkSession, path: str) -> Report:
    """Read the current report using only its manifest. Missing slices are returned empty."""
    slices = {name: empty_dataframe(spark, schema) for name, schema in SLICES.items()}
    for name, files in _list_published_files(Folder(spark, path)).items():
        paths = [f"{path}/{file}" for file in files]
        slices[name] = spark.read.json(paths, SLICES[name], mode="FAILFAST")
    return Report(**slices)


def export_json_document(
    spark: SparkSession,
    report_path: str,
    output_path: str,
    max_bytes: int = MAX_DOCUMENT_BYTES,
) -> None:
    """Export the published report to a single new JSON file with one array per slice.

    The file must be small enough for a static page to fetch. Reports larger than ``max_bytes``
    raise ``ReportTooLargeError`` and are never truncated.
    """
    folder = Folder(spark, report_path)
    files_by_slice = _list_published_files(folder)
    size = sum(
        folder.bytes_in(file) for files in files_by_slice.values() for file in files
    )
    if size > max_bytes:
        raise ReportTooLargeError(
            f"the report has {size} bytes; one file may hold {max_bytes}"
        )
    document = {name: [] for name in SLICES}
    for name, files in files_by_slice.items():
        for part_file in files:
            document[name] += map(
                json.loads, filter(None, folder.read_text(part_file).split("\n"))
            )
    text = json.dumps(document, ensure_ascii=False)
    Folder(spark, dirname(output_path) or ".").create_text(basename(output_path), text)
