"""Extract landed archives to CSV files, using a manifest to skip those already processed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.operators.merge import anti_join
from roadmart.operators.table_merge import upsert_into
from roadmart.plans.warehouse import Warehouse
from roadmart.runtime import written
from roadmart.sources.archives import UNPACKED, ArchiveFolder
from roadmart.sources.deliveries import delivery_file_name
from roadmart.sources.manifest import compute_folder_checksums, get_intact_records

SKIPPED = "skipped"
DATASET = "hourly road counts"


def acquire(
    warehouse: Warehouse,
    landing_folder: str,
    deliveries_df: DataFrame | None = None,
    force: bool = False,
) -> DataFrame:
    """Unpack each archive unless its CSV file still matches the manifest; `force` unpacks them all.

    `deliveries_df` lists the archives with `file_id`, `station_id`, `source_url` and `downloaded_at`,
    and defaults to the folder listing. Returns one row per archive with its status: `skipped`,
    `unpacked`, `no_member` or `unreadable`. A bad archive leaves its CSV file and manifest record
    unchanged and does not block the others.
    """
    landing = ArchiveFolder(warehouse.spark, landing_folder)
    archives_df = (
        landing.deliveries()
        if deliveries_df is None
        else deliveries_df.withColumn("file_name", delivery_file_name("zip"))
    )

    if force or not warehouse.manifest.exists():
        results_df = landing.unpack(archives_df, warehouse.unpacked_folder)
    else:
        # Materialize the checksum comparison before any file changes, so a task retry cannot get a different result.
        checksums_df = compute_folder_checksums(archives_df, warehouse.unpacked_folder)
        intact_df = written(get_intact_records(checksums_df, warehouse.manifest.read()))
        attempted_df = landing.unpack(
            anti_join(archives_df, intact_df, ["file_id"]), warehouse.unpacked_folder
        )
        results_df = attempted_df.unionByName(
            intact_df.withColumn("status", F.lit(SKIPPED)).select(attempted_df.columns)
        )
    warehouse.acquisitions.overwrite(results_df)
    results_df = warehouse.acquisitions.read()

    provenance_df = archives_df.select(
        "file_id",
        "source_url",
        "downloaded_at",
        F.lit(DATASET).alias("dataset"),
        F.try_parse_url("source_url", F.lit("HOST")).alias("provider"),
    )
    manifest_updates_df = results_df.filter(F.col("status") == UNPACKED).join(
        provenance_df, "file_id"
    )
    upsert_into(
        warehouse.manifest,
        manifest_updates_df,
        ["file_id"],
        keep=["dataset", "provider"],
    )
    return results_df
