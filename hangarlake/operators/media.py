"""Staged images, videos and PDFs, linked to reports by file name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarlake.functions.paths import (
    extension,
    file_url,
    media_class,
    extract_report_id,
)
from hangarlake.operators.joins import lookup
from hangarlake.operators.ranking import with_page_no
from hangarlake.operators.stages import FILE_KEY
from hangarlake.sources.scratch import materialize

MEDIA_STAGES = ("image", "video")
ASSET_STAGES = (*MEDIA_STAGES, "pdf")


def with_report_id(files: DataFrame, *stages: str) -> DataFrame:
    """Add the ``report_id`` parsed from each file name, filtering to ``stages`` if any are given."""
    selected = files.filter(F.col("stage_name").isin(*stages)) if stages else files
    return selected.withColumn("report_id", extract_report_id("relative_path"))


def filter_files_by_reports(
    files: DataFrame, reports: DataFrame, *stages: str
) -> DataFrame:
    """Apply :func:`with_report_id` and keep the files that match ``reports``, which has one row per id.

    Call this before collecting files per id: a camera's file name prefix can be shared by more files
    than fit in an array.
    """
    return lookup(
        with_report_id(files, *stages),
        reports.select("report_id"),
        ["report_id"],
        "left_semi",
    )


def media_catalog(files: DataFrame) -> DataFrame:
    """Return every staged file with its extension, media class, report id and URL."""
    return files.withColumn("extension", extension("relative_path")).select(
        *FILE_KEY,
        "file_size",
        "last_modified",
        "extension",
        media_class(F.col("extension")).alias("media_class"),
        extract_report_id("relative_path").alias("report_id"),
        file_url(*FILE_KEY).alias("file_url"),
    )


def summarize_media_by_report(files: DataFrame) -> DataFrame:
    """Return the image and video counts and the latest image and video paths for each report id."""
    aggregates = []
    for stage in MEDIA_STAGES:
        latest_file = F.max(
            F.when(_in_stage(stage), F.struct("last_modified", "relative_path"))
        )
        aggregates.append(F.count_if(_in_stage(stage)).alias(f"{stage}_count"))
        aggregates.append(latest_file.relative_path.alias(f"{stage}_path"))
    return with_report_id(files, *MEDIA_STAGES).groupBy("report_id").agg(*aggregates)


def with_asset_lists(reports: DataFrame, files: DataFrame) -> DataFrame:
    """Add to each report the sorted paths of all its images, videos and PDFs, and their total size.

    All of a report's paths must fit in a single row; :func:`paginate_assets` has no such limit.
    """
    path_columns = {stage: f"{stage}_paths" for stage in ASSET_STAGES}
    path_lists = [
        F.sort_array(
            F.collect_list(F.when(_in_stage(stage), F.col("relative_path")))
        ).alias(name)
        for stage, name in path_columns.items()
    ]
    reports = materialize(reports)
    report_files = filter_files_by_reports(files, reports, *ASSET_STAGES)
    assets = report_files.groupBy("report_id").agg(
        *path_lists, F.sum("file_size").alias("bytes")
    )
    return reports.join(assets, "report_id", "left").select(
        *reports.columns,
        *[F.coalesce(name, F.array()).alias(name) for name in path_columns.values()],
        F.zeroifnull("bytes").alias("total_bytes"),
    )


def paginate_assets(files: DataFrame, paths_per_page: int) -> DataFrame:
    """Paginate the sorted paths of each report id and stage, with one row per page of at most ``paths_per_page``."""
    group_keys = ["report_id", "stage_name"]
    report_files = (
        with_report_id(files, *ASSET_STAGES)
        .filter(F.col("report_id").isNotNull())
        .drop("last_modified")
    )
    return (
        with_page_no(report_files, group_keys, ["relative_path"], paths_per_page)
        .groupBy(*group_keys, "page_no")
        .agg(
            F.sort_array(F.collect_list("relative_path")).alias("paths"),
            F.sum("file_size").alias("total_bytes"),
        )
    )


def check_declared_media(reports: DataFrame, files: DataFrame) -> DataFrame:
    """Reconcile the media declared in reports with the staged files.

    Declared files are ``present`` or ``missing``. Images and videos named after a report that does
    not list them are ``undeclared``.
    """
    entries = materialize(
        reports.select("report_id", F.inline_outer("media").alias(*FILE_KEY)).distinct()
    )
    declared = entries.dropna()
    declared_status = lookup(
        declared, files.select(*FILE_KEY, "file_size"), FILE_KEY
    ).withColumn(
        "media_status",
        F.when(F.col("file_size").isNull(), "missing").otherwise("present"),
    )
    unmatched = with_report_id(files, *MEDIA_STAGES).join(
        declared, declared.columns, "left_anti"
    )
    undeclared = lookup(
        unmatched, entries.select("report_id").distinct(), ["report_id"], "left_semi"
    ).withColumn("media_status", F.lit("undeclared"))
    columns = ["report_id", *FILE_KEY, "media_status", "file_size"]
    return declared_status.select(columns).union(undeclared.select(columns))


def _in_stage(stage: str) -> Column:
    return F.col("stage_name") == stage
