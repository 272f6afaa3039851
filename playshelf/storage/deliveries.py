"""Tracking of processed files for incremental ingestion of an input table."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from playshelf.functions.arrow import create_local_df
from playshelf.storage.folders import Folder
from playshelf.storage.runs import digest, list_files
from playshelf.storage.tables import Table


def new_delivery(
    path: str, schema: str, checkpoint_folder: Folder
) -> Iterator[tuple[str, DataFrame]]:
    """Yield one (batch ID, DataFrame) pair for the new or modified files in `path`, if there are any.

    Files are recorded in `checkpoint_folder` only after the caller's loop body completes, so they are
    reprocessed after an interrupted run. Detection uses file metadata only, not event time.
    """
    spark = checkpoint_folder.spark
    processed_files = Table(checkpoint_folder)
    files_df = list_files(spark, [path])
    new_files = sorted(
        (
            files_df.exceptAll(processed_files.read())
            if processed_files.exists()
            else files_df
        ).collect()
    )
    if new_files:
        yield digest(*new_files), spark.read.schema(schema).parquet(
            *(file.path for file in new_files)
        )
        processed_files.append(
            create_local_df(spark, new_files, files_df.schema.toDDL())
        )
