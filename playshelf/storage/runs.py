"""Output folders and input fingerprints for job runs."""

import hashlib
import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from playshelf.storage.folders import Folder
from playshelf.storage.scratch import get_shared_folder

_COMPLETION_MARKER = "_finished.json"


def digest(*values) -> str:
    """Return a short, deterministic hash of the given settings or paths."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list the data files in `paths` as (path, length, modified) rows."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files_df.selectExpr(
        "path", "length", "unix_micros(modificationTime) AS modified"
    )


def fingerprint(spark: SparkSession, paths: Sequence[str], *settings) -> str:
    """Hash the input files and settings. A completed step is reused only if its fingerprint still matches.

    Only file paths, sizes and modification times are hashed, not file contents.
    """
    [files_hash] = (
        list_files(spark, paths)
        .selectExpr("bit_xor(xxhash64(path, length, modified))")
        .first()
    )
    return digest(files_hash, *paths, *settings)


def resolve_output_folder(
    spark: SparkSession, job: str, source_path: str, output_dir: str | None
) -> Folder:
    """Return `output_dir` if given, otherwise a path in the shared folder specific to this job and source."""
    if output_dir is not None:
        return Folder(spark, os.fspath(output_dir))
    return get_shared_folder(spark) / job / digest(os.fspath(source_path))


@contextmanager
def resumable_folder(
    spark: SparkSession, job: str, inputs_id: str, output_dir: str | None
) -> Iterator[Folder]:
    """Yield the output folder for a job that resumes from its saved progress.

    With `output_dir`, the job always resumes from the state in that folder. Otherwise, it resumes
    the latest run for the same inputs if that run was interrupted, or else starts a new run.
    """
    if output_dir is not None:
        yield Folder(spark, os.fspath(output_dir))
        return
    runs_folder = get_shared_folder(spark) / job / inputs_id
    run_name = runs_folder.last_name("run-*") or "run-000001"
    if (runs_folder / run_name / _COMPLETION_MARKER).exists():
        run_name = f"run-{int(run_name.removeprefix('run-')) + 1:06d}"
    yield runs_folder / run_name
    (runs_folder / run_name).write_json(_COMPLETION_MARKER, {"job": job})
