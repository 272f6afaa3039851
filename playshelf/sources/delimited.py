"""Read and write TSV files with a header row, the format used to export playtime for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playshelf.storage.tables import CommittedFolder


def read_tsv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read TSV files, failing on malformed rows. If omitted, the schema is inferred with an extra pass."""
    return spark.read.csv(
        path,
        schema=schema,
        sep="\t",
        header=True,
        inferSchema=schema is None,
        mode="FAILFAST",
    )


def write_tsv(rows: DataFrame, path: str) -> None:
    """Write one TSV file per partition to a new directory, each with a header row."""
    rows.write.csv(path, sep="\t", header=True)


class TsvExport(CommittedFolder):
    """A TSV export that is replaced atomically: readers see the old files or the new ones, never a mix."""

    def replace(self, rows: DataFrame, **metadata) -> DataFrame:
        """Overwrite the export with `rows`, and return a DataFrame read from the written files."""
        part = self._new_part()
        write_tsv(rows, (self.folder / part).path)
        self._commit([part], {**metadata, "schema": rows.schema.jsonValue()})
        return self.read()

    def files_path(self) -> str:
        """Return the path of the directory containing the current export files."""
        return (self.folder / self.current().parts[0]).path

    def read(self) -> DataFrame:
        return read_tsv(
            self.folder.spark,
            self.files_path(),
            StructType.fromJson(self.note("schema")),
        )
