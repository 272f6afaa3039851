"""Test that tuning and training share a single scan of the export files."""

from playshelf.operators.least_squares import FitSettings
from playshelf.plans import tuning
from playshelf.sources import export_files


def test_quarantine_tuning_and_training_scan_export_once(
    spark, awkward_dir, folder, monkeypatch
):
    original_read_lines = export_files.read_lines
    rows_read = spark.sparkContext.accumulator(0)
    line_counts = []

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def read_lines_spy(files):
        lines_df = original_read_lines(files)
        line_counts.append(lines_df.count())
        return lines_df.mapInArrow(count_rows, lines_df.schema)

    monkeypatch.setattr(export_files, "read_lines", read_lines_spy)
    report = tuning.export_tune_and_train(
        spark, awkward_dir, folder.path, trials=[FitSettings(rank=2, iterations=1)]
    )
    assert report.count() == 2
    assert rows_read.value == line_counts[0] > 0
