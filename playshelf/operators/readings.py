"""Persistent tables of the current reading per user and game, and incrementally updated per-game statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playshelf.defaults import MIN_MINUTES, N_USER_BUCKETS
from playshelf.functions.times import from_microseconds, units_since_epoch
from playshelf.operators.batching import compute_batch_bounds
from playshelf.operators.interactions import USER_GAME_KEY
from playshelf.operators.ranking import latest
from playshelf.storage.folders import Folder
from playshelf.storage.scratch import scratch_scope, stage
from playshelf.storage.tables import KeyedTable, RankedTable, Table

# Sort order for choosing a pair's latest reading. Crawled rows have no update id, so updates win timestamp ties.
_PRECEDENCE_COLUMNS = ["retrieved_at", "update_id", "playtime_forever"]
_READING_COLUMNS = [*USER_GAME_KEY, *_PRECEDENCE_COLUMNS, "is_removed"]
_SUM_COLUMNS = ["n_rows", "total", "total_of_squares"]


class CurrentPlaytime:
    """The latest reading per user-game pair. Deletes are kept as tombstones so late-arriving data cannot undo them."""

    def __init__(self, folder: Folder, n_buckets: int | None = None):
        self.table = RankedTable(folder, USER_GAME_KEY, _PRECEDENCE_COLUMNS, n_buckets)

    def load_crawl(self, playtime_df: DataFrame) -> None:
        readings_df = playtime_df.selectExpr(
            "*", "NULL::bigint AS update_id", "false AS is_removed"
        ).select(*_READING_COLUMNS)
        self.table.replace(readings_df)

    def changes(self, updates_df: DataFrame) -> DataFrame:
        """Return each pair's latest update if it is new or supersedes the stored reading, with `previous_minutes`."""
        latest_updates_df = stage(
            latest(
                updates_df.select(*_READING_COLUMNS), USER_GAME_KEY, _PRECEDENCE_COLUMNS
            )
        )
        stored_df = self.table.lookup(latest_updates_df).select(
            *USER_GAME_KEY,
            F.struct(*_PRECEDENCE_COLUMNS).alias("incumbent"),
            F.expr("if(is_removed, NULL, playtime_forever) AS previous_minutes"),
        )
        is_newer = F.col("incumbent").isNull() | (
            F.struct(*_PRECEDENCE_COLUMNS) > F.col("incumbent")
        )
        return (
            latest_updates_df.join(stored_df, USER_GAME_KEY, "left")
            .where(is_newer)
            .drop("incumbent")
        )

    def merge(self, updates_df: DataFrame, **commit_metadata) -> None:
        """Upsert readings without looking up the stored rows. Idempotent and independent of arrival order."""
        self.table.merge(updates_df.select(*_READING_COLUMNS), **commit_metadata)

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .where("NOT is_removed")
            .select(*USER_GAME_KEY, "playtime_forever", "retrieved_at")
        )


class RunningGameStats:
    """Per-game mean and standard deviation, stored as exact integer sums so that rows can be retracted.

    The contributing readings are stored alongside the sums to identify the value an update replaces. Each
    batch's changes are committed before being applied to either table, so an interruption can't leave them out of sync.
    """

    def __init__(
        self,
        folder: Folder,
        min_minutes: int = MIN_MINUTES,
        n_buckets: int = N_USER_BUCKETS,
    ):
        self.table = KeyedTable(folder / "game_stats", ["app_id"])
        self._counted = CurrentPlaytime(folder / "counted_readings", n_buckets)
        self._last_changes = Table(folder / "last_changes")
        self._min_minutes = min_minutes

    def load_crawl(self, playtime_df: DataFrame) -> None:
        self._counted.load_crawl(playtime_df)
        signed_df = self._counted.read().selectExpr(
            "app_id", "playtime_forever AS minutes", "1L AS sign"
        )
        self.table.replace(self._sums(signed_df))

    def merge(self, updates_df: DataFrame, **commit_metadata) -> None:
        """Incrementally update the affected games without scanning their other rows. Idempotent."""
        self._take_in_last_changes()
        self._last_changes.replace(self._counted.changes(updates_df))
        self._take_in_last_changes(**commit_metadata)

    def _take_in_last_changes(self, **commit_metadata) -> None:
        latest_commit = self._last_changes.latest()
        if (
            latest_commit is None
            or self.table.note("changes_version") == latest_commit.version
        ):
            return
        changes_df = self._last_changes.read()
        new_minutes_expr = "if(is_removed, NULL, playtime_forever)"
        self._counted.merge(changes_df)
        signed_df = changes_df.selectExpr(
            "app_id",
            f"stack(2, {new_minutes_expr}, 1L, previous_minutes, -1L) AS (minutes, sign)",
        )
        deltas_df = self._sums(signed_df)
        combined_df = deltas_df.unionByName(self.table.lookup(deltas_df))
        sums_df = combined_df.groupBy("app_id").agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        )
        self.table.merge(
            sums_df, changes_version=latest_commit.version, **commit_metadata
        )

    def read(self) -> DataFrame:
        # Center the sum of squares on the mean's integer part before casting to double, to avoid catastrophic cancellation.
        return (
            self.table.read()
            .where("n_rows > 0")
            .selectExpr("*", "total div n_rows AS whole", "total % n_rows AS rest")
            .withColumn(
                "squares",
                F.expr(
                    "double(total_of_squares - whole * (total + rest)) - pow(rest, 2) / n_rows"
                ),
            )
            .selectExpr(
                "app_id",
                "n_rows",
                "double(total) / n_rows AS mean_minutes",
                "sqrt(try_divide(squares, n_rows - 1)) AS stddev_minutes",
            )
        )

    def _sums(self, signed_df: DataFrame) -> DataFrame:
        return (
            signed_df.where(F.col("minutes") >= self._min_minutes)
            .groupBy("app_id")
            .agg(
                F.expr("sum(sign) AS n_rows"),
                F.expr("sum((sign * minutes)::decimal(38, 0)) AS total"),
                F.expr(
                    "sum((sign * minutes * minutes)::decimal(38, 0)) AS total_of_squares"
                ),
            )
        )


def merge_in_arrival_order(
    target: CurrentPlaytime | RunningGameStats,
    delivery_id: str,
    updates_df: DataFrame,
    n_batches: int,
) -> None:
    """Merge the updates from one delivery (a fixed set of files) in batches ordered by arrival time.

    Each commit records a high-water mark, which is used only to resume the same delivery. Any other
    delivery is merged from the beginning, regardless of its timestamps.
    """

    def arrived_after(epoch_micros: int) -> Column:
        return F.isnotnull("arrived_at") & (
            F.col("arrived_at") > from_microseconds(epoch_micros)
        )

    if target.table.note("delivery") == delivery_id:
        updates_df = updates_df.where(arrived_after(target.table.note("merged_until")))
    remaining_df = updates_df
    for batch_end in compute_batch_bounds(
        updates_df,
        F.zeroifnull(units_since_epoch("MICROSECOND", "arrived_at")),
        n_batches,
    ):
        with scratch_scope(updates_df.sparkSession):
            target.merge(
                remaining_df.where(~arrived_after(batch_end)),
                delivery=delivery_id,
                merged_until=batch_end,
            )
        remaining_df = updates_df.where(arrived_after(batch_end))
