"""Streaming jobs that serve page requests and attribute play sessions to recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.defaults import FOLLOW_UP_DAYS, N_USER_BUCKETS
from playshelf.functions.times import units_since_epoch
from playshelf.operators import shelves
from playshelf.operators.charts import filter_valid_sessions
from playshelf.operators.interactions import USER_GAME_KEY, prefilter_by_users
from playshelf.operators.model import FactorModel
from playshelf.operators.ranking import explode_with_position
from playshelf.operators.timeline import played_showings
from playshelf.plans.inputs import SHELF_TABLES, Inputs
from playshelf.sources.requests import invalid_requests, get_valid_requests
from playshelf.storage.folders import Folder
from playshelf.storage.runs import digest, resumable_folder
from playshelf.storage.scratch import stage
from playshelf.storage.tables import KeyedTable, Table, hash_bucket
from playshelf.streaming.runner import append_once, run_stream


class _ServingLookups:
    """Library and catalog lookup tables, parsed once at stream startup."""

    def __init__(self, inputs: Inputs):
        self.catalog = stage(inputs.catalog())
        self._libraries = stage(inputs.libraries())

    def personal_shelves(self, users: DataFrame, model: FactorModel) -> DataFrame:
        """Return (user_id, app_ids) per user; `app_ids` may be empty. `users` must be distinct and staged."""
        shelf_rows = shelves.personal_shelves(
            users, model, prefilter_by_users(self._libraries, users), self.catalog
        )
        user_shelves = shelf_rows.groupBy("user_id").agg(
            shelves.collect_ordered_app_ids().alias("app_ids")
        )
        return users.join(user_shelves, "user_id", "left").withColumn(
            "app_ids", F.coalesce("app_ids", F.array())
        )


class _ShelfStore:
    """Cache of personal shelves, computed on each user's first request and partitioned by user bucket."""

    def __init__(
        self,
        folder: Folder,
        lookups: _ServingLookups,
        model: FactorModel,
        n_buckets: int,
    ):
        self._table = Table(folder, partition_by=["bucket"])
        self._storefront = lookups
        self._model = model
        self.n_buckets = self._table.note("n_buckets", n_buckets)
        self.bucket = hash_bucket("user_id", self.n_buckets)

    def add(self, users: DataFrame, buckets: set[int], batch_id: int) -> None:
        """Compute and store shelves for uncached users. `users` must be distinct, staged and within `buckets`."""
        if self._table.exists():
            users = stage(
                users.join(
                    prefilter_by_users(self.read(buckets), users),
                    "user_id",
                    "left_anti",
                )
            )
        user_shelves = self._storefront.personal_shelves(users, self._model)
        append_once(
            self._table,
            user_shelves.withColumn("bucket", self.bucket),
            batch_id,
            n_buckets=self.n_buckets,
        )

    def read(self, buckets: set[int]) -> DataFrame:
        """Read (user_id, app_ids) from the given bucket partitions."""
        return self._table.read().where(F.col("bucket").isin(buckets)).drop("bucket")


class PageServer:
    """Serves micro-batches of page requests.

    Returning users get their cached shelf. To avoid stale responses, a new cache is used when the
    model changes, or when the libraries or game details differ after a restart.
    """

    def __init__(self, inputs: Inputs, out: Folder, n_buckets: int = N_USER_BUCKETS):
        self.answers = Table(out / "answers")
        self._invalid = Table(out / "invalid_requests")
        self._stores = out / "shelves"
        self._n_buckets = n_buckets
        self._inputs_id = inputs.fingerprint(
            [name for name in SHELF_TABLES if name != "page_requests"]
        )
        self._storefront = _ServingLookups(inputs)
        popular = shelves.build_popular_shelf(inputs.chart(), self._storefront.catalog)
        [self._popular] = popular.agg(shelves.collect_ordered_app_ids()).first()

    def answer(
        self, requests: DataFrame, batch_id: int, model: FactorModel, **model_labels
    ) -> None:
        """Write both shelves for each valid request. `model_labels` identify the model and are added as columns."""
        valid_requests = get_valid_requests(requests, model.id_offset)
        store = _ShelfStore(
            self._stores / digest(self._inputs_id, model_labels),
            self._storefront,
            model,
            self._n_buckets,
        )
        users = stage(valid_requests.select("user_id").distinct())
        buckets = set(users.agg(F.collect_set(store.bucket)).first()[0])
        store.add(users, buckets, batch_id)
        responses = valid_requests.join(
            prefilter_by_users(store.read(buckets), users), "user_id", "left"
        ).select(
            "request_id",
            "user_id",
            *(F.lit(value).alias(name) for name, value in model_labels.items()),
            F.coalesce("app_ids", F.array()).alias("personal"),
            F.lit(self._popular).cast("array<bigint>").alias("popular"),
        )
        append_once(
            self._invalid, invalid_requests(requests, model.id_offset), batch_id
        )
        append_once(self.answers, responses, batch_id)


class HitMatcher:
    """Matches requests to play sessions across micro-batches, regardless of arrival order.

    A stream-stream join would pair every request of a heavy user with every one of their sessions.
    Instead, each request, session and personal shelf is stored once, and each batch recomputes hits
    for the user-game pairs it affects. Events are partitioned by `cell` (one week and one user bucket),
    so a batch reads only its own partitions and those of the previous and next week.
    """

    def __init__(self, inputs: Inputs, out: Folder, n_buckets: int = N_USER_BUCKETS):
        self.hits = KeyedTable(out / "hits", ["request_id", "app_id"])
        self._shelves = _ShelfStore(
            out / "shelves", _ServingLookups(inputs), inputs.deployed_model(), n_buckets
        )
        self._requests = Table(out / "requests", partition_by=["cell"])
        self._sessions = Table(out / "sessions", partition_by=["cell"])
        self._n_buckets = self._shelves.n_buckets

    def match(self, events: DataFrame, batch_id: int) -> None:
        week = F.floor(
            units_since_epoch("DAY", F.coalesce("requested_at", "started_at"))
            / FOLLOW_UP_DAYS
        )
        events = events.withColumn(
            "cell", week * self._n_buckets + self._shelves.bucket
        )
        requests = events.where("request_id IS NOT NULL").select(
            "request_id", "user_id", "requested_at", "cell"
        )
        sessions = events.where("session_id IS NOT NULL").select(
            *USER_GAME_KEY, "started_at", "minutes_played", "cell"
        )
        # Collect the partitions whose requests may have new hits. Their count is bounded by weeks * buckets.
        cells = events.select("cell").union(
            sessions.select(F.col("cell") - self._n_buckets)
        )
        request_cells = set(cells.agg(F.collect_set("cell")).first()[0])
        buckets = {cell % self._n_buckets for cell in request_cells}

        users = stage(requests.select("user_id").distinct())
        self._shelves.add(users, buckets, batch_id)
        append_once(self._requests, requests, batch_id)
        append_once(self._sessions, sessions, batch_id)

        stored_sessions = self._sessions.read().where(
            F.col("cell").isin(
                request_cells | {cell + self._n_buckets for cell in request_cells}
            )
        )
        shelf_rows = explode_with_position(
            self._shelves.read(buckets), "app_ids", "app_id", keep=["user_id"]
        )
        played_in_batch = shelf_rows.join(
            sessions.select(*USER_GAME_KEY).distinct(), USER_GAME_KEY, "left_semi"
        )
        affected_pairs = (
            shelf_rows.join(users, "user_id", "left_semi")
            .unionByName(played_in_batch)
            .distinct()
        )
        affected_pairs = stage(
            affected_pairs.join(
                stored_sessions.select(*USER_GAME_KEY).distinct(),
                USER_GAME_KEY,
                "left_semi",
            )
        )
        impressions = (
            self._requests.read()
            .where(F.col("cell").isin(request_cells))
            .drop("cell")
            .join(affected_pairs, "user_id")
        )
        hits = played_showings(impressions, stored_sessions, among=affected_pairs)
        self.hits.merge(
            hits.select(
                "request_id", "app_id", "user_id", "pos", "n_sessions", "total_minutes"
            )
        )


def stream_recommendation_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    model_dir: str | None = None,
    n_buckets: int = N_USER_BUCKETS,
) -> DataFrame:
    """Serve the personal and popular shelves exactly once for each incoming page request."""
    inputs = Inputs(spark, data_dir, model_dir)
    fingerprint = inputs.fingerprint([*SHELF_TABLES, "chart_responses"])
    with resumable_folder(
        spark, "stream_recommendation_feed", fingerprint, output_dir
    ) as out:
        server = PageServer(inputs, out, n_buckets)
        model = inputs.deployed_model()
        requests = inputs.stream("page_requests").dropDuplicates(["request_id"])
        run_stream(
            requests,
            out,
            lambda batch_df, batch_id: server.answer(batch_df, batch_id, model),
            interval,
        )
    return server.answers.read()


def stream_recommendation_hits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    n_buckets: int = N_USER_BUCKETS,
    model_dir: str | None = None,
) -> DataFrame:
    """Match requests with play sessions to find the recommended games that were played within a week."""
    inputs = Inputs(spark, data_dir, model_dir)
    fingerprint = inputs.fingerprint([*SHELF_TABLES, "play_sessions"])
    requests = get_valid_requests(inputs.stream("page_requests"), inputs.id_offset)
    sessions = filter_valid_sessions(inputs.stream("play_sessions"))
    events = requests.unionByName(sessions, allowMissingColumns=True).dropDuplicates(
        ["request_id", "session_id"]
    )
    with resumable_folder(
        spark, "stream_recommendation_hits", fingerprint, output_dir
    ) as out:
        matcher = HitMatcher(inputs, out, n_buckets)
        run_stream(events, out, matcher.match, interval)
    return matcher.hits.read()
