"""Incremental ingest of scraped posts into the archive, safe to stop and rerun.

One run: register newly listed datasets as pending; pick the pending datasets
that were fetched successfully; keep the first occurrence of each post per
subject, minus posts already archived; geocode and localise them; append them
to the archive; publish the US posts with a resolved state to their subject's
input topic; and only then mark the datasets fetched.

Every step is an idempotent write, so a run stopped after any step and run
again appends exactly what one clean run appends:

* registration appends only datasets the log does not have yet;
* the run's new rows are staged once, under a run key derived from the set of
  datasets being processed (unchanged until they are marked), and reused on
  rerun, so archive ids and messages are stable across attempts;
* the archive append anti-joins the staged rows against the archive;
* messages are written under the run's key, where the first whole write stands,
  and quarantined items to a folder of the run that a rerun overwrites;
* datasets are marked fetched last, and never twice;
* a run that was staged but not closed is finished first, under its own key, so
  its messages are published even if new datasets have arrived since.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemood.functions import messages as msg
from statemood.functions.timeparse import DEFAULT_ZONE, to_local_time
from statemood.operators import geo, posts, registry
from statemood.operators.joins import lookup, measured
from statemood.sources import tables
from statemood.sources.storage import is_complete, path_exists, subfolders, write_marker
from statemood.sources.topics import FolderTopics, KafkaTopics

RECOVERY = "lost-"  # starts the keys of runs that recover posts
STEPS = ("register", "stage", "quarantine", "archive", "publish", "mark_done")


def archive_rows(datasets: DataFrame, items: DataFrame, archive: DataFrame, geo_hits: DataFrame,
                 zone: str = DEFAULT_ZONE) -> DataFrame:
    """The archive rows (without ids) of the posts in ``datasets`` that the archive lacks.

    Returns name, tweet_id, the archive's post, author and location columns
    and status 0, plus ``dataset_id`` of the occurrence kept.
    """
    rows = posts.unarchived_posts(items, datasets, archive).select(
        "name", "tweet_id", "dataset_id", to_local_time("created_at_text", zone).alias("created_at"),
        "tweet", "likes", "retweet_count", "user_id", "user_name", "user_screen_name", "user_description",
        to_local_time("user_join_text", zone).alias("user_join_date"), "user_followers_count", "user_location")
    located = geo.geocode(rows, geo.top_geocode_hits(geo_hits))
    return located.withColumn("status", F.lit(0))


def new_archive_rows(scrape_runs: DataFrame, status_log: DataFrame, fetches: DataFrame,
                     items: DataFrame, archive: DataFrame, geo_hits: DataFrame,
                     zone: str = DEFAULT_ZONE) -> DataFrame:
    """The archive rows that one ingest run appends, those of all pending, fetched datasets."""
    todo = registry.datasets_to_process(registry.dataset_catalog(status_log, scrape_runs, fetches))
    return archive_rows(todo, items, archive, geo_hits, zone)


def post_messages(rows: DataFrame, states: DataFrame) -> DataFrame:
    """Messages for US posts with a resolved state, routed to their own subject.

    Columns: topic ('posts.' + subject), key (null), value (JSON text).
    """
    located = geo.resolved_us_posts(
        rows.select("name", "tweet", "country", "state_1", "state_2"), states)
    return located.select(
        msg.subject_topic("name").alias("topic"), F.lit(None).cast("string").alias("key"),
        msg.encode_post_message("tweet", "state", "state_code").alias("value"))


@dataclass
class IngestPaths:
    """Where an ingest job keeps its tables (shared storage, not local disk)."""
    registry: str
    archive: str
    quarantine: str
    staging: str


class IngestJob:
    """One incremental ingest run over landed scraper output.

    ``scrape_runs``, ``fetches``, ``items`` and ``geo_hits`` are the landed
    inputs; the registry log and the archive live at ``paths`` and are read
    afresh by every step. Call ``run()``, or the steps of ``STEPS`` in order.
    Posts of ``forgotten`` authors (a ``user_id`` column) are left out.
    """

    def __init__(self, spark: SparkSession, *, scrape_runs: DataFrame, fetches: DataFrame,
                 items: DataFrame, geo_hits: DataFrame, states: DataFrame,
                 paths: IngestPaths, topics: FolderTopics | KafkaTopics,
                 zone: str = DEFAULT_ZONE, run_key: str | None = None,
                 forgotten: DataFrame | None = None):
        self.spark = spark
        self.scrape_runs = scrape_runs
        self.fetches = fetches
        self.items = items if forgotten is None else posts.without_authors(items, forgotten, "author.id")
        self.geo_hits = geo_hits
        self.states = states
        self.paths = paths
        self.topics = topics
        self.zone = zone
        self._run_key = run_key

    # -- current state -------------------------------------------------------
    def registry_log(self) -> DataFrame:
        return tables.read_registry(self.spark, self.paths.registry)

    def archive(self) -> DataFrame:
        return tables.read_archive(self.spark, self.paths.archive)

    def catalog(self) -> DataFrame:
        return registry.dataset_catalog(self.registry_log(), self.scrape_runs, self.fetches)

    @property
    def run_key(self) -> str:
        """Key of this run: a digest of the set of datasets it processes."""
        if self._run_key is None:
            todo = registry.datasets_to_process(self.catalog())
            digest = todo.agg(
                F.count(F.lit(1)).alias("n"),
                F.sum(F.xxhash64("dataset_id").cast("decimal(38,0)")).alias("h")).first()
            self._run_key = f"{digest['n']}-{digest['h'] or 0}"
        return self._run_key

    def _stage_dir(self, part: str) -> str:
        return f"{self.paths.staging.rstrip('/')}/run={self.run_key}/{part}"

    # -- steps ---------------------------------------------------------------
    def register(self) -> DataFrame:
        """Append listed datasets the registry lacks, as pending; returns them."""
        regs = registry.new_registrations(self.catalog())
        out = self._stage_dir("registrations")
        regs.write.mode("overwrite").parquet(out)
        staged = self.spark.read.parquet(out)
        tables.append_registry(self.spark, self.paths.registry,
                               staged.select("dataset_id", "name", "status"))
        return staged

    def stage(self) -> DataFrame:
        """Compute and keep this run's new archive rows (reused on rerun)."""
        return self._staged(registry.datasets_to_process(self.catalog()))

    def _staged(self, datasets: DataFrame) -> DataFrame:
        rows_dir, sets_dir = self._stage_dir("rows"), self._stage_dir("datasets")
        if not (is_complete(self.spark, rows_dir) and is_complete(self.spark, sets_dir)):
            archive = self.archive()
            rows = archive_rows(datasets, self.items, archive, self.geo_hits, self.zone)
            tables.with_archive_ids(rows, archive).write.mode("overwrite").parquet(rows_dir)
            datasets.select("dataset_id", "name").write.mode("overwrite").parquet(sets_dir)
        return self.staged_rows()

    def staged_rows(self) -> DataFrame:
        return self.spark.read.parquet(self._stage_dir("rows"))

    def staged_datasets(self) -> DataFrame:
        return self.spark.read.parquet(self._stage_dir("datasets"))

    def quarantine(self) -> DataFrame:
        """Write the processed datasets' items that carry no post id; returns them."""
        todo = self.staged_datasets().select("dataset_id")
        bad = posts.quarantined_items(self.items.join(todo, "dataset_id", "left_semi"))
        out = f"{self.paths.quarantine.rstrip('/')}/run={self.run_key}"
        bad.write.mode("overwrite").parquet(out)
        return self.spark.read.parquet(out)

    def append_archive(self) -> None:
        """Append the staged rows that the archive does not hold yet.

        A first attempt finds none of them archived, a later one mostly all, so
        the shorter list of keys picks the rows and their texts stay in place.
        """
        staged, key = self.staged_rows(), ["name", "tweet_id"]
        held, few = measured(self.archive().select(*key).join(staged.select(*key), key, "left_semi"), "archived")
        if few:
            missing = staged.join(F.broadcast(held), key, "left_anti")
        else:
            left = lookup(staged.select(*key).join(held, key, "left_anti"), "unarchived")
            missing = staged.join(left, key, "left_semi")
        tables.append_archive(self.paths.archive, missing)

    def publish(self) -> None:
        """Publish the staged US posts to their subjects' input topics."""
        self.topics.publish(post_messages(self.staged_rows(), self.states),
                            f"ingest-{self.run_key}")

    def mark_done(self) -> None:
        """Mark the processed datasets fetched, unless already marked."""
        done = self.registry_log().where(F.col("status") == registry.FETCHED).select(
            "dataset_id")
        rows = (self.staged_datasets().join(done, "dataset_id", "left_anti")
                .select("dataset_id", "name", F.lit(registry.FETCHED).alias("status")))
        tables.append_registry(self.spark, self.paths.registry, rows)

    def close(self) -> None:
        """Record that every step of the run is done."""
        write_marker(self.spark, self._stage_dir("closed"))

    def open_runs(self) -> list[str]:
        """Keys of runs that staged their rows and then stopped."""
        root = self.paths.staging.rstrip("/")
        runs = [name for name in subfolders(self.spark, root) if name.startswith("run=")]
        return [name.removeprefix("run=") for name in runs
                if is_complete(self.spark, f"{root}/{name}/datasets")
                and not path_exists(self.spark, f"{root}/{name}/closed")]

    def finish_open_runs(self) -> None:
        """Take runs that stopped after staging to their end."""
        own = self._run_key
        for self._run_key in self.open_runs():
            recovery = self._run_key.startswith(RECOVERY)
            for step in ((self.append_archive, self.publish, self.close) if recovery else
                         (self.quarantine, self.append_archive, self.publish, self.mark_done, self.close)):
                step()
        self._run_key = own

    def recover_lost_posts(self, stop_after: str | None = None) -> DataFrame:
        """Archive and publish posts of datasets marked fetched that never reached the archive.

        That happens when a dataset was marked before its posts were stored. The
        registry stays as it is. Returns the recovered rows; a run that stopped
        ('stage' or 'archive' end it early) is finished by the next run of any
        kind, and with nothing lost there are no rows.
        """
        self.finish_open_runs()
        own, self._run_key = self._run_key, RECOVERY + uuid.uuid4().hex[:12]
        try:
            rows = self._staged(registry.archived_datasets(self.registry_log(), self.fetches))
            if stop_after == "stage":
                return rows
            self.append_archive()
            if stop_after == "archive":
                return rows
            self.publish()
            self.close()
            return rows
        finally:
            self._run_key = own

    def run(self, stop_after: str | None = None) -> None:
        """Run the steps in order; ``stop_after`` ends the run early after that step."""
        self.finish_open_runs()
        actions = {"register": self.register, "stage": self.stage,
                   "quarantine": self.quarantine, "archive": self.append_archive,
                   "publish": self.publish, "mark_done": self.mark_done}
        for step in STEPS:
            actions[step]()
            if step == stop_after:
                return
        self.close()
