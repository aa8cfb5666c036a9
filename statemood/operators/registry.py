"""The dataset registry: which scraper datasets are known, pending and fetched.

The registry is an append-only log of ``(seq, dataset_id, name, status)``
rows: a dataset gets a pending (0) row when first listed and a fetched (1)
row once its posts are archived, so its current status is the highest one.
Nothing is ever updated in place, which makes every step replayable.

All registry questions are answered from one aggregate, ``dataset_catalog``,
which folds the registry log, the scraper run listings and the fetch log into
one row per dataset with a single shuffle over this (small) metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PENDING = 0
FETCHED = 1
HTTP_OK = 200

_REGISTRY, _LISTING, _FETCH = 0, 1, 2


def listed_datasets(scrape_runs: DataFrame) -> DataFrame:
    """One row per item of each run listing, in order.

    Columns: poll_id, name, polled_at, item_index, dataset_id, run_status.
    Polls whose call failed (null data) or that list no runs give no rows;
    runs in any state are listed, and repeats are kept.
    """
    items = scrape_runs.where(F.col("data").isNotNull()).select(
        "poll_id", "name", "polled_at",
        F.posexplode(F.col("data.items")).alias("item_index", "item"))
    return items.select(
        "poll_id", "name", "polled_at", F.col("item_index").cast("int").alias("item_index"),
        F.col("item.defaultDatasetId").alias("dataset_id"),
        F.col("item.status").alias("run_status"))


def registry_state(status_log: DataFrame) -> DataFrame:
    """Current registry state per dataset: name, status, first_seq, rows.

    ``name`` is that of the lowest-seq row and ``status`` the highest status.
    """
    return status_log.groupBy("dataset_id").agg(
        F.min_by("name", "seq").alias("name"),
        F.max("status").alias("status"),
        F.min("seq").alias("first_seq"),
        F.count(F.lit(1)).alias("rows"))


def dataset_catalog(status_log: DataFrame, scrape_runs: DataFrame,
                    fetches: DataFrame) -> DataFrame:
    """Everything known about each dataset id, from the three metadata sources.

    Columns: dataset_id; name (the subject: lowest-seq registry name, else the
    name of the earliest poll listing it); registered, listed (booleans);
    status (highest registry status, null when unregistered); first_seq;
    first_listed_at; first_ok_at (time of the first successful fetch).
    """
    null_ts = F.lit(None).cast("timestamp")
    null_long = F.lit(None).cast("bigint")
    null_int = F.lit(None).cast("int")

    def row(src, dataset_id, order_seq, order_at, order_poll, name, status, seq,
            listed_at, ok_at):
        return F.struct(
            F.lit(src).alias("src"), dataset_id.alias("dataset_id"),
            F.struct(F.lit(src).alias("src"), order_seq.alias("seq"), order_at.alias("at"),
                     order_poll.alias("poll"), name.alias("name")).alias("rank"),
            status.alias("status"), seq.alias("seq"),
            listed_at.alias("listed_at"), ok_at.alias("ok_at"))

    reg = status_log.select(row(
        _REGISTRY, F.col("dataset_id"), F.col("seq"), null_ts, null_long, F.col("name"),
        F.col("status"), F.col("seq"), null_ts, null_ts).alias("r"))
    lst = listed_datasets(scrape_runs).where(F.col("dataset_id").isNotNull()).select(row(
        _LISTING, F.col("dataset_id"), null_long, F.col("polled_at"), F.col("poll_id"),
        F.col("name"), null_int, null_long, F.col("polled_at"), null_ts).alias("r"))
    ok = fetches.where(F.col("http_status") == HTTP_OK).select(row(
        _FETCH, F.col("dataset_id"), null_long, null_ts, null_long,
        F.lit(None).cast("string"), null_int, null_long, null_ts,
        F.col("fetched_at")).alias("r"))
    rows = reg.unionByName(lst).unionByName(ok).select("r.*")
    src = F.col("src")
    agg = rows.groupBy("dataset_id").agg(
        F.min(F.when(src != _FETCH, F.col("rank"))).alias("rank"),
        F.max(src == _REGISTRY).alias("registered"),
        F.max(src == _LISTING).alias("listed"),
        F.max("status").alias("status"),
        F.min("seq").alias("first_seq"),
        F.min("listed_at").alias("first_listed_at"),
        F.min("ok_at").alias("first_ok_at"))
    return agg.select(
        "dataset_id", F.col("rank.name").alias("name"), "registered", "listed", "status",
        "first_seq", "first_listed_at", "first_ok_at")


def is_pending(catalog_status: str = "status", registered: str = "registered",
               listed: str = "listed"):
    """Pending: highest registry status 0, or listed and not yet registered."""
    return ((F.col(registered) & (F.col(catalog_status) == PENDING))
            | (F.col(listed) & ~F.col(registered)))


def pending_datasets(status_log: DataFrame) -> DataFrame:
    """Registered datasets whose highest status is still pending."""
    return (registry_state(status_log).where(F.col("status") == PENDING)
            .select("dataset_id", "name", "first_seq"))


def new_registrations(catalog: DataFrame) -> DataFrame:
    """Listed datasets absent from the registry, as pending registry rows."""
    return (catalog.where(F.col("listed") & ~F.col("registered"))
            .select("dataset_id", "name", F.lit(PENDING).alias("status"),
                    "first_listed_at"))


def datasets_to_process(catalog: DataFrame) -> DataFrame:
    """Pending datasets with a successful fetch: dataset_id, name, first_ok_at."""
    return (catalog.where(is_pending() & F.col("first_ok_at").isNotNull())
            .select("dataset_id", "name", "first_ok_at"))


def done_rows(catalog: DataFrame) -> DataFrame:
    """Status rows marking processed datasets fetched; failed fetches stay pending."""
    return datasets_to_process(catalog).select(
        "dataset_id", "name", F.lit(FETCHED).alias("status"))


def registry_after_ingest(catalog: DataFrame) -> DataFrame:
    """Current status of every known dataset once an ingest run completes."""
    fetched = (F.col("status") == FETCHED) | F.col("first_ok_at").isNotNull()
    return (catalog.where(F.col("registered") | F.col("listed"))
            .select("dataset_id", "name",
                    F.when(fetched, F.lit(FETCHED)).otherwise(F.lit(PENDING)).alias("status")))


def fetched_datasets(catalog: DataFrame) -> DataFrame:
    """Datasets with at least one successful fetch: dataset_id, name, first_ok_at."""
    return catalog.where(F.col("first_ok_at").isNotNull() & F.col("name").isNotNull()).select(
        "dataset_id", "name", "first_ok_at")


def archived_datasets(status_log: DataFrame, fetches: DataFrame) -> DataFrame:
    """Datasets marked fetched that were fetched successfully: dataset_id, name, first_ok_at."""
    done = registry_state(status_log).where(F.col("status") == FETCHED).select("dataset_id", "name")
    ok = fetches.where(F.col("http_status") == HTTP_OK).groupBy("dataset_id").agg(
        F.min("fetched_at").alias("first_ok_at"))
    return done.join(ok, "dataset_id")
