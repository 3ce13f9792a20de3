"""Jobs that write: layered model publishing, refreshes, migration, export, schema changes.

A *warehouse* is a folder that holds one sub-folder per namespace (``RAW``,
``STAGING``, ``INTERMEDIATE``, ``MARTS``).  Each namespace is a catalog
database located there.  Every table is written as an external table at
``<warehouse>/<NAMESPACE>/<table>`` or, once replaced, in a version folder, so
its files belong to the warehouse and not to the catalog: :func:`open_warehouse`
can point the namespaces at another warehouse (unregistering, never deleting,
what they held) and registers the tables it finds, so tables survive the
session.  Jobs that replace several tables do so in one release: a run that
stops half-way leaves the complete old state (see ``releases``).

Layers follow the usual split: staging models are views (no storage, always
current), intermediate and mart models are tables (written once per build and
read back by the next layer, which also cuts the lineage between layers).
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.functions.text import canonical_place
from sojourn.operators import quality as Q
from sojourn.operators.dealing import dealt
from sojourn.plans import intermediate as I
from sojourn.plans import loaders as L
from sojourn.plans import marts as M
from sojourn.plans import monitoring
from sojourn.plans import releases as R
from sojourn.plans import staging as S
from sojourn.plans import validation as V
from sojourn.session import checkpoint_dir, scratch_path
from sojourn.sources import payloads as P
from sojourn.sources.tables import (HISTORY_TABLES, MODEL_INPUTS, RAW_SCHEMAS, SNAPSHOT_TABLES,
                                    read_table, table_path)

RAW, STAGING, INTERMEDIATE, MARTS = "RAW", "STAGING", "INTERMEDIATE", "MARTS"
LAYERS = [RAW, STAGING, INTERMEDIATE, MARTS]
#: Property of the databases that this library created; only those are pointed at another folder.
OWNED = "sojourn.warehouse"


def namespace(layer: str) -> str:
    """Namespace of a model layer: the upper-cased layer name."""
    return layer.upper()


def _plain(uri: str) -> str:
    for prefix in ("file://", "file:"):
        if uri.startswith(prefix):
            uri = uri[len(prefix):]
    return uri.rstrip("/")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def open_warehouse(spark: SparkSession, warehouse: str, layers: list[str] = LAYERS) -> None:
    """Point the layer namespaces at ``warehouse`` and register the tables stored there.

    A namespace that points at another warehouse is re-pointed: its views and
    external tables are unregistered (their files stay where they are).  A
    managed table there would be deleted by unregistering, so it stops the
    switch with an error instead.
    """
    for layer in layers:
        open_namespace(spark, namespace(layer), os.path.join(warehouse, namespace(layer)))


def open_namespace(spark: SparkSession, db: str, location: str) -> None:
    """Point catalog database ``db`` at ``location`` and register the tables stored there."""
    if spark.catalog.databaseExists(db):
        current = spark.catalog.getDatabase(db).locationUri
        if _plain(current) != _plain(location):
            if OWNED not in str(spark.sql(f"DESCRIBE DATABASE EXTENDED {db}").collect()):
                raise RuntimeError(f"database {db} was not created by this library; not re-pointing it")
            tables = spark.catalog.listTables(db)
            managed = [t.name for t in tables if t.tableType == "MANAGED"]
            if managed:
                raise RuntimeError(f"{db} holds managed tables {managed}; not re-pointing it")
            for t in tables:
                kind = "VIEW" if t.tableType == "VIEW" else "TABLE"
                spark.sql(f"DROP {kind} IF EXISTS {db}.{t.name}")
            spark.sql(f"ALTER DATABASE {db} SET LOCATION '{location}'")
    else:
        spark.sql(f"CREATE DATABASE {db} LOCATION '{location}' WITH DBPROPERTIES ('{OWNED}'='true')")
    _register_stored(spark, db, location)


def _point(spark: SparkSession, name: str, folder: str, schema=None) -> None:
    """Let the catalog's external table ``name`` stand for ``folder``; no files are touched."""
    if table_exists(spark, name):
        if spark.catalog.getTable(name).tableType == "MANAGED":
            raise RuntimeError(f"{name} is a managed table; not replacing it")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=folder, source="parquet", schema=schema)


def _register_stored(spark: SparkSession, db: str, location: str) -> None:
    warehouse = os.path.dirname(_plain(location))
    versions = os.path.join(warehouse, R.VERSIONS)
    current = {name: folder for name, folder in R.visible_folders(spark, warehouse).items()
               if name.startswith(f"{db}.")}
    for t in spark.catalog.listTables(db):
        name = f"{db}.{t.name}"
        listed = next((x for x in current if x.lower() == name.lower()), name)
        if t.tableType == "EXTERNAL" and listed not in current and versions in _table_path_of(spark, name):
            spark.sql(f"DROP TABLE {name}")  # from a release that did not end
    for name, folder in current.items():
        # Tables that were pointed at other folders on purpose stay there.
        if not table_exists(spark, name) or (
                versions in (now := _table_path_of(spark, name)) and now != _plain(folder)):
            _point(spark, name, folder)
    path, fs = _hadoop_fs(spark, location)
    if not fs.exists(path):
        return
    known = {t.name.lower() for t in spark.catalog.listTables(db)}
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and not name.startswith(("_", ".")) and name.lower() not in known:
            spark.sql(f"CREATE TABLE {db}.`{name}` USING parquet "
                      f"LOCATION '{status.getPath().toString()}'")


def table_location(spark: SparkSession, name: str) -> str:
    """Storage folder of table ``<NAMESPACE>.<table>`` inside its warehouse."""
    db, table = name.split(".")
    return os.path.join(_plain(spark.catalog.getDatabase(db).locationUri), table)


def save_table(df: DataFrame, name: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as the external table ``name`` of its warehouse and read it back.

    Overwriting writes a new version, which replaces the old one only when it is complete.
    """
    spark = df.sparkSession
    if mode == "overwrite":
        warehouse = os.path.dirname(os.path.dirname(table_location(spark, name)))
        folder = R.new_folder(warehouse, name)
        df.write.parquet(folder)
        _point(spark, name, folder, df.schema)
        R.written(spark, warehouse, name, folder)
        return spark.table(name)
    writer = df.write.mode(mode).format("parquet")
    if not table_exists(spark, name):
        writer = writer.option("path", table_location(spark, name))
    writer.saveAsTable(name)
    return spark.table(name)


@contextmanager
def replacing_tables(spark: SparkSession, warehouse: str) -> Iterator[None]:
    """Replace tables of the warehouse together: all at the end, or none after an error."""
    try:
        with R.release(spark, _plain(warehouse)):
            yield
    except BaseException:
        for layer in LAYERS:
            if spark.catalog.databaseExists(namespace(layer)):
                _register_stored(spark, namespace(layer), os.path.join(_plain(warehouse), namespace(layer)))
        raise


def _table_path_of(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r[0] == "Location":
            return _plain(r[1])
    return ""


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def register_raw_folder(spark: SparkSession, folder: str, warehouse: str,
                        tables: list[str] = MODEL_INPUTS) -> None:
    """Expose the Parquet tables of ``folder`` as external ``RAW`` tables (no copy)."""
    open_warehouse(spark, warehouse, [RAW])
    for t in tables:
        if table_exists(spark, f"{RAW}.{t}"):
            if spark.catalog.getTable(f"{RAW}.{t}").tableType == "MANAGED":
                raise RuntimeError(f"{RAW}.{t} is a managed table; not replacing it")
            spark.sql(f"DROP TABLE {RAW}.{t}")
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RAW_SCHEMAS[t].fields)
        spark.sql(f"CREATE TABLE {RAW}.{t} ({cols}) USING parquet "
                  f"LOCATION '{table_path(folder, t)}'")


# -- staging views -----------------------------------------------------------

def staging_view_sql() -> dict[str, str]:
    """View text of every staging model, reading the ``RAW`` namespace."""
    views = {name: f"SELECT {', '.join(cols)} FROM {RAW}.{table}"
             for name, (table, cols) in S.PROJECTION_MODELS.items()}
    views["stg_monthly_flight"] = S.gap_filled_sql(f"{RAW}.monthly_flight", ["price_range"])
    views["stg_monthly_hotel"] = S.gap_filled_sql(f"{RAW}.monthly_hotel", [])
    return views


def publish_staging(spark: SparkSession, warehouse: str) -> None:
    open_warehouse(spark, warehouse, [STAGING])
    for name, sql in staging_view_sql().items():
        spark.sql(f"CREATE OR REPLACE VIEW {STAGING}.{name} AS {sql}")


_save = save_table


@dataclass
class BuildResult:
    mart_best_time: DataFrame
    mart_hist_flight: DataFrame
    report: DataFrame
    failed: list[tuple[str, int]]


def build_models(spark: SparkSession, warehouse: str) -> BuildResult:
    """Rebuild every model from the ``RAW`` namespace and run the quality gate.

    Staging models become views in ``STAGING``; the spine and intermediate
    prices become tables in ``INTERMEDIATE``; both marts and the check report
    become tables in ``MARTS``.  Each table is read back from storage by the
    next layer.  Failed checks are returned (and stored in the report); the
    marts stay published either way.  All tables are replaced together.
    """
    open_warehouse(spark, warehouse)
    with replacing_tables(spark, warehouse):
        return _build_models(spark, warehouse)


def _build_models(spark: SparkSession, warehouse: str) -> BuildResult:
    publish_staging(spark, warehouse)
    raw = {t: spark.table(f"{RAW}.{t}") for t in MODEL_INPUTS if table_exists(spark, f"{RAW}.{t}")}
    spine = _save(I.month_spine(raw["monthly_weather"]), f"{INTERMEDIATE}.month_spine")
    flight, hotel, hist = _save_all([
        (I.int_monthly_flight(spine, S.stg_monthly_flight(raw["monthly_flight"])),
         f"{INTERMEDIATE}.int_monthly_flight"),
        (I.int_monthly_hotel(spine, S.stg_monthly_hotel(raw["monthly_hotel"])),
         f"{INTERMEDIATE}.int_monthly_hotel"),
        (M.sort_output(M.mart_hist_flight(raw["hist_flight"]), "location", "fetch_date"),
         f"{MARTS}.mart_hist_flight"),
    ])
    best = _save(M.sort_output(
        M.mart_best_time_from_models(flight, S.stg_monthly_weather(raw["monthly_weather"]), hotel),
        "location", "months", each_file=True), f"{MARTS}.mart_best_time")
    report = _save(Q.quality_report(best, hist), f"{MARTS}.quality_report")
    return BuildResult(best, hist, report, Q.failed_checks(report))


def _save_all(models: list[tuple[DataFrame, str]]) -> list[DataFrame]:
    """Write independent models as concurrent Spark jobs (they share the cluster)."""
    with ThreadPoolExecutor(max_workers=len(models)) as pool:
        return list(pool.map(lambda m: _save(*m), models))


def build_marts(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Transform step alone: raw Parquet tables in ``folder`` to published models.

    Returns the best-time mart as stored in ``MARTS``.
    """
    warehouse = warehouse or scratch_path(spark, "warehouse")
    register_raw_folder(spark, folder, warehouse)
    return build_models(spark, warehouse).mart_best_time


# -- full load from landed responses ------------------------------------------

@dataclass
class RefreshResult:
    mart_best_time: DataFrame
    report: DataFrame
    quarantine: DataFrame
    failed: list[tuple[str, int]]

    @property
    def ok(self) -> bool:
        return not self.failed


def refresh_from_responses(spark: SparkSession, responses: DataFrame,
                           warehouse: str) -> RefreshResult:
    """Full load: responses to replaced snapshot tables, models, marts and the gate.

    Rejected responses go to ``RAW.quarantine`` with a reason and never stop
    the others.  The six snapshot tables are replaced, together with the models
    built from them; the fare history is left as it is (an empty one is created
    if the warehouse has none).
    """
    open_warehouse(spark, warehouse)
    with replacing_tables(spark, warehouse):
        result = _refresh(spark, responses, warehouse)
    log_run(spark, "refresh", result.failed)
    return result


LOADERS = {
    "weather": L.load_hourly_weather,
    "flight": L.load_flight_offers,
    "hotel": L.load_hotel_offers,
    "monthly_weather": L.load_monthly_weather,
    "monthly_flight": L.load_monthly_flight,
    "monthly_hotel": L.load_monthly_hotel,
}


def _stored_by_kind(spark: SparkSession, responses: DataFrame) -> DataFrame:
    """The responses stored by kind, so each loader reads only its own."""
    landed = scratch_path(spark, "responses")
    responses.write.partitionBy("kind").parquet(landed)
    return spark.read.schema(RAW_SCHEMAS["responses"]).parquet(landed)


def _refresh(spark: SparkSession, responses: DataFrame, warehouse: str) -> RefreshResult:
    responses = _stored_by_kind(spark, responses)
    quarantine = _save(L.quarantine_bad_payloads(responses), f"{RAW}.quarantine")
    for name, load in LOADERS.items():
        _save(load(responses).select(*RAW_SCHEMAS[name].fieldNames()), f"{RAW}.{name}")
    for name in HISTORY_TABLES:
        if not table_exists(spark, f"{RAW}.{name}"):
            save_table(spark.createDataFrame([], RAW_SCHEMAS[name]), f"{RAW}.{name}", "append")
    built = build_models(spark, warehouse)
    return RefreshResult(built.mart_best_time, built.report, quarantine, built.failed)


def log_run(spark: SparkSession, job: str, failed: list[tuple[str, int]]) -> None:
    """Append the run's outcome to ``MARTS.run_log``: failed when any check has violations."""
    save_table(Q.run_outcome(spark, job, failed), f"{MARTS}.run_log", "append")


def refresh_best_time(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Full load over ``folder``'s responses; returns the published best-time mart."""
    warehouse = warehouse or scratch_path(spark, "warehouse")
    return refresh_from_responses(spark, read_table(spark, folder, "responses"),
                                  warehouse).mart_best_time


# -- single loads ---------------------------------------------------------------

def _append_load(spark: SparkSession, folder: str, warehouse: str | None, table: str,
                 load: Callable[[DataFrame], DataFrame], quarantined: str | None = None) -> DataFrame:
    """Append what ``load`` makes of the responses to a raw table, and return the appended rows.

    Unusable responses of kind ``quarantined`` are appended to ``RAW.quarantine`` with a reason.
    """
    open_warehouse(spark, warehouse or scratch_path(spark, "warehouse"), [RAW])
    responses = read_table(spark, folder, "responses")
    if quarantined:
        rejected = L.quarantine_bad_payloads(responses.where(F.col("kind") == quarantined))
        save_table(rejected, f"{RAW}.quarantine", "append")
    checkpoint_dir(spark)
    run = load(responses).checkpoint(eager=True)  # the appended rows, computed once
    save_table(run, f"{RAW}.{table}", "append")
    return run


def load_flight_offers(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    return _append_load(spark, folder, warehouse, "flight", L.load_flight_offers, P.FLIGHT_OFFERS)


def load_hotel_offers(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    return _append_load(spark, folder, warehouse, "hotel", L.load_hotel_offers, P.HOTEL_OFFERS)


def load_hourly_weather(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    return _append_load(spark, folder, warehouse, "weather", L.load_hourly_weather, P.HOURLY_WEATHER)


def load_monthly_weather(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    return _append_load(spark, folder, warehouse, "monthly_weather", L.load_monthly_weather,
                        P.DAILY_WEATHER)


def load_monthly_flight(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    return _append_load(spark, folder, warehouse, "monthly_flight", L.load_monthly_flight)


def load_monthly_hotel(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    return _append_load(spark, folder, warehouse, "monthly_hotel", L.load_monthly_hotel)


def fare_snapshot_run(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    return _append_load(spark, folder, warehouse, "hist_flight", L.fare_snapshot_run)


def quarantine_bad_payloads(spark: SparkSession, folder: str,
                            warehouse: str | None = None) -> DataFrame:
    """Append every unusable response to ``RAW.quarantine`` with a reason; returns those rows."""
    return _append_load(spark, folder, warehouse, "quarantine", L.quarantine_bad_payloads)


def validate_before_load(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Append the valid rows of all responses to the raw tables, and the others to ``RAW.rejects``.

    Unusable responses go to ``RAW.quarantine``.  Returns, per response, table, column and rule, how
    many of this run's rows break it.
    """
    open_warehouse(spark, warehouse or scratch_path(spark, "warehouse"), [RAW])
    responses = _stored_by_kind(spark, read_table(spark, folder, "responses"))
    save_table(L.quarantine_bad_payloads(responses), f"{RAW}.quarantine", "append")
    rejected = []
    for name, load in LOADERS.items():
        stored = scratch_path(spark, f"checked-{name}")
        V.with_broken_rules(load(responses, "response_id"), name).write.parquet(stored)
        checked = spark.read.parquet(stored)
        valid = checked.where(F.size("broken") == 0).select(*RAW_SCHEMAS[name].fieldNames())
        save_table(valid, f"{RAW}.{name}", "append")
        rejected.append(V.rejected_rows(checked, name))
    run = reduce(DataFrame.unionByName, rejected)
    save_table(run, f"{RAW}.rejects", "append")
    return V.broken_rules(run)


def unanswered_requests(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Replace ``RAW.unanswered_requests``, the list of requests to call again, and return it."""
    open_warehouse(spark, warehouse or scratch_path(spark, "warehouse"), [RAW])
    requests = monitoring.unanswered_requests(read_table(spark, folder, "responses"),
                                              read_table(spark, folder, "destinations"))
    return save_table(requests, f"{RAW}.unanswered_requests")


def quality_gate(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Check both marts and store the report; a run with any violation is logged as failed."""
    open_warehouse(spark, warehouse or scratch_path(spark, "warehouse"), [MARTS])
    best = M.mart_best_time(*[read_table(spark, folder, t) for t in
                              ("monthly_weather", "monthly_flight", "monthly_hotel")])
    hist = M.mart_hist_flight(read_table(spark, folder, "hist_flight"))
    report = _save(Q.quality_report(best, hist), f"{MARTS}.quality_report")
    log_run(spark, "quality_gate", Q.failed_checks(report))
    return report


# -- standalone scoring --------------------------------------------------------

def best_time_standalone(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Responses to monthly rows to the neutral score, appended to ``RAW.best_time``.

    Returns the rows this run appended.
    """
    warehouse = warehouse or scratch_path(spark, "warehouse")
    open_warehouse(spark, warehouse, [RAW])
    responses = read_table(spark, folder, "responses")
    _save(L.quarantine_bad_payloads(responses), f"{RAW}.quarantine")
    monthly = M.materialize(L.load_monthly_weather(responses), L.load_monthly_flight(responses),
                            L.load_monthly_hotel(responses))
    run = M.stored_best_time_neutral(*monthly)
    save_table(run, f"{RAW}.best_time", "append")
    return run


# -- full refresh, migration, export, schema evolution -------------------------

REFRESH_TABLES = ["weather", "flight", "hotel", "monthly_weather", "monthly_flight",
                  "monthly_hotel", "best_time", "hist_flight"]


def full_refresh(spark: SparkSession, warehouse: str) -> DataFrame:
    """Empty the snapshot tables in ``RAW`` (schemas kept), leave the fare history.

    Returns (table_name, rows_before, rows_after) for each table that exists.
    """
    open_warehouse(spark, warehouse, [RAW])
    report = []
    with replacing_tables(spark, warehouse):
        for name in REFRESH_TABLES:
            qualified = f"{RAW}.{name}"
            if not table_exists(spark, qualified):
                continue
            table = spark.table(qualified)
            before = table.count()
            if name in SNAPSHOT_TABLES:
                table = save_table(spark.createDataFrame([], table.schema), qualified)
            report.append((name, before, table.count()))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_after bigint")


MIGRATED_TABLES = ["weather", "flight", "hotel", "monthly_weather", "monthly_flight",
                   "monthly_hotel", "hist_flight"]


def migrate_tables(spark: SparkSession, folder: str, target: str | None = None,
                   tables: list[str] = MIGRATED_TABLES, database: str = "MIGRATED") -> DataFrame:
    """Copy raw tables into a second catalog with lower-cased table and column names.

    Empty tables are skipped; a table that cannot be read or written is
    reported as failed and the others continue.  Rows are appended, so a
    rerun appends again.  Returns (table_name, status, rows_copied).
    """
    target = target or scratch_path(spark, "migrated")
    open_namespace(spark, database, target)
    report = []
    for name in tables:
        lower = name.lower()
        try:
            df = read_table(spark, folder, name)
            rows = df.count()
            if rows == 0:
                report.append((lower, "skipped", 0))
                continue
            renamed = df.toDF(*[c.lower() for c in df.columns])
            save_table(renamed, f"{database}.{lower}", "append")
            report.append((lower, "copied", rows))
        except Exception:  # one failed table must not stop the others
            report.append((lower, "failed", 0))
    return spark.createDataFrame(report, "table_name string, status string, rows_copied bigint")


def respelled(table: DataFrame, destinations: DataFrame) -> DataFrame:
    """``table`` with ``_known`` and ``_listed``: the one listed spelling its location stands for.

    Spellings are alike when they differ in outer white space and case only.  ``_listed`` is NULL
    where no destination or several fit.
    """
    names = destinations.where("location IS NOT NULL").select("location").distinct()
    alike = names.groupBy(canonical_place("location").alias("_key")).agg(
        F.min("location").alias("_listed"), F.count(F.lit(1)).alias("_n"))
    known = names.withColumn("_known", F.lit(True))
    return (table.join(known, "location", "left").withColumn("_key", canonical_place("location"))
            .join(alike.where("_n = 1").drop("_n"), "_key", "left").drop("_key")
            .withColumn("_known", F.coalesce("_known", F.lit(False))))


#: Rows that one call loaded for a destination; equal rows are of the same call.
LOAD = ["location", "fetched_at"]


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` read back from a scratch folder, so Spark plans with its true size."""
    folder = scratch_path(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def repair_raw_tables(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Write the raw tables with destinations spelled as listed and repeated rows removed.

    Fare histories keep repeated rows, as two offers of one call may cost the same.  Returns, per
    table, its rows before and after, the respelled rows and those whose destination is unknown.
    Each spelling is looked up once, not for every row, and rows of one load go to their task together,
    where they compress well.
    """
    open_warehouse(spark, warehouse or scratch_path(spark, "warehouse"), [RAW])
    destinations = read_table(spark, folder, "destinations")
    tables = {name: read_table(spark, folder, name) for name in MODEL_INPUTS}
    used = reduce(DataFrame.unionByName, [
        table.select("location", F.lit(name).alias("_table")) for name, table in tables.items()])
    spellings = _stored(respelled(used.groupBy("_table", "location").agg(
        F.count(F.lit(1)).alias("_rows")), destinations), "spellings")
    stray, listed = ~F.col("_known"), F.col("_listed").isNotNull()
    counts = {name: found for name, *found in spellings.groupBy("_table").agg(F.sum("_rows"), *[
        F.sum(F.when(rows, F.col("_rows")).otherwise(0)) for rows in (stray & listed, stray & ~listed)]).collect()}
    changes = _stored(spellings.where(stray & listed).select("location", "_listed").distinct(), "respelled")
    report = []
    for name, table in tables.items():
        before, changed, unknown = counts.get(name, (0, 0, 0))
        repaired = (table.join(changes, "location", "left")
                    .withColumn("location", F.coalesce("_listed", "location")).select(table.columns))
        if name not in HISTORY_TABLES:
            repaired = dealt(repaired, LOAD, before).distinct()
        after = save_table(repaired, f"{RAW}.{name}").count()
        report.append((name, before, changed, unknown, after))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, respelled bigint, "
                                         "unknown bigint, rows_after bigint")


ORDERS_SCHEMA = ("o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
                 "o_orderdate timestamp_ntz, o_orderpriority string")
EXPORT_ROWS = 50


def export_orders_csv(spark: SparkSession, folder: str, out_dir: str | None = None,
                      run_date: _dt.date | str | None = None) -> DataFrame:
    """Write 50 order rows as headerless CSV to ``get_orders_<yyyyMMdd>.txt``.

    The rows are written once to a fresh folder, then the single part file is
    moved to its final name, replacing an older export of that name.  The
    returned rows are read back from the written file, so they are exactly
    the exported ones.
    """
    out_dir = out_dir or scratch_path(spark, "exports")
    day = _dt.date.fromisoformat(str(run_date)) if run_date else _dt.date.today()
    target = os.path.join(out_dir, f"get_orders_{day:%Y%m%d}.txt")
    staging = os.path.join(out_dir, f"_export-{uuid.uuid4().hex[:12]}")
    rows = read_table(spark, folder, "orders").select(
        *[c.split()[0] for c in ORDERS_SCHEMA.split(", ")]).limit(EXPORT_ROWS)
    opts = {"header": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    rows.coalesce(1).write.options(**opts).csv(staging)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_dir = jvm.org.apache.hadoop.fs.Path(staging)
    fs = src_dir.getFileSystem(conf)
    parts = [st.getPath() for st in fs.listStatus(src_dir) if st.getPath().getName().startswith("part-")]
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(src_dir.toUri(), conf)
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(parts[0], jvm.org.apache.hadoop.fs.Path(target), options)
    fs.delete(src_dir, True)  # the staging folder was created by this run
    return spark.read.schema(ORDERS_SCHEMA).options(**opts).csv(target)


def evolve_schema(spark: SparkSession, warehouse: str) -> DataFrame:
    """Apply the schema changes to ``RAW`` tables and swap the evolved tables in.

    * ``hist_flight.price`` becomes decimal(10,1), rounded half away from zero;
    * ``hist_flight`` and ``monthly_hotel`` gain a string ``location`` if missing;
    * ``hotel.airport`` is renamed ``close_to_airport`` where present.

    The evolved tables are complete before they replace the old ones, all at once; the old rows stay
    in their folders.  Returns the evolved ``hist_flight``.
    """
    open_warehouse(spark, warehouse, [RAW])
    hist, monthly_hotel, hotel = (f"{RAW}.{t}" for t in ("hist_flight", "monthly_hotel", "hotel"))

    def located(table: DataFrame) -> DataFrame:
        missing = "location" not in table.columns
        return table.withColumn("location", F.lit(None).cast("string")) if missing else table

    with replacing_tables(spark, warehouse):
        fares = located(spark.table(hist))
        price = F.round(F.col("price").cast("decimal(20,10)"), 1).cast("decimal(10,1)")
        save_table(fares.select("location", price.alias("price"),
                                *[c for c in fares.columns if c not in ("location", "price")]), hist)
        if table_exists(spark, monthly_hotel) and "location" not in spark.table(monthly_hotel).columns:
            save_table(located(spark.table(monthly_hotel)), monthly_hotel)
        if table_exists(spark, hotel):
            columns = spark.table(hotel).columns
            if "airport" in columns and "close_to_airport" not in columns:
                save_table(spark.table(hotel).withColumnRenamed("airport", "close_to_airport"), hotel)
    return spark.table(hist).select("location", "price", "fetched_at")


def create_raw_tables(spark: SparkSession, warehouse: str,
                      tables: list[str] | None = None) -> list[str]:
    """Create the raw tables that do not exist yet, with their declared schemas.

    Idempotent: existing tables are left as they are.  Returns the names created.
    """
    open_warehouse(spark, warehouse, [RAW])
    created = []
    for name in tables or list(RAW_SCHEMAS):
        if name in ("destinations", "gazetteer", "responses", "route_fares") and tables is None:
            continue
        qualified = f"{RAW}.{name}"
        if not table_exists(spark, qualified):
            save_table(spark.createDataFrame([], RAW_SCHEMAS[name]), qualified, "errorifexists")
            created.append(name)
    return created


def seed_warehouse(spark: SparkSession, folder: str, warehouse: str,
                   tables: list[str]) -> None:
    """Copy raw Parquet tables from ``folder`` into managed ``RAW`` tables."""
    open_warehouse(spark, warehouse, [RAW])
    for t in tables:
        save_table(read_table(spark, folder, t), f"{RAW}.{t}")
