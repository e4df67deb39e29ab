"""Loading jobs: decide every file's fate, write targets, audit, move files.

``plan_run`` is pure: DataFrames in, DataFrames out, no side effects. The
``execute_run`` step then writes each target (append with schema evolution,
or replace for OVERWRITE), appends the run's audit rows in one commit, and
plans the archive and quarantine moves. Payload rows never pass through the
driver; the driver only loops over target tables, submitting their write jobs
concurrently.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..functions.json_lines import merged_type, object_types, type_ddl
from ..operators import content as ct
from ..operators import landing as land
from ..operators import loading as ld
from ..operators import registry as reg
from ..schemas import AUDIT_COLUMNS, LINEAGE_COLUMNS
from ..session import fresh_folder, materialize, store
from ..sources.landing_area import read_landing_area
from ..sources.move_journal import move_files
from ..sources.tables import LoaderTables, read_tables
from ..sources.warehouse import RowsMissing, Warehouse
from .content import claimed_with_feed, decided_with_feed, default_run_id
from .landing import claimed_files
from .params import listing_time

RUN_COLUMNS = ["config_id", "source_name", "source_file", "source_path", "target_table", "load_type",
               "records_read", "records_written", "status", "error_message"]
AUDIT_TABLE = "control.framework.audit_log"
# Every run is entered here before it writes; one without audit rows was interrupted.
RUNS_TABLE = "control.framework.runs"
# Runs whose rows were taken out again; their audit rows block no reload.
UNDONE_TABLE = "control.framework.undone_runs"
# Where each run moved the files that it loaded or failed.
MOVES_TABLE = "control.framework.file_moves"


@dataclass
class RunPlan:
    """Everything a run decides before writing anything."""
    run_id: str
    now: object
    decided: DataFrame      # claimed files with feed settings and LOAD/SKIP
    verdicts: DataFrame     # files to load with facts and failure reason
    feed_outcomes: DataFrame
    file_rows: DataFrame    # per-file outcomes
    audit: DataFrame        # the run's audit rows (RUN_COLUMNS)


def first_live_feed(outcomes: DataFrame):
    """The lowest feed that has files to load."""
    return outcomes.where(F.col("outcome") == "NONE").agg(F.min("config_id")).first()[0]


def plan_run(t: LoaderTables, run_id: str, now, choose_feed=None) -> RunPlan:
    """Decide a run. ``choose_feed`` maps the feeds' outcomes to the one feed
    to load. Claims are still settled among all feeds, so a lower id that also
    matches a file keeps it, but content is read for the chosen feed alone."""
    claimed = claimed_files(t)
    outcomes = materialize(land.classify_feed_outcomes(t.registry, t.dirs, claimed))
    feeds = reg.active_feeds(t.registry)
    if choose_feed is not None:
        chosen = F.col("config_id") == F.lit(choose_feed(outcomes))
        claimed, outcomes, feeds = claimed.where(chosen), outcomes.where(chosen), feeds.where(chosen)
        t = with_content_of(t, [r[0] for r in claimed.select("dir_path").distinct().collect()])
    live = outcomes.where(F.col("outcome") == "NONE").select("config_id")
    decided = materialize(ct.with_feed(land.skip_processed(claimed, t.audit), t.registry)
                          .join(live, "config_id", "left_semi"))
    facts = ct.file_facts(decided.where(F.col("action") == "LOAD"), t.lines, t.parquet_rows)
    verdicts = ld.file_verdicts(facts)
    if t.unaudited is not None:
        verdicts = ld.resumed_verdicts(verdicts, t.unaudited, t.audit)
    verdicts = materialize(verdicts)
    file_rows = ld.file_outcomes(decided, verdicts).join(
        decided.select("file_path", "file_name"), "file_path")
    audit = ld.run_outcomes(feeds, outcomes, file_rows)
    return RunPlan(run_id, now, decided, verdicts, outcomes, file_rows, audit)


def with_content_of(t: LoaderTables, directories: list[str]) -> LoaderTables:
    """The tables with only these directories' content; a feed has one
    directory, and the filter reaches the scan."""
    if t.lines_in is not None:
        return replace(t, lines=t.lines_in(directories))
    return replace(t, lines=t.lines.where(F.col("dir_path").isin(directories)))


def _tables(spark, folder, run_id, now):
    t = read_tables(spark, folder)
    return t, (run_id or default_run_id(t)), (now if now is not None else listing_time(t))


def isolate_file_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Each file to load with its own verdict and failure reason."""
    t, run_id, now = _tables(spark, folder, None, None)
    p = plan_run(t, run_id, now)
    return p.verdicts.select("file_path", "config_id", "failed", "reason")


def sink_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Per OVERWRITE feed: the winning file by name and what it supersedes. Files that
    fail for any reason neither win nor count."""
    t, run_id, now = _tables(spark, folder, None, None)
    p = plan_run(t, run_id, now)
    targets = p.verdicts.select("config_id", F.col("target_name").alias("target_table")).distinct()
    return ld.overwrite_winners(p.verdicts).join(targets, "config_id").select(
        "config_id", "target_table", "winner_path", "winner_rows", "n_superseded")


def sink_append(spark: SparkSession, folder: str) -> DataFrame:
    """APPEND targets before and after the run, per source file."""
    t, run_id, now = _tables(spark, folder, None, None)
    p = plan_run(t, run_id, now)
    added = (p.audit.where((F.col("status") == "SUCCESS") & (reg.write_mode("load_type") == "APPEND"))
             .groupBy("target_table", F.col("source_path").alias("source_file_path"))
             .agg(F.sum("records_written").alias("_added")))
    before = t.target_rows.groupBy("target_table", "source_file_path").agg(F.sum("row_count").alias("_before"))
    out = before.join(added, ["target_table", "source_file_path"], "full_outer")
    return out.select("target_table", "source_file_path",
                      F.coalesce("_before", F.lit(0)).cast("bigint").alias("rows_before"),
                      (F.coalesce("_before", F.lit(0)) + F.coalesce("_added", F.lit(0))).cast("bigint")
                      .alias("rows_after"))


def _success_csv_append(p: RunPlan) -> DataFrame:
    ok = p.file_rows.where(F.col("status") == "SUCCESS").select("file_path")
    return (p.verdicts.join(ok, "file_path", "left_semi")
            .where((F.col("reader") == "CSV") & (F.col("mode") == "APPEND")))


def sink_append_evolve(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of APPEND CSV targets built from this run's files alone:
    first-appearance order, row counts and NULL counts (absent columns of a
    file count as NULL for all its rows)."""
    from pyspark.sql import Window
    t, run_id, now = _tables(spark, folder, None, None)
    p = plan_run(t, run_id, now)
    files = _success_csv_append(p)
    cols = materialize(ct.csv_columns(files, t.lines))
    # Values are counted where the lines lie, per file and place in its records. Only these
    # counts meet the target's columns, so no record is repeated for each column.
    filled = ct.filled_fields(files, t.lines)
    pos = F.when(F.col("header").isNotNull(), F.array_position("header", F.col("column_name"))) \
        .otherwise(F.when(F.col("column_name").rlike("^_c[0-9]+$"),
                          F.regexp_extract("column_name", "^_c([0-9]+)$", 1).cast("int") + 1)
                   .otherwise(0))
    places = (files.select("target_name", "file_path").join(ct.csv_headers(files, t.lines), "file_path", "left")
              .join(cols.select("target_name", "column_name"), "target_name")
              .select("target_name", "column_name", "file_path", pos.cast("int").alias("place")))
    values = places.join(filled, ["file_path", "place"]).groupBy("target_name", "column_name").agg(F.sum("n").alias("_values"))
    n_rows = files.groupBy("target_name").agg(F.sum("records").alias("n_rows"))
    w = Window.partitionBy("target_name").orderBy("_first")
    payload = (cols.withColumn("col_pos", F.row_number().over(w)).join(values, ["target_name", "column_name"], "left")
               .join(n_rows, "target_name").withColumn("n_null", F.col("n_rows") - F.coalesce("_values", F.lit(0))))
    n_payload = payload.groupBy("target_name").agg(F.max("col_pos").alias("_k"))
    lineage = (n_rows.join(n_payload, "target_name")
               .select("target_name", "n_rows", "_k",
                       F.posexplode(F.array(*[F.lit(c) for c in LINEAGE_COLUMNS])).alias("_i", "column_name"))
               .select("target_name", "column_name", (F.col("_k") + F.col("_i") + 1).alias("col_pos"),
                       "n_rows", F.lit(0).cast("bigint").alias("n_null")))
    return (payload.select("target_name", "column_name", "col_pos", "n_rows", "n_null")
            .unionByName(lineage)
            .select(F.col("target_name").alias("target_table"), "column_name",
                    F.col("col_pos").cast("int"), F.col("n_rows").cast("bigint"),
                    F.col("n_null").cast("bigint")))


def _moves(spark, folder, status: str, folder_col: str, now=None) -> DataFrame:
    t, run_id, now = _tables(spark, folder, None, now)
    p = plan_run(t, run_id, now)
    files = (p.file_rows.where(F.col("status") == status)
             .join(p.decided.select("file_path", "archive_path", "error_path"), "file_path"))
    return ld.plan_moves(files, folder_col, now).select("file_path", "destination", "moved")


def archive_files(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Where each loaded file goes in its feed's archive folder."""
    return _moves(spark, folder, "SUCCESS", "archive_path", now)


def quarantine_files(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Where each file that failed goes in its feed's error folder."""
    return _moves(spark, folder, "FAILED", "error_path", now)


def resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """After a crash between a target write and its audit row: per pending
    APPEND file, whether to record success, repair or load."""
    t = read_tables(spark, folder)
    decided = decided_with_feed(t).where((F.col("action") == "LOAD") & (F.col("mode") == "APPEND"))
    facts = ct.file_facts(decided, t.lines, t.parquet_rows)
    return ld.resume_decisions(facts, t.target_rows, t.audit).select(
        "config_id", "file_path", "records", "present", "decision")


# Execution ------------------------------------------------------------------------

@dataclass
class FeedContent:
    """The records to load, read once for all feeds and stored with a folder for each
    feed, so that writing a target reads its own records alone."""
    spark: SparkSession
    columns: dict[int, list[str]]        # CSV feeds: their columns in order
    kinds: dict[tuple[int, int], str]    # CSV feeds that infer: (config_id, place) to type
    objects: dict[int, dict | None]      # JSON feeds: the merged type of their objects
    stored: dict[str, tuple[str, str]]   # reader: where its records are, and their schema
    parquet_in: Callable[[list[str]], DataFrame] | None

    def rows(self, feed: Row) -> DataFrame:
        path, schema = self.stored[feed["reader"]]
        return self.spark.read.schema(schema).parquet(f"{path}/config_id={feed['config_id']}").withColumn(
            "config_id", F.lit(feed["config_id"]))


def read_content(spark: SparkSession, t: LoaderTables, loading: DataFrame) -> FeedContent:
    """Read and store the records of all files to load, and learn each feed's columns."""
    readers = {r[0] for r in loading.select("reader").distinct().collect()}
    content = FeedContent(spark, {}, {}, {}, {}, t.parquet_in)

    def keep(reader: str, rows: DataFrame) -> DataFrame:
        path, schema = store(rows, "config_id"), rows.drop("config_id").schema
        content.stored[reader] = path, schema
        return spark.read.schema(rows.schema).parquet(path)

    if "CSV" in readers:
        files = loading.where(F.col("reader") == "CSV")
        names = materialize(ct.csv_columns(files, t.lines, "config_id").groupBy("config_id").agg(
            F.sort_array(F.collect_list(F.struct("_first", "column_name"))).getField("column_name").alias("names")))
        content.columns = {r["config_id"]: r["names"] for r in names.collect()}
        rows = keep("CSV", ct.csv_values(files, t.lines, names))
        typed = [r[0] for r in files.where("infer_schema_flag").select("config_id").distinct().collect()]
        if typed:
            kinds = ct.value_types(rows.where(F.col("config_id").isin(typed)))
            content.kinds = {(r["config_id"], r["place"]): r["data_type"] for r in kinds.collect()}
    if "JSON" in readers:
        records = ct.json_records(loading.where(F.col("reader") == "JSON").select("dir_path", "file_name", "file_path", "config_id"), t.lines)
        rows = keep("JSON", records.select("config_id", "file_path", "file_name", "text", F.col("keys").isNotNull().alias("is_object")))
        content.objects = object_types(rows.where("is_object"))
    if "PARQUET" in readers and t.parquet_in is None:
        names = [F.col(c) for c in t.parquet_rows.columns if c not in ("file_path", "schema_version")]
        files = loading.where(F.col("reader") == "PARQUET").select("file_path", "file_name", "config_id")
        keep("PARQUET", t.parquet_rows.select("file_path", F.struct(*names).alias("_row")).join(files, "file_path"))
    return content


def csv_payload(content: FeedContent, feed: Row) -> tuple[DataFrame, dict]:
    """Rows of one feed's CSV files and their columns, typed where the feed asks."""
    values = {name: F.col("values")[i] for i, name in enumerate(content.columns[feed["config_id"]])}
    if feed["infer"]:
        values = {name: value.try_cast(content.kinds.get((feed["config_id"], i), "STRING").lower())
                  for i, (name, value) in enumerate(values.items())}
    return content.rows(feed), values


def json_payload(content: FeedContent, feed: Row) -> tuple[DataFrame, dict]:
    """Rows of one feed's JSON files and their columns, nested ones kept. Fields whose
    names differ in case only share a column."""
    rows = content.rows(feed)
    spellings: dict[str, list[str]] = {}
    found = content.objects.get(feed["config_id"], {})
    if found is None:
        raise ValueError("a JSON object is nested too deeply")
    for name in found:
        spellings.setdefault(name.lower(), []).append(name)
    values: dict[str, list] = {name: [] for name in spellings}
    # One pass of the parser for each spelling, as Spark can't tell them apart in a struct.
    for i in range(max(map(len, spellings.values()), default=0)):
        own = {name: forms[i] for name, forms in spellings.items() if i < len(forms)}
        kinds = {name: type_ddl(reduce(merged_type, [found[f] for f in spellings[name]], None)) for name in own}
        schema = ", ".join(f"`{form.replace('`', '``')}` {kinds[name]}" for name, form in own.items())
        rows = rows.withColumn(f"_r{i}", F.when(F.col("is_object"), F.from_json(F.col("text"), schema)))
        for name, form in own.items():
            values[name].append(F.col(f"_r{i}").getField(form))
    columns = {name: F.coalesce(*forms) for name, forms in values.items()}
    if feed["n_corrupt"]:
        columns["_corrupt_record"] = F.when(~F.col("is_object"), F.col("text"))
    return rows, columns


def parquet_payload(content: FeedContent, feed: Row, files: DataFrame) -> tuple[DataFrame, dict]:
    """Rows of one feed's Parquet files and their columns as stored."""
    if content.parquet_in is None:
        rows = content.rows(feed)
    else:
        found = content.parquet_in(feed["directories"])
        names = [c for c in found.columns if c not in ("file_path", "schema_version")]
        rows = (found.select("file_path", F.struct(*names).alias("_row"))
                .join(files.select("file_path", "file_name", "config_id"), "file_path"))
    return rows, {c: F.col("_row").getField(c) for c in rows.schema["_row"].dataType.names}


def target_rows(p: RunPlan, content: FeedContent, feed: Row, files: DataFrame) -> DataFrame:
    """The rows that a feed's files bring into its target, with lineage."""
    if feed["reader"] == "CSV":
        rows, payload = csv_payload(content, feed)
    elif feed["reader"] == "JSON":
        rows, payload = json_payload(content, feed)
    else:
        rows, payload = parquet_payload(content, feed, files)
    tagged = ld.with_lineage(rows, p.run_id, p.now)
    # Lineage columns replace same-named source columns.
    keep = [column.alias(name) for name, column in payload.items() if name.lower() not in LINEAGE_COLUMNS]
    return tagged.select(*keep, *LINEAGE_COLUMNS)


def part_key(run_id: str, config_id: int | None = None) -> str:
    """The key under which a run's rows of one feed are stored in a target; without a
    feed, what the keys of all its rows begin with."""
    return f"{run_id}/" + ("" if config_id is None else str(config_id))


def execute_run(spark: SparkSession, t: LoaderTables, p: RunPlan, wh: Warehouse,
                parallelism: int = 8) -> DataFrame:
    """Write every target, then the audit rows, then return the run's rows.

    The feeds of one target write in config_id order, so the target holds what loading
    feed by feed would leave. Targets are written side by side."""
    ok = p.file_rows.where(F.col("status") == "SUCCESS").where(F.col("records_written") > 0).select("file_path")
    loading = p.verdicts.join(ok, "file_path", "left_semi")
    if "in_target" in loading.columns:
        loading = loading.where(~F.col("in_target"))
    loading = loading.cache()
    wh.append(RUNS_TABLE, spark.range(1).select(F.lit(p.run_id).alias("run_id"), F.current_timestamp().alias("started_at")))
    feeds = (loading.groupBy("config_id", "target_name", "reader", "mode")
             .agg(F.collect_set("dir_path").alias("directories"), F.sum("records").alias("n_records"),
                  F.sum(F.col("records") - F.col("parsed_records")).alias("n_corrupt"), F.bool_or("infer_schema_flag").alias("infer"))
             .orderBy("config_id").collect())

    def write(feed: Row) -> list[tuple]:
        """Write one feed's files; returns (config_id, file or NULL for all, error) of what fails."""
        target, config_id, errors = feed["target_name"], feed["config_id"], []
        files, n_records = loading.where(F.col("config_id") == config_id), feed["n_records"]
        try:
            wh.ensure_namespace(target)
            while n_records:
                rows = target_rows(p, content, feed, files).where(~F.col("_source_file_path").isin([path for _, path, _ in errors]))
                how = {"key": part_key(p.run_id, config_id), "n_rows": n_records}
                try:
                    wh.replace(target, rows, **how) if feed["mode"] == "OVERWRITE" else wh.append(target, rows, widen=True, **how)
                    break
                except RowsMissing as missing:
                    # A file gave fewer rows than it has records: it is damaged. The others load without it.
                    found = spark.read.parquet(missing.path).groupBy(F.col("_source_file_path").alias("file_path")).agg(F.count("*").alias("n"))
                    damaged = files.join(found, "file_path", "left").where("n IS NULL OR n <> records").select("file_path", "records").collect()
                    if not damaged:
                        raise
                    errors += [(config_id, r["file_path"], "DAMAGED: the file's content cannot be read to its end") for r in damaged]
                    files = files.where(~F.col("file_path").isin([r["file_path"] for r in damaged]))
                    n_records -= sum(r["records"] for r in damaged)
        except Exception as error:  # One feed's failure must not stop the others.
            return [(config_id, None, f"WRITE_FAILED: {type(error).__name__}: {error}"[:4000])]
        return errors

    content = read_content(spark, t, loading)
    chains: dict[str, list] = {}
    for feed in feeds:
        chains.setdefault(wh.table_folder(feed["target_name"]), []).append(feed)
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        failed = [e for errors in pool.map(lambda chain: [write(feed) for feed in chain], chains.values()) for found in errors for e in found]
    audit = p.audit
    if failed:
        errors = spark.createDataFrame(failed, "_feed long, _file string, _error string")
        errors = loading.join(errors, (F.col("config_id") == F.col("_feed")) & (F.col("_file").isNull() | (F.col("_file") == F.col("file_path")))
                              ).select(F.col("file_path").alias("source_path"), "_error")
        audit = (audit.join(errors, "source_path", "left")
                 .withColumn("status", F.when(F.col("_error").isNotNull(), "FAILED").otherwise(F.col("status")))
                 .withColumn("records_written", F.when(F.col("_error").isNotNull(), 0).otherwise(F.col("records_written")))
                 .withColumn("error_message", F.coalesce("_error", "error_message")))

    audit_rows = audit.select(
        F.expr("uuid()").alias("audit_id"), F.lit(p.run_id).alias("run_id"), *[
            c for c in RUN_COLUMNS[:6]],
        F.lit(p.now).cast("timestamp").alias("start_timestamp"),
        F.lit(p.now).cast("timestamp").alias("end_timestamp"),
        "records_read", "records_written", "status",
        F.substring("error_message", 1, 4000).alias("error_message"),
        F.current_timestamp().alias("processed_timestamp")).select(*AUDIT_COLUMNS)
    wh.ensure_namespace(AUDIT_TABLE)
    wh.append(AUDIT_TABLE, audit_rows, part_key(p.run_id))
    loading.unpersist()
    return wh.read(AUDIT_TABLE).where(F.col("run_id") == p.run_id).select(*RUN_COLUMNS)


def with_ledger(t: LoaderTables, wh: Warehouse) -> LoaderTables:
    """The tables with the warehouse's own audit log added to the history, so
    files that an earlier run loaded are skipped, and with the rows that
    interrupted runs wrote but never audited."""
    if wh.exists(AUDIT_TABLE):
        t = replace(t, audit=t.audit.unionByName(wh.read(AUDIT_TABLE), allowMissingColumns=True))
    if wh.exists(UNDONE_TABLE):
        undone = t.audit.join(wh.read(UNDONE_TABLE), "run_id", "left_semi").withColumn("status", F.lit("UNDONE"))
        t = replace(t, audit=t.audit.join(wh.read(UNDONE_TABLE), "run_id", "left_anti").unionByName(undone))
    if not wh.exists(RUNS_TABLE):
        return t
    interrupted = [r["run_id"] for r in wh.read(RUNS_TABLE).join(t.audit, "run_id", "left_anti").select("run_id").collect()]
    if not interrupted:
        return t
    targets = [r[0] for r in reg.active_feeds(t.registry).select(reg.target_name()).distinct().collect()]
    # Files of one run hold one run id, so the filter passes over all others.
    left = [wh.read(name).where(F.col("_run_id").isin(interrupted))
            .groupBy(F.col("_run_id").alias("run_id"), F.col("_config_id").alias("config_id"),
                     F.col("_source_file_path").alias("source_file_path")).agg(F.count("*").alias("row_count"))
            for name in targets if wh.exists(name)]
    return replace(t, unaudited=reduce(DataFrame.unionByName, left)) if left else t


def ingest_all(spark: SparkSession, folder: str, run_id: str | None = None, now=None,
               warehouse_root: str | None = None) -> DataFrame:
    """One loader run over every active feed; returns the run's audit rows.

    Each run has an id of its own. Given the warehouse of an earlier run, it
    loads only what that run did not load."""
    t, run_id, now = _tables(spark, folder, run_id or str(uuid.uuid4()), now)
    wh = Warehouse(spark, warehouse_root or fresh_folder(spark, "warehouse"))
    t = with_ledger(t, wh)
    p = plan_run(t, run_id, now)
    return execute_run(spark, t, p, wh)


def ingest_feed(spark: SparkSession, folder: str, config_id=None, run_id: str | None = None, now=None,
                warehouse_root: str | None = None) -> DataFrame:
    """Load one feed's claimed files (default: the lowest active feed that
    has files to load); returns the audit rows the run adds for it."""
    t, run_id, now = _tables(spark, folder, run_id or str(uuid.uuid4()), now)
    wh = Warehouse(spark, warehouse_root or fresh_folder(spark, "warehouse"))
    t = with_ledger(t, wh)
    p = plan_run(t, run_id, now, first_live_feed if config_id is None else lambda outcomes: config_id)
    return execute_run(spark, t, p, wh)


def move_processed(t: LoaderTables, audit: DataFrame, now) -> DataFrame:
    """Move a run's loaded files to their feeds' archive folders and its failed
    ones to the error folders: file_path, destination, moved, error.

    What goes where is stored before any file moves, so a task that runs again
    knows the files that it moved already."""
    files = (audit.join(t.registry.select("config_id", "archive_path", "error_path"), "config_id")
             .join(t.entries.select(F.col("entry_path").alias("source_path")).distinct(), "source_path", "left_semi")
             .where(F.col("status").isin("SUCCESS", "FAILED"))
             .select(F.col("source_path").alias("file_path"), F.col("source_file").alias("file_name"),
                     F.when(F.col("status") == "SUCCESS", F.col("archive_path")).otherwise(F.col("error_path")).alias("folder")))
    return move_files(ld.plan_moves(files, "folder", now)).select(
        "file_path", "destination", (F.col("result") == "MOVED").alias("moved"), "error")


def ingest_landing_area(spark: SparkSession, registry: DataFrame, warehouse_root: str, run_id: str | None = None,
                        now=None, history: DataFrame | None = None) -> DataFrame:
    """One loader run over real storage: list the feeds' directories, load new
    files into the warehouse, audit them and move them away. Returns the run's
    audit rows. A file that cannot be moved stays and is skipped next time.

    ``history`` may add audit rows of runs that another warehouse holds. Where each
    file went is kept in the table ``MOVES_TABLE``."""
    now = now if now is not None else dt.datetime.now(dt.timezone.utc)
    run_id = run_id or str(uuid.uuid4())
    wh = Warehouse(spark, warehouse_root)
    t = read_landing_area(spark, registry)
    t = with_ledger(replace(t, audit=history) if history is not None else t, wh)
    # Each file is opened once; all later steps read the stored lines.
    t = replace(t, lines=spark.read.schema(t.lines.schema).parquet(store(t.lines)), lines_in=None)
    audit = execute_run(spark, t, plan_run(t, run_id, now), wh)
    wh.append(MOVES_TABLE, move_processed(t, audit, now).withColumn("run_id", F.lit(run_id)), part_key(run_id))
    return audit


def undo_run(wh: Warehouse, run_id: str, targets: list[str]) -> int:
    """Take a run's rows out of the targets and let its files load again; returns how
    many feeds' rows left. The audit history keeps the run. Rows that an OVERWRITE feed
    of the run replaced don't come back by themselves: they stand in earlier versions."""
    dropped = sum(wh.drop_parts(target, part_key(run_id)) for target in targets)
    wh.append(UNDONE_TABLE, wh.spark.createDataFrame([(run_id,)], "run_id string"), part_key(run_id))
    return dropped


def rows_by_file(wh: Warehouse, targets: list[str], run_id: str | None = None) -> DataFrame:
    """What the targets hold, of one run or of all: target_table, config_id,
    source_file_path, n_rows."""
    prefix = part_key(run_id) if run_id else ""
    lineage = [wh.read(name, prefix=prefix).select(F.lit(name).alias("target_table"), F.col("_config_id").alias("config_id"),
                                                   F.col("_source_file_path").alias("source_file_path")) for name in targets]
    return reduce(DataFrame.unionByName, lineage).groupBy("target_table", "config_id", "source_file_path").agg(F.count("*").alias("n_rows"))


def undo_report(wh: Warehouse, run_id: str, targets: list[str], audit: DataFrame) -> DataFrame:
    """Undo a run and report each file it had loaded: target_table, config_id,
    source_file_path, rows_removed, rows_left (of other runs) and loads_again, whether
    the loader would take the file if it landed again."""
    file = ["target_table", "config_id", "source_file_path"]
    touched = [name for name in targets if wh.has_parts(name, part_key(run_id))]
    if not touched:
        return wh.spark.createDataFrame([], "target_table string, config_id long, source_file_path string, rows_removed long, "
                                            "rows_left long, loads_again boolean")
    removed = materialize(rows_by_file(wh, touched, run_id).withColumnRenamed("n_rows", "rows_removed"))
    undo_run(wh, run_id, touched)
    left = rows_by_file(wh, touched).withColumnRenamed("n_rows", "rows_left")
    loaded = land.successful_paths(audit.where(F.col("run_id") != run_id)).select(
        "config_id", F.col("file_path").alias("source_file_path"), F.lit(False).alias("_again"))
    # Both sides hold all files ever loaded, too many to copy to every task.
    return removed.join(left.hint("merge"), file, "left").join(loaded.hint("merge"), ["config_id", "source_file_path"], "left").select(
        *file, "rows_removed", F.coalesce("rows_left", F.lit(0)).cast("long").alias("rows_left"),
        F.coalesce("_again", F.lit(True)).alias("loads_again"))


def feed_rows(wh: Warehouse, registry: DataFrame) -> DataFrame:
    """(config_id, target_rows): how many rows of each active feed its target holds."""
    targets = {wh.table_folder(r[0]): r[0] for r in reg.active_feeds(registry).select(reg.target_name()).distinct().collect()}
    counts = [wh.read(name).groupBy(F.lit(name).alias("target_name"), F.col("_config_id").alias("config_id")).agg(F.count("*").alias("target_rows"))
              for name in targets.values() if wh.exists(name)]
    if not counts:
        return wh.spark.createDataFrame([], "config_id long, target_rows long")
    return reduce(DataFrame.unionByName, counts).select("config_id", "target_rows")


def dry_run(spark: SparkSession, folder: str, run_id: str | None = None, now=None) -> DataFrame:
    """The audit rows a run would write, without writing or moving anything."""
    t, run_id, now = _tables(spark, folder, run_id, now)
    return plan_run(t, run_id, now).audit.select(*RUN_COLUMNS)
