"""Catalog-driven ingest of yearly source files into the raw layer.

``ingest_range`` is the ingest entry point: it selects one file per year from
a saved catalog snapshot, takes each file's latest successful download,
parses it by format, and lands every record as text under
``dt=<ingest day>/source_year=<year>`` with dynamic partition overwrite, so a
rerun for the same day replaces only its own years.  Each selected resource
gets a status row; a failed one lands nothing and never stops the others.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caudal.columns import LOAD_TIME, PROCESSING_DATE, RAW_COLUMNS, TRUSTED_COLUMNS
from caudal.operators import merge
from caudal.operators.landed import type_rows
from caudal.operators.ordering import page_bounds, page_envelope, with_position
from caudal.plans import refresh
from caudal.sources import catalog, downloads as dl
from caudal.sources.raw import scan_raw_days
from caudal.sources.sinks import read_trusted_table, write_partitioned, write_trusted_table
from caudal.tables import new_run_dir, read_table, remove_own_folder

SNAPSHOTS = "catalog_snapshots"
DOWNLOADS = "source_downloads"
STATUS_COLUMNS = ["ano", "resource_id", "format", "rows_landed", "status"]


def catalog_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed resource of every saved catalog document, with its position."""
    return catalog.catalog_resources(read_table(spark, tables_dir, SNAPSHOTS))


def supported_resource_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog entries in a supported format, with the year each covers."""
    return catalog.supported_resource_years(catalog_resources(spark, tables_dir))


def latest_snapshot(snapshots: DataFrame) -> tuple[int | None, dt.date | None]:
    """Id and UTC fetch day of the most recently fetched catalog snapshot, None for both without any."""
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("fetched_at") / 86400000000).cast("int"))
    row = snapshots.agg(
        F.max_by(F.struct("snapshot_id", utc_day), F.struct("fetched_at", "snapshot_id"))
    ).first()[0]
    return (row[0], row[1]) if row else (None, None)


def listed_year_range(resources: DataFrame, snapshot_id: int) -> tuple[dt.date, dt.date]:
    """First and last day of the years a snapshot's supported resources cover."""
    years = catalog.supported_resource_years(resources.where(F.col("snapshot_id") == snapshot_id))
    lo, hi = years.agg(F.min("ano"), F.max("ano")).first()
    if lo is None:
        return dt.date(2000, 1, 1), dt.date(2000, 12, 31)
    return dt.date(lo, 1, 1), dt.date(hi, 12, 31)


def _resolve(spark, tables_dir, snapshot_id, start, end, day):
    snapshots = read_table(spark, tables_dir, SNAPSHOTS)
    resources = catalog.catalog_resources(snapshots)
    if snapshot_id is None:
        snapshot_id, fetched_day = latest_snapshot(snapshots)
        day = day or fetched_day
    if start is None or end is None:
        lo, hi = listed_year_range(resources, snapshot_id)
        start, end = start or lo, end or hi
    catalog.check_range(start, end)
    return resources, snapshot_id, start, end, day or dt.date.today()


def best_resource_per_year(spark: SparkSession, tables_dir: str, snapshot_id: int | None = None,
                           start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """One resource per year for a snapshot (latest by default) and date range."""
    if start is not None and end is not None:
        catalog.check_range(start, end)
    resources, snapshot_id, start, end, _ = _resolve(spark, tables_dir, snapshot_id, start, end, None)
    return catalog.best_resource_per_year(resources, snapshot_id, start, end)


def parse_csv_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of downloaded CSV files that carry a title line, as raw text."""
    return dl.parse_titled_csv(dl.fetched_ok(read_table(spark, tables_dir, DOWNLOADS), "CSV"))


def parse_parquet_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of downloaded Parquet files, every value turned into raw text."""
    return dl.parse_parquet_bodies(dl.fetched_ok(read_table(spark, tables_dir, DOWNLOADS), "PARQUET"))


def latest_good_download(downloads: DataFrame) -> DataFrame:
    """Per resource, the id of its successful download with the latest fetch, then largest id.

    The bodies themselves take no part in the choice.
    """
    ok = downloads.where((F.col("http_status") == 200) & F.col("body").isNotNull())
    pick = Window.partitionBy("resource_id").orderBy(F.col("fetched_at").desc(), F.col("download_id").desc())
    return (
        ok.select("resource_id", "download_id", "fetched_at").withColumn("_rn", F.row_number().over(pick))
        .where(F.col("_rn") == 1).select("resource_id", "download_id")
    )


def ingest_range(
    spark: SparkSession,
    resources: DataFrame,
    downloads: DataFrame,
    snapshot_id: int,
    start: dt.date,
    end: dt.date,
    day: dt.date,
    raw_root: str,
) -> DataFrame:
    """Land one file per year under ``raw_root`` and return the per-resource status."""
    catalog.check_range(start, end)
    chosen = catalog.best_resource_per_year(resources, snapshot_id, start, end).select(
        "ano", F.col("id").alias("resource_id"), F.upper("format").alias("formato")
    )
    # One row per year: small enough to send to the bodies.
    picked = latest_good_download(downloads).join(chosen, "resource_id")
    bodies = (
        downloads.select("download_id", "http_status", "body").where((F.col("http_status") == 200) & F.col("body").isNotNull())
        .join(F.broadcast(picked), "download_id").dropDuplicates(["download_id"])
    )
    csv_rows = dl.parse_titled_csv(bodies.where(F.col("formato") == "CSV"))
    pq_rows = dl.parse_parquet_bodies(bodies.where(F.col("formato") == "PARQUET"))
    records = csv_rows.unionByName(pq_rows).join(F.broadcast(picked), "download_id").select(
        *RAW_COLUMNS,
        F.col("linha").cast("string").alias("linha"),
        F.col("resource_id"),
        F.lit(day.isoformat()).alias("dt"),
        F.col("ano").cast("string").alias("source_year"),
    )
    # The records are parsed once, into a folder of this run; the status counts
    # them there, so a file that an earlier run has landed is no success of this one.
    staging = new_run_dir(spark, "ingest_staging")
    records.write.parquet(f"{staging}/records")
    landed = spark.read.schema(records.schema).parquet(f"{staging}/records")
    write_partitioned(landed, raw_root, ["dt", "source_year"], ["linha"], dynamic=True)
    # One row per year goes to the driver.
    counted = landed.groupBy(F.col("source_year").cast("int").alias("ano"), "resource_id").agg(
        F.count("*").cast("bigint").alias("rows_landed")
    )
    counts = spark.createDataFrame(counted.collect(), counted.schema)
    remove_own_folder(spark, staging)
    return chosen.join(counts, ["ano", "resource_id"], "left").select(
        F.col("ano").cast("int").alias("ano"),
        "resource_id",
        F.col("formato").alias("format"),
        F.coalesce("rows_landed", F.lit(0)).cast("bigint").alias("rows_landed"),
        F.when(F.coalesce("rows_landed", F.lit(0)) > 0, F.lit("landed")).otherwise(F.lit("failed")).alias("status"),
    )


LANDING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in [*RAW_COLUMNS, "linha", "resource_id"]]
    + [T.StructField("dt", T.DateType()), T.StructField("source_year", T.IntegerType())]
)


def landed_records(spark: SparkSession, raw_root: str, day: dt.date) -> DataFrame:
    """Records landed under one ingest day (partition-pruned read of the raw layer)."""
    return spark.read.schema(LANDING_SCHEMA).parquet(raw_root).where(F.col("dt") == F.lit(day))


def ingest_year_range(spark: SparkSession, tables_dir: str, snapshot_id: int | None = None,
                      start: dt.date | None = None, end: dt.date | None = None,
                      day: dt.date | None = None) -> DataFrame:
    """Ingest one file per year into a fresh raw folder; return the status per year.

    Defaults: the latest catalog snapshot, every year it lists, and the
    snapshot's fetch day as ingest day.
    """
    if start is not None and end is not None:
        catalog.check_range(start, end)
    resources, snapshot_id, start, end, day = _resolve(spark, tables_dir, snapshot_id, start, end, day)
    run = new_run_dir(spark, "ingest_year_range")
    downloads = read_table(spark, tables_dir, DOWNLOADS)
    status = ingest_range(spark, resources, downloads, snapshot_id, start, end, day, f"{run}/raw")
    status.write.parquet(f"{run}/status")
    return spark.read.parquet(f"{run}/status")


def land_yearly_files(spark: SparkSession, tables_dir: str, start: dt.date, end: dt.date, day: dt.date, raw_root: str) -> int:
    """Land one downloaded file per year of the latest catalog that lists any resource; return the records landed."""
    snapshots = read_table(spark, tables_dir, SNAPSHOTS).where(F.size("result.resources") > 0)
    snapshot_id, _ = latest_snapshot(snapshots)
    if snapshot_id is None:
        return 0
    downloads = read_table(spark, tables_dir, "yearly_downloads")
    status = ingest_range(spark, catalog.catalog_resources(snapshots), downloads, snapshot_id, start, end, day, raw_root)
    return status.agg(F.sum("rows_landed")).first()[0] or 0


def yearly_files_to_trusted(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2000, 1, 1),
                            end: dt.date = dt.date(2025, 12, 31), day: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """The whole chain: land one downloaded file per year, refresh a copy of the trusted table, return it.

    The catalog is the latest one that lists any resource; the refresh loads at
    09:00 UTC of the ingest day.
    """
    run = new_run_dir(spark, "yearly_files_to_trusted")
    refresh.copy_base(spark, tables_dir, f"{run}/trusted")
    if land_yearly_files(spark, tables_dir, start, end, day, f"{run}/raw"):
        refresh.refresh_day_from_raw(
            spark, f"{run}/raw", f"{run}/trusted", f"{run}/rejects", day, merge.utc_instant(day))
    return read_trusted_table(spark, f"{run}/trusted")


def repair_trusted_from_files(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2000, 1, 1),
                              end: dt.date = dt.date(2025, 12, 31), day: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Complete the current trusted table from the yearly files, and return the rows that were added or completed.

    Nothing that is present is overwritten, so a second run finds nothing to do.
    """
    run, load_time = new_run_dir(spark, "repair_trusted_from_files"), merge.utc_instant(day)
    current = refresh.rebuild_trusted_history(spark, tables_dir)
    if land_yearly_files(spark, tables_dir, start, end, day, f"{run}/raw"):
        records, _ = merge.prepare_days(type_rows(scan_raw_days(spark, f"{run}/raw", [day])))
        repaired = merge.complete_rows(current, records, day, load_time)
    else:
        repaired = current
    write_trusted_table(repaired, f"{run}/trusted")
    # The load time is this run's own, so it marks the rows that the run wrote.
    inserted = F.col(PROCESSING_DATE) == F.lit(day)
    return read_trusted_table(spark, f"{run}/trusted").where(F.col(LOAD_TIME) == F.lit(load_time)).select(
        F.when(inserted, "inserida").otherwise("completada").alias("acao"), *TRUSTED_COLUMNS)


NOTHING_PROCESSED = "O fluxo de trabalho terminou, mas nenhum dado foi processado."
REQUESTS = (
    (dt.date(2000, 1, 1), dt.date(2025, 12, 31)), (dt.date(2020, 5, 10), dt.date(2020, 5, 20)),
    (dt.date(1990, 1, 1), dt.date(1999, 12, 31)))


def ingest_summary(spark: SparkSession, tables_dir: str, requests: Sequence[tuple[dt.date, dt.date]] = REQUESTS,
                   page: int = 1, size: int = 50, day: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """The envelope that answers each ingest request: totals, pages and message, also when nothing was landed."""
    page_bounds(page, size)
    for start, end in requests:
        catalog.check_range(start, end)
    run = new_run_dir(spark, "ingest_summary")
    # One number for each request.
    totals = [(start, end, land_yearly_files(spark, tables_dir, start, end, day, f"{run}/raw_{n}"))
              for n, (start, end) in enumerate(requests)]
    total = F.col("total")
    message = F.when(total == 0, NOTHING_PROCESSED).otherwise(
        F.concat(F.lit("Processados "), total.cast("string"), F.lit(" registros com sucesso.")))
    return spark.createDataFrame(totals, "data_inicio date, data_fim date, total long").select(
        "data_inicio", "data_fim", *page_envelope(total, page, size), message.alias("mensagem"))


def ingest_response_page(spark: SparkSession, tables_dir: str, snapshot_id: int | None = None,
                         start: dt.date | None = None, end: dt.date | None = None,
                         day: dt.date | None = None, page: int = 1, size: int = 50) -> DataFrame:
    """One page of the records an ingest run landed, ordered by year and record number.

    The ingest runs once; the page is then cut from the landed records.
    """
    first, last = page_bounds(page, size)
    if start is not None and end is not None:
        catalog.check_range(start, end)
    resources, snapshot_id, start, end, day = _resolve(spark, tables_dir, snapshot_id, start, end, day)
    run = new_run_dir(spark, "ingest_response_page")
    downloads = read_table(spark, tables_dir, DOWNLOADS)
    ingest_range(spark, resources, downloads, snapshot_id, start, end, day, f"{run}/raw")
    records = landed_records(spark, f"{run}/raw", day).select(
        F.col("source_year").cast("int").alias("ano"), F.col("linha").cast("bigint").alias("linha"), *RAW_COLUMNS
    )
    total = records.count()
    positioned = with_position(records, [F.col("ano").asc(), F.col("linha").asc()])
    return positioned.where(F.col("posicao").between(first, last)).select(
        "posicao", "ano", "linha", *RAW_COLUMNS, *page_envelope(F.lit(total), page, size)
    )


CATALOG_RESOURCES_SQL = """
select snapshot_id, posicao, r.id as id, r.name as name, r.url as url, r.format as format
from (select snapshot_id, (generate_subscripts(result.resources, 1) - 1)::int as posicao,
             unnest(result.resources) as r
      from catalog_snapshots where result is not null and result.resources is not null)
"""

SUPPORTED_RESOURCE_YEARS_SQL = f"""
with c as ({CATALOG_RESOURCES_SQL}),
n as (select *, replace(replace(regexp_extract(url, '([^/]*)$', 1), '.csv', ''), '.parquet', '') as stem from c),
t as (select *, regexp_extract(stem, '([^_]*)$', 1) as token from n)
select snapshot_id, posicao, id, upper(format) as formato, substr(token, 1, 4)::int as ano
from t where upper(format) in ('PARQUET', 'CSV') and regexp_full_match(token, '[0-9]+')
"""

BEST_RESOURCE_PER_YEAR_SQL = f"""
with latest as (select arg_max(snapshot_id, (fetched_at, snapshot_id)) as sid from catalog_snapshots),
c as (select * from ({CATALOG_RESOURCES_SQL}) where snapshot_id = (select sid from latest)),
y as (select * from ({SUPPORTED_RESOURCE_YEARS_SQL}) where snapshot_id = (select sid from latest)),
pick as (select ano, coalesce(max(posicao) filter (where formato = 'PARQUET'),
                              min(posicao) filter (where formato = 'CSV')) as posicao
         from y group by ano)
select pick.ano, pick.posicao, c.id, c.name, c.url, c.format
from pick join c using (posicao)
"""
