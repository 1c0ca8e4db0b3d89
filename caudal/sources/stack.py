"""Yearly source files of every layout, read from storage as one typed table.

A file counts whole or not at all: a cut-off file, an unknown header or a
record of another length leaves out all of its rows.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.columns import CODE, MEASURES, OBS_DATE, RAW_COLUMNS, SUBSYSTEM_ID, TRUSTED_DATA_COLUMNS
from caudal.functions.parse import parse_date_lenient, parse_date_strict, parse_measure
from caudal.operators.frames import normalized_name
from caudal.sources.downloads import column_text

# Ship this module's task functions by value, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WHOLE_NUMBER = r"^-?[0-9]+(\.0+)?\z"
TEXT_SCHEMA = "file_source string, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)


def save_bodies(downloads: DataFrame, root: str) -> DataFrame:
    """Save each body under ``root`` as ``<download_id>.csv`` or ``.parquet``; return the file names and fetch times.

    Tasks write their own bodies, first under another name, so that a task that
    runs again leaves whole files.
    """
    name = F.concat(F.col("download_id").cast("string"), F.lit("."), F.lower("format"))
    wanted = downloads.where((F.col("http_status") == 200) & F.col("body").isNotNull() & F.upper("format").isin("CSV", "PARQUET"))

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = pyarrow.fs.FileSystem.from_uri(root)
        for batch in batches:
            for file, body in zip(batch["file_source"].to_pylist(), batch["body"].to_pylist(), strict=True):
                with store.open_output_stream(f"{folder}/_{file}") as out:
                    out.write(body)
                store.move(f"{folder}/_{file}", f"{folder}/{file}")
            yield batch.select(["file_source", "fetched_at"])

    return wanted.select(name.alias("file_source"), "fetched_at", "body").mapInArrow(
        save, "file_source string, fetched_at timestamp")


def stored_files(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """Name and content of each file under ``root`` with this suffix."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}").load(root)
    return files.select(F.substring_index("path", "/", -1).alias("file_source"), "content")


def csv_records(files: DataFrame) -> DataFrame:
    """Records of ``;``-separated files, as text.

    A file is UTF-8 if its first line is the header, else Latin-1 with a title
    before the header.  Names may be in any order, case and spacing.
    """
    def names(line: Column) -> Column:
        return F.transform(F.split(line, ";", -1), lambda h: F.replace(F.lower(F.trim(h)), F.lit(" "), F.lit("_")))

    def known(header: Column) -> Column:
        return F.coalesce(F.array_sort(header) == F.array(*[F.lit(c) for c in sorted(RAW_COLUMNS)]), F.lit(False))

    utf8 = F.when(F.is_valid_utf8(F.col("content").cast("string")), F.col("content").cast("string"))
    headed = known(names(F.substring_index(utf8, "\n", 1)))
    text = F.when(headed, utf8).otherwise(F.decode("content", "ISO-8859-1"))
    lines = files.select("file_source", F.when(headed, 1).otherwise(2).alias("antes"), F.split(text, "\n", -1).alias("linhas"))
    header = names(F.try_element_at("linhas", F.col("antes")))
    # A text that ends with a line end has an empty part behind it.
    records = F.slice("linhas", F.col("antes") + 1, F.greatest(F.size("linhas") - F.col("antes") - 1, F.lit(0)))
    split = lines.withColumns({
        "cabecalho": header, "registros": F.transform(records, lambda r: F.split(r, ";", -1)),
        "inteiro": F.try_element_at("linhas", F.lit(-1)) == ""})
    whole = split.where(known(F.col("cabecalho")) & F.col("inteiro")).where(
        F.forall("registros", lambda fields: F.size(fields) == len(RAW_COLUMNS)))
    return whole.select("file_source", "cabecalho", F.explode("registros").alias("campos")).select("file_source", *[
        F.nullif(F.element_at("campos", F.array_position("cabecalho", F.lit(c)).cast("int")), F.lit("")).alias(c)
        for c in RAW_COLUMNS])


def parquet_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, content in zip(batch["file_source"].to_pylist(), batch["content"], strict=True):
            try:
                table = pq.read_table(io.BytesIO(content.as_py()))
            except (pa.ArrowException, OSError, ValueError):
                continue
            table = table.rename_columns([normalized_name(c) for c in table.column_names])
            if sorted(table.column_names) == sorted(RAW_COLUMNS):
                for part in table.to_batches(max_chunksize=10_000):
                    columns = [column_text(part[c]) for c in RAW_COLUMNS]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file] * part.num_rows, pa.string()), *columns], ["file_source", *RAW_COLUMNS])


def typed(name: str) -> Column:
    """The typed value of a text column; what can't be read is null."""
    value = F.col(name)
    if name in (CODE, SUBSYSTEM_ID):
        return F.when(value.rlike(WHOLE_NUMBER), F.substring_index(value, ".", 1).try_cast("bigint"))
    if name in MEASURES:
        return parse_measure(name)
    if name == OBS_DATE:
        return F.coalesce(parse_date_strict(F.regexp_extract(value, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?\z", 1)),
                          parse_date_lenient(value))
    return F.nullif(value, F.lit(""))


def stack_files(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of all files under ``root``, with the name of the file that each comes from."""
    parquet = stored_files(spark, root, ".parquet").repartition("file_source").mapInArrow(parquet_batches, TEXT_SCHEMA)
    rows = csv_records(stored_files(spark, root, ".csv")).unionByName(parquet)
    return rows.select("file_source", *[typed(c).alias(c) for c in TRUSTED_DATA_COLUMNS])
