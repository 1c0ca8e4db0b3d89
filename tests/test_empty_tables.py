"""Every job on tables that hold no rows: empty results or NULL statistics, no errors."""

import datetime as dt
import os
import tempfile

import pytest

from caudal.plans import (
    forecast, ingest, insight, landing, profiling, query_api, raw_quality, stored_energy,
)

TABLES = ["ena_landed", "ena_trusted_base", "catalog_snapshots", "source_downloads", "yearly_downloads",
          "ear_daily", "reservoir_history"]


@pytest.fixture(scope="module")
def empty(spark, tiny):
    folder = tempfile.mkdtemp(prefix="caudal-empty-")
    for name in TABLES:
        df = spark.read.parquet(os.path.join(tiny, f"{name}.parquet"))
        spark.createDataFrame([], df.schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_summaries_report_nulls(spark, empty):
    row = raw_quality.raw_quality_summary(spark, empty).first()
    assert row.total_registros == 0 and row.reservatorios_unicos == 0 and row.pct_datas_validas is None
    assert all(r.pct_branco is None for r in raw_quality.quality_blank_pct(spark, empty).collect())
    numeric = profiling.describe_numeric(spark, empty).collect()
    assert len(numeric) == 8 and all(r.contagem == 0 and r.media is None and r.p50 is None for r in numeric)
    text = profiling.describe_categorical(spark, empty).collect()
    assert len(text) == 5 and all(r.contagem == 0 and r.topo is None for r in text)
    temporal = profiling.describe_temporal(spark, empty).collect()
    assert len(temporal) == 3 and all(r.contagem == 0 and r.media is None for r in temporal)
    assert all(r.nulos == 0 for r in profiling.null_counts(spark, empty).collect())
    assert all(r.taxa is None for r in stored_energy.ear_completeness(spark, empty).collect())
    dates = raw_quality.quality_date_validity(spark, empty).first()
    assert dates.datas_nulas == 0 and dates.data_minima is None


def test_answers_without_any_data(spark, empty):
    answers = ingest.ingest_summary(spark, empty).collect()
    assert len(answers) == 3 and {r.mensagem for r in answers} == {ingest.NOTHING_PROCESSED}
    assert [tuple(r) for r in landing.approx_distinct_reservoirs_by_day(spark, empty).collect()] == [(None, 0)]
    with pytest.raises(ValueError):
        ingest.ingest_summary(spark, empty, page=0)
    with pytest.raises(ValueError):
        ingest.ingest_summary(spark, empty, [(dt.date(2021, 1, 1), dt.date(2020, 1, 1))])
    assert sum(r.linhas for r in insight.trusted_table_layout(spark, empty).collect()) == 0


def test_queries_on_empty_ranges(spark, empty):
    page = query_api.range_query_page(spark, empty, dt.date(2023, 1, 1), dt.date(2023, 12, 31))
    assert page.count() == 0
    assert query_api.page_rows_as_json(spark, empty, dt.date(2023, 1, 1), dt.date(2023, 1, 2)).count() == 0
