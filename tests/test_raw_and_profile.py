"""Raw-layer checks, trusted-table profiles and gap fills against plain SQL."""

import pytest

from caudal.plans import landing, profiling as p, raw_quality as q
from tests.compare import assert_same

CASES = [
    (q.raw_quality_summary, q.RAW_QUALITY_SUMMARY_SQL),
    (q.quality_by_partition, q.QUALITY_BY_PARTITION_SQL),
    (q.quality_blank_pct, q.QUALITY_BLANK_PCT_SQL),
    (q.quality_numeric_format, q.QUALITY_NUMERIC_FORMAT_SQL),
    (q.quality_date_validity, q.QUALITY_DATE_VALIDITY_SQL),
    (q.category_profile, q.CATEGORY_PROFILE_SQL),
    (p.describe_numeric, p.DESCRIBE_NUMERIC_SQL),
    (p.describe_categorical, p.DESCRIBE_CATEGORICAL_SQL),
    (p.describe_temporal, p.DESCRIBE_TEMPORAL_SQL),
    (p.null_counts, p.NULL_COUNTS_SQL),
    (p.non_null_counts, p.NON_NULL_COUNTS_SQL),
    (p.ree_value_counts, p.REE_VALUE_COUNTS_SQL),
    (p.numeric_columns_with_nulls, p.NUMERIC_COLUMNS_WITH_NULLS_SQL),
    (p.impute_median, p.IMPUTE_MEDIAN_SQL),
    (p.impute_mean, p.IMPUTE_MEAN_SQL),
    (p.impute_mode, p.IMPUTE_MODE_SQL),
    (p.trusted_duplicate_keys, p.TRUSTED_DUPLICATE_KEYS_SQL),
    (landing.type_landed_rows, landing.TYPE_LANDED_ROWS_SQL),
    (landing.landed_file_inventory, landing.LANDED_FILE_INVENTORY_SQL),
    (landing.landing_lag_profile, landing.LANDING_LAG_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)
