import pytest

from aerotab.plans import profiling as P
from compare import assert_matches_sql
from conftest import data_dir

CASES = {
    "row_audit": (P.row_audit, P.ROW_AUDIT_SQL),
    "distinct_counts": (P.distinct_counts, P.DISTINCT_COUNTS_SQL),
    "null_counts": (P.null_counts, P.NULL_COUNTS_SQL),
    "unparsable_value_counts": (P.unparsable_value_counts, P.UNPARSABLE_VALUE_COUNTS_SQL),
    "constant_columns": (P.constant_columns, P.CONSTANT_COLUMNS_SQL),
    "column_role_catalog": (P.column_role_catalog, P.COLUMN_ROLE_CATALOG_SQL),
    "summary_stats": (P.summary_stats, P.SUMMARY_STATS_SQL),
    "moment_stats": (P.moment_stats, P.MOMENT_STATS_SQL),
    "exact_quartiles": (P.exact_quartiles, P.EXACT_QUARTILES_SQL),
    "iqr_outlier_counts": (P.iqr_outlier_counts, P.IQR_OUTLIER_COUNTS_SQL),
    "iqr_inlier_rows": (P.iqr_inlier_rows, P.IQR_INLIER_ROWS_SQL),
    "category_frequencies": (P.category_frequencies, P.CATEGORY_FREQUENCIES_SQL),
    "top_categories": (P.top_categories, P.TOP_CATEGORIES_SQL),
    "flight_profile_report": (P.flight_profile_report, P.FLIGHT_PROFILE_REPORT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    base = data_dir(folder)
    assert_matches_sql(job(spark, base), sql, base)
