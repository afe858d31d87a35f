"""Jobs over the wide system frame against their SQL statements."""

import pytest

from gaugeworks.plans import wide as w
from tests.conftest import assert_matches_sql, data_dir

CASES = [
    (w.frame, w.SYSTEM_FRAME_SQL),
    (w.key_range_exclusive, w.KEY_RANGE_EXCLUSIVE_SQL),
    (w.checked_column_select, w.CHECKED_COLUMN_SELECT_SQL),
    (w.composite_filter, w.COMPOSITE_FILTER_SQL),
    (w.unpivot_metrics, w.UNPIVOT_METRICS_SQL),
    (w.upsample_rows, w.UPSAMPLE_ROWS_SQL),
    (w.column_stats, w.COLUMN_STATS_SQL),
    (w.mean_normalise, w.MEAN_NORMALISE_SQL),
    (w.zscore_scale, w.ZSCORE_SCALE_SQL),
    (w.denormalise, w.DENORMALISE_SQL),
    (w.variance_select, w.VARIANCE_SELECT_SQL),
    (w.pearson_matrix, w.PEARSON_MATRIX_SQL),
    (w.spearman_matrix, w.SPEARMAN_MATRIX_SQL),
    (w.mean_abs_distance, w.MEAN_ABS_DISTANCE_SQL),
    (w.euclid_distance, w.EUCLID_DISTANCE_SQL),
    (w.point_detection, w.POINT_DETECTION_JOB_SQL),
    (w.point_rules_exact_base, w.POINT_RULES_EXACT_BASE_SQL),
    (w.label_backjoin, w.LABEL_BACKJOIN_SQL),
    (w.zero_rule_baseline, w.ZERO_RULE_BASELINE_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, fn, sql, data):
    root = data_dir(data)
    assert_matches_sql(fn(spark, root), root, sql)
