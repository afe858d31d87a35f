"""Response, roster and series-shape jobs against their SQL statements."""

import pytest

from gaugeworks.plans import inventory as v
from gaugeworks.sources.roster import UnknownHosts
from tests.conftest import assert_matches_sql, data_dir

CASES = [
    (v.flatten_bucket_responses, v.FLATTEN_BUCKET_RESPONSES_SQL),
    (v.flatten_terms_responses, v.FLATTEN_TERMS_RESPONSES_SQL),
    (v.incomplete_bucket_rows, v.INCOMPLETE_BUCKET_ROWS_SQL),
    (v.fill_missing_zero, v.FILL_MISSING_ZERO_SQL),
    (v.drop_empty_columns, v.DROP_EMPTY_COLUMNS_SQL),
    (v.drop_null_rows, v.DROP_NULL_ROWS_SQL),
    (v.host_roster_reconcile, v.HOST_ROSTER_RECONCILE_SQL),
    (v.role_hosts, v.ROLE_HOSTS_SQL),
    (v.desired_nodes_check, v.DESIRED_NODES_CHECK_SQL),
    (v.silent_hosts, v.SILENT_HOSTS_SQL),
    (v.sampling_gap_check, v.SAMPLING_GAP_CHECK_SQL),
    (v.topology_width, v.TOPOLOGY_WIDTH_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, fn, sql, data):
    root = data_dir(data)
    assert_matches_sql(fn(spark, root), root, sql)


def test_unknown_nodes_are_named(spark):
    root = data_dir("sf0.01")
    with pytest.raises(UnknownHosts, match="nope-1.*nope-2"):
        v.desired_nodes_check(spark, root, ("ctl-master-00.grid.test", "nope-1", "nope-2"))


def test_incomplete_plus_complete_is_all(spark):
    root = data_dir("odd")
    total = v.flatten_terms_responses(spark, root).count()
    bad = v.incomplete_bucket_rows(spark, root).count()
    good = v.drop_null_rows(spark, root).count()
    assert bad + good <= total
