"""Joins, alignments, stacks and column-set comparisons against their SQL statements."""

import pytest

from gaugeworks.plans import combine as c
from tests.conftest import assert_matches_sql, data_dir

CASES = [
    (c.chain_nodes_job, c.CHAIN_NODES_SQL),
    (c.list_join_suffix, c.LIST_JOIN_SUFFIX_SQL),
    (c.final_wide_frame, c.FINAL_WIDE_FRAME_SQL),
    (c.outer_align, c.OUTER_ALIGN_SQL),
    (c.key_difference, c.KEY_DIFFERENCE_SQL),
    (c.union_frames, c.UNION_FRAMES_SQL),
    (c.counter_gauge_join, c.COUNTER_GAUGE_JOIN_SQL),
    (c.schema_diff, c.SCHEMA_DIFF_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, fn, sql, data):
    root = data_dir(data)
    assert_matches_sql(fn(spark, root), root, sql)
