"""Each query against DuckDB SQL that states the same result, on two samples.

``sf0.01`` is a regular sample; ``odd`` carries NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest
from storepulse.plans import stream_queries as Q
from storepulse.plans import topic_queries as T
from tests.conftest import bag, duck_rows


STREAM_CASES = [
    (Q.count_history_sink, Q.COUNT_HISTORY_SINK_SQL),
    (Q.stream_event_counts_job, Q.STREAM_EVENT_COUNTS_JOB_SQL),
    (Q.skip_empty_batches, Q.SKIP_EMPTY_BATCHES_SQL),
    (Q.console_preview, Q.CONSOLE_PREVIEW_SQL),
    (Q.stream_fan_out, Q.STREAM_FAN_OUT_SQL),
    (Q.event_stream_source, Q.EVENT_STREAM_SOURCE_SQL),
    (Q.aggregate_stream_source, Q.AGGREGATE_STREAM_SOURCE_SQL),
    (Q.live_series, Q.LIVE_SERIES_SQL),
    (Q.live_series_job, Q.LIVE_SERIES_JOB_SQL),
    (Q.tumbling_window_counts, Q.TUMBLING_WINDOW_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", STREAM_CASES, ids=[q.__name__ for q, _ in STREAM_CASES])
def test_stream_query_matches_sql_on_odd_rows(spark, data_root, query, sql):
    data_dir = f"{data_root}/odd"
    got = bag(query(spark, data_dir).collect())
    want = bag(duck_rows(sql, data_dir))
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
