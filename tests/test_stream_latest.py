"""Latest revisions over a stream: late rows, ties, restarts and a plan that doesn't grow."""

from __future__ import annotations

import random
import tempfile

import pandas as pd

from sitemigrate.plans.legacy import latest_revision
from sitemigrate.sources.schemas import SOURCE_SCHEMAS
from sitemigrate.streaming.latest import newest_only, stream_latest_revision

from .conftest import odd_dir


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_equals_the_batch_job(spark):
    assert rows_of(stream_latest_revision(spark, odd_dir())) == rows_of(latest_revision(spark, odd_dir()))


def test_late_rows_and_restarts(spark):
    rng = random.Random(6)
    source, state = tempfile.mkdtemp(prefix="site-"), tempfile.mkdtemp(prefix="state-")
    rows = [(rng.choice([None, *range(9)]), d, rng.choice([None, 1, 1, 1, 2, 3]), str(d)) for d in range(60)]
    plans = set()
    for start in range(0, 60, 15):
        batch = spark.createDataFrame(rows[start:start + 15], SOURCE_SCHEMAS["content_field_class"])
        batch.repartition(3).write.mode("append").parquet(f"{source}/content_field_class.parquet")
        # Each call restarts the stream and works through the new files one by one.
        found = stream_latest_revision(spark, source, state, files_per_batch=1)
        assert rows_of(found) == rows_of(latest_revision(spark, source))
        plans.add(found._jdf.queryExecution().analyzed().treeString().count("\n"))
    assert len(plans) == 1


def test_one_call_handles_many_items():
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    state, columns = State(), ["nid", "vid"]
    handle = newest_only("nid", "vid", columns)

    def passed(*rows):
        parts = iter([pd.DataFrame(list(rows), columns=columns)])
        return [tuple(r) for part in handle((0,), parts, state) for r in part.to_numpy().tolist()]

    assert passed((1, 5), (2, 3), (1, 4), (2, 3)) == [(1, 5), (2, 3), (2, 3)]
    assert passed((2, 2), (1, 5), (3, 1), (2, 4)) == [(1, 5), (3, 1), (2, 4)]
