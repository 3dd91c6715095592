"""Target storage with all-or-nothing publication.

Each run writes every target to a fresh folder under ``<target>/runs/<run_id>/`` and
records it in an append-only event log, ``<target>/_log``, one small JSON file per event.
A run becomes visible only through its 'published' event, which names the folder of every
target at once: readers never see a partial publication, and a run that stops or fails
before publishing leaves the previous publication in place. Nothing is ever overwritten
or deleted, so a restarted run can keep what a stopped one finished.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

from .tables import table_path

LOG_SCHEMA = ("seq bigint, run_id string, event string, target string, path string, "
              "row_count bigint, detail string, ts double")


@dataclass(frozen=True)
class Written:
    target: str
    path: str
    row_count: int


class TargetStore:
    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.log_path = f"{self.location}/_log"
        self._seq: int | None = None

    # -- the event log -------------------------------------------------------------------
    def events(self) -> list:
        """All events in order. The log holds a handful of rows per run."""
        try:
            df = self.spark.read.schema(LOG_SCHEMA).json(self.log_path)
            return sorted(df.collect(), key=lambda r: (r.seq, r.ts))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def _append(self, run_id: str, event: str, target: str | None = None,
                path: str | None = None, row_count: int | None = None,
                detail: dict | None = None) -> None:
        if self._seq is None:
            self._seq = max((e.seq for e in self.events()), default=0)
        self._seq += 1
        seq = self._seq
        row = (seq, run_id, event, target, path, row_count,
               json.dumps(detail, sort_keys=True) if detail is not None else None, time.time())
        (self.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1)
         .write.mode("append").json(self.log_path))

    # -- runs -----------------------------------------------------------------------------
    def start_run(self, fingerprint: str) -> str:
        run_id = f"{int(time.time())}-{uuid.uuid4().hex[:12]}"
        self._append(run_id, "started", detail={"fingerprint": fingerprint})
        return run_id

    def write_target(self, run_id: str, target: str, df: DataFrame) -> Written:
        """Write one target to a folder of its own and record it once the write commits.

        Its rows are counted while they are written.
        """
        path = f"{self.location}/runs/{run_id}/{target}-{uuid.uuid4().hex[:8]}"
        rows = Observation()
        df.observe(rows, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        count = rows.get.get("rows", 0)
        self._append(run_id, "written", target, path, count)
        return Written(target, path, count)

    def publish(self, run_id: str, written: dict[str, Written], detail: dict | None = None
                ) -> None:
        targets = {name: {"path": w.path, "row_count": w.row_count}
                   for name, w in written.items()}
        self._append(run_id, "published", detail={"targets": targets, **(detail or {})})

    # -- reading back ---------------------------------------------------------------------
    def published(self) -> dict[str, Written]:
        """The targets of the latest publication, empty when nothing was published."""
        pubs = [e for e in self.events() if e.event == "published"]
        if not pubs:
            return {}
        targets = json.loads(pubs[-1].detail)["targets"]
        return {name: Written(name, t["path"], t["row_count"]) for name, t in targets.items()}

    def published_run(self) -> str | None:
        pubs = [e for e in self.events() if e.event == "published"]
        return pubs[-1].run_id if pubs else None

    def open_run(self, fingerprint: str) -> tuple[str, dict[str, Written]] | None:
        """The latest run on these sources that started but never published, with the
        targets it finished."""
        events = self.events()
        started = [e for e in events if e.event == "started"
                   and json.loads(e.detail).get("fingerprint") == fingerprint]
        if not started:
            return None
        run_id = started[-1].run_id
        if any(e.event == "published" and e.run_id == run_id for e in events):
            return None
        done = {e.target: Written(e.target, e.path, e.row_count) for e in events
                if e.event == "written" and e.run_id == run_id}
        return run_id, done

    def fingerprint_of_published(self) -> str | None:
        run = self.published_run()
        for e in self.events():
            if e.event == "started" and e.run_id == run:
                return json.loads(e.detail).get("fingerprint")
        return None

    def read(self, target: str) -> DataFrame:
        return self.spark.read.parquet(self.published()[target].path)

    def counts_frame(self, written: dict[str, Written], order: tuple[str, ...]) -> DataFrame:
        rows = [(name, int(written[name].row_count)) for name in order]
        return self.spark.createDataFrame(rows, "target string, row_count bigint")


def source_fingerprint(spark: SparkSession, location: str, names, purpose: str) -> str:
    """Identity of a source snapshot (path, size and time of its files) and its purpose.

    ``purpose`` names the kind of run and its settings. Spark lists the files and sums them up,
    without opening them or gathering their names in one place.
    """
    tables = [spark.read.format("binaryFile").option("recursiveFileLookup", "true")
              .load(table_path(location, name)).select("path", "length", "modificationTime")
              for name in names]
    files = reduce(DataFrame.unionByName, tables)
    count, total = files.agg(
        F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(20,0)"))).first()
    return uuid.uuid5(uuid.NAMESPACE_URL, f"{purpose}\n{location}\n{count}\n{total}").hex


def empty_like(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl).select("*").where(F.lit(False))
