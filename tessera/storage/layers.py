"""A layered table store with all-or-nothing publishing.

Each load writes all of its tables under a new run folder of the layer and counts the
rows written. Only when every table has been written does it write the run's commit
record; readers resolve a layer to its latest committed run. A failed or stopped load
therefore leaves the published layer exactly as it was, and a restarted load simply
writes a new run.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.storage.workspace import job_folder

COMMIT_SCHEMA = "run STRING, label STRING, table_name STRING, rows BIGINT, path STRING, committed_at TIMESTAMP"


class Warehouse:
    """Tables of the bronze, silver and gold layers under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, layer: str, run: str, table: str) -> str:
        return f"{self.root}/{layer}/runs/{run}/{table}"

    def _commit_path(self, layer: str) -> str:
        return f"{self.root}/{layer}/_commits"

    def new_run(self, label: str) -> str:
        """A run id that sorts after earlier runs."""
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}-{label}"

    def write_table(self, layer: str, run: str, table: str, df: DataFrame) -> int:
        """Write one table of a run and return the number of rows written, read from the
        Parquet footers of the written files (no data is scanned again)."""
        path = self.table_path(layer, run, table)
        df.write.parquet(path)
        return self.spark.read.parquet(path).count()

    def commit(
        self, layer: str, run: str, label: str, counts: dict[str, int],
        carried: dict[str, tuple[list[str], int]] | None = None,
    ) -> None:
        """Publish a run: after this its tables, plus the ``carried`` (folders, rows) of
        tables it keeps from the previous run, are what the layer resolves to."""
        now = self.spark.range(1).select(F.current_timestamp()).first()[0]
        rows = [(run, label, name, n, self.table_path(layer, run, name), now) for name, n in counts.items()]
        for name, (paths, n) in (carried or {}).items():
            if name not in counts:
                rows += [(run, label, name, n, path, now) for path in paths]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.json(
            f"{self._commit_path(layer)}/run={run}"
        )

    def commits(self, layer: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self._commit_path(layer)}/run=*")
        except AnalysisException:
            return None

    def current_run(self, layer: str, label: str | None = None) -> tuple[str, dict[str, int]] | None:
        """Latest committed run of a layer (optionally with a given label) and its counts."""
        commits = self.commits(layer)
        if commits is None:
            return None
        if label is not None:
            commits = commits.where(F.col("label") == F.lit(label))
        latest = commits.agg(F.max("run")).first()[0]
        if latest is None:
            return None
        rows = commits.where(F.col("run") == F.lit(latest)).select("table_name", "rows").collect()
        return latest, {r["table_name"]: int(r["rows"]) for r in rows}

    def write_layer(self, layer: str, label: str, frames: dict[str, DataFrame]) -> tuple[str, dict[str, int]]:
        """Write every table of a layer under a new run, side by side, and commit it last."""
        run = self.new_run(label)
        counts = self.write_tables(layer, run, frames)
        self.commit(layer, run, label, counts)
        return run, counts

    def write_tables(self, layer: str, run: str, frames: dict[str, DataFrame]) -> dict[str, int]:
        """Write tables of a run side by side and return their row counts."""
        with ThreadPoolExecutor(max(1, len(frames))) as pool:
            rows = pool.map(lambda name: self.write_table(layer, run, name, frames[name]), frames)
            return dict(zip(frames, rows))

    def create_tables(self, layer: str, schemas: dict[str, StructType]) -> None:
        """Publish an empty table for each of ``schemas`` that the layer does not hold."""
        held = self.tables(layer)
        absent = {n: self.spark.createDataFrame([], s) for n, s in schemas.items() if n not in held}
        if absent:
            self.replace_tables(layer, "create", absent)

    def refresh_table(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Replace one table of a layer by ``df`` and return it as published."""
        run, _ = self.replace_tables(layer, "refresh", {table: df})
        self.publish_views(layer, run, [table])
        return self.read_written(layer, run, table)

    def tables(self, layer: str, run: str | None = None) -> dict[str, tuple[list[str], int]]:
        """(folders, rows) of every table of the layer's latest (or a given) committed
        run. A table is the union of its folders; appends add folders. A layer without a
        committed run has no tables."""
        commits = self.commits(layer)
        if commits is None and run is None:
            return {}
        if commits is None:
            raise ValueError(f"layer {layer} has no committed run")
        if run is None:
            run = commits.agg(F.max("run")).first()[0]
        rows = commits.where(F.col("run") == F.lit(run)).select("table_name", "path", "rows").collect()
        if not rows:
            raise ValueError(f"layer {layer} has no committed run {run}")
        out: dict[str, tuple[list[str], int]] = {}
        for r in rows:
            paths, _ = out.get(r["table_name"], ([], 0))
            out[r["table_name"]] = (sorted(paths + [r["path"]]), int(r["rows"]))
        return out

    def read(self, layer: str, table: str, run: str | None = None, schema: str | None = None) -> DataFrame:
        """A table of the layer's current (or a given) committed run, optionally read
        with an explicit schema (columns missing from some folders read as NULL, and a
        missing table as an empty one)."""
        held = self.tables(layer, run)
        if schema is None:
            return self.spark.read.parquet(*held[table][0])
        if table not in held:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*held[table][0])

    def read_written(self, layer: str, run: str, table: str) -> DataFrame:
        """A table this run has written, before the run is committed."""
        return self.spark.read.parquet(self.table_path(layer, run, table))

    def replace_tables(self, layer: str, label: str, frames: dict[str, DataFrame]) -> tuple[str, dict[str, int]]:
        """Publish new versions of some tables of a layer; the layer's other tables are
        carried over by reference, not copied."""
        current = self.tables(layer)
        run = self.new_run(label)
        counts = self.write_tables(layer, run, frames)
        self.commit(layer, run, label, counts, carried=current)
        return run, {**{n: c for n, (_, c) in current.items()}, **counts}

    def append_to_table(self, layer: str, label: str, table: str, df: DataFrame) -> tuple[str, int]:
        """Publish ``df`` as an addition to a table of the layer: it is written to a new
        folder and the table's folder list grows by one; nothing is rewritten."""
        current = self.tables(layer)
        run = self.new_run(label)
        added = self.write_table(layer, run, table, df)
        paths, rows = current.get(table, ([], 0))
        carried = {**current, table: (paths + [self.table_path(layer, run, table)], rows + added)}
        self.commit(layer, run, label, {}, carried=carried)
        return run, added

    def update_tables(
        self, layer: str, label: str, replaced: dict[str, DataFrame], appended: dict[str, DataFrame]
    ) -> str:
        """Publish new versions of some tables and additions to others in one commit; the
        layer's remaining tables are carried over. Returns the run."""
        current, run = self.tables(layer), self.new_run(label)
        counts = self.write_tables(layer, run, {**replaced, **appended})
        for name in appended:
            paths, rows = current.get(name, ([], 0))
            current[name] = (paths + [self.table_path(layer, run, name)], rows + counts.pop(name))
        self.commit(layer, run, label, counts, carried=current)
        return run

    def publish_views(self, layer: str, run: str, tables: list[str]) -> None:
        """Session views ``<layer>_<table>`` over one committed run."""
        paths = self.tables(layer, run)
        for table in tables:
            self.spark.read.parquet(*paths[table][0]).createOrReplaceTempView(f"{layer}_{table}")


def job_warehouse(spark: SparkSession) -> Warehouse:
    """The warehouse that registered jobs write to (see ``job_folder``)."""
    return Warehouse(spark, job_folder(spark, "warehouse"))


def report(spark: SparkSession, layer: str, counts: dict[str, int]) -> DataFrame:
    """A (layer, table_name, rows) report of one load."""
    return spark.createDataFrame(
        [(layer, name, n) for name, n in counts.items()], "layer STRING, table_name STRING, rows BIGINT"
    )
