"""A Parquet table that supports batched upserts and deletes by key."""

import json
import logging
import math
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from catalogrec.operators.joins import lookup_join
from catalogrec.schemas import (
    BOOLEAN,
    INT,
    LONG,
    enforce_schema,
    build_schema,
    get_column_types,
)
from catalogrec.session import task_count
from catalogrec.sources.tables import create_local_df
from catalogrec.storage import files

log = logging.getLogger(__name__)

MAX_RUNS = 16

# Maps each bucket to its run directories, oldest first, and their sizes in bytes.
Runs = dict[str, dict[str, int]]


class KeyedTable:
    """A merge-on-read table of change directories (runs), read as the latest version of each key.

    Rows are hashed into ``buckets`` by the first key column, and a batch adds a run only to the
    buckets it changes. A batch becomes visible once its manifest, which lists the active runs, is
    written: an interrupted batch is never read, and a replayed one is ignored. When a bucket
    exceeds ``most_runs`` runs, its newer runs are compacted, so a large old run is rewritten only
    once the later changes match it in size. Files are never deleted; ``superseded`` lists the runs
    that a retention policy may expire.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        most_runs: int = MAX_RUNS,
        buckets: int = 1,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.most_runs = most_runs
        self.buckets = self._receipt().get("buckets", buckets)

    def next_version(self) -> int:
        """Return the version of the next commit, or 0 if nothing has been committed."""
        count, step = 0, 1
        while step:
            if files.is_file(self.spark, self._receipt_path(count + step - 1)):
                count, step = count + step, 2 * step
            else:
                step //= 2
        is_incomplete = count and not files.read_json(
            self.spark, self._receipt_path(count - 1)
        )
        return count - 1 if is_incomplete else count

    def is_based_on(self, inputs: Sequence[str]) -> bool:
        """Return whether the table was initialized from these inputs and they are unchanged."""
        fingerprints = self._receipt().get("basis")
        return fingerprints is not None and fingerprints == files.fingerprints(
            self.spark, inputs
        )

    def start_from(self, build: Callable[[], DataFrame], inputs: Sequence[str]) -> None:
        """Overwrite the table with ``build()``, unless it was built from identical inputs."""
        if self.is_based_on(inputs):
            return
        version = self.next_version()
        fingerprints = files.fingerprints(self.spark, inputs)
        if version:
            log.warning("the inputs of %s have changed, so it starts anew", self.path)
        self._publish(
            version, self._write_changes(version, build(), cleared=None), fingerprints
        )

    def commit(
        self, version: int, df: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all rows for its keys, and delete other keys in ``cleared``."""
        expected = self.next_version()
        if version > expected:
            raise ValueError(
                f"{self.path} lacks batch {expected}, so it cannot take {version}"
            )
        if version < expected:
            return
        manifest = self._receipt()
        runs = _append_runs(
            manifest.get("runs", {}), self._write_changes(version, df, cleared)
        )
        self._publish(version, self._compacted(runs, version), manifest.get("basis"))

    def read(self, buckets: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of all or the given buckets. Later commits do not affect the result."""
        return self._live(self._latest(self._runs(buckets), lit(True)))

    def read_from(self, column: str, lower_bounds: Mapping[str, int]) -> DataFrame:
        """Read the given buckets, keeping rows where ``column`` is at least the bucket's bound.

        Updates must never decrease ``column``.
        """
        conditions = [
            f"_bucket = {bucket} AND {column} >= {bound}"
            for bucket, bound in lower_bounds.items()
        ]
        predicate = expr(" OR ".join(["_deleted", *conditions]))
        return self._live(self._latest(self._runs(lower_bounds), predicate))

    def least_by_bucket(self, df: DataFrame, value: Column) -> dict[str, int]:
        """Return the minimum ``value`` for each bucket that the keys in ``df`` hash to."""
        return dict(
            df.groupBy(self._bucket().cast("string")).agg(F.min(value)).collect()
        )

    def changed_by(self, version: int) -> list[str]:
        """Return the buckets that a committed batch wrote to."""
        return list(self._runs_in(f"changes/{version}"))

    def written_by(self, version: int) -> DataFrame:
        """Return the rows that a committed batch upserted."""
        return self._live(
            self._scan(_list_run_folders(self._runs_in(f"changes/{version}")))
        )

    def superseded(self) -> list[str]:
        """Return the paths of committed runs that the latest manifest no longer references."""
        next_version = self.next_version()
        active_dirs = set(_list_run_folders(self._runs()))
        run_paths = files.glob_paths(
            self.spark, files.join_path(self.path, "{changes,merged}/*/bucket=*")
        )
        return [
            path
            for path, parts in ((path, path.split("/")[-3:]) for path in run_paths)
            if int(parts[1]) < next_version and "/".join(parts) not in active_dirs
        ]

    def latest_receipt(self) -> str:
        """Return the latest manifest's path, which stage checkpoints can use to detect changes."""
        return self._receipt_path(self.next_version() - 1)

    def _receipt_path(self, version: int) -> str:
        return files.join_path(self.path, "versions", f"{version}.json")

    def _receipt(self) -> dict:
        return files.read_json(self.spark, self.latest_receipt())

    def _publish(
        self, version: int, runs: Runs, input_fingerprints: list | None
    ) -> None:
        manifest = {"buckets": self.buckets, "basis": input_fingerprints, "runs": runs}
        files.write_text(self.spark, self._receipt_path(version), json.dumps(manifest))

    def _runs(self, buckets: Collection[str] | None = None) -> Runs:
        runs = self._receipt().get("runs", {})
        return {
            bucket: dirs
            for bucket, dirs in runs.items()
            if buckets is None or bucket in buckets
        }

    def _runs_in(self, subdir: str) -> Runs:
        sizes = files.folder_sizes(self.spark, files.join_path(self.path, subdir))
        return {
            name.partition("=")[2]: {f"{subdir}/{name}": size}
            for name, size in sizes.items()
        }

    def _compacted(self, runs: Runs, version: int) -> Runs:
        buckets_over_limit = [
            bucket for bucket in runs if len(runs[bucket]) > self.most_runs
        ]
        to_compact = {
            bucket: _select_runs_to_compact(runs[bucket])
            for bucket in buckets_over_limit
        }
        if not to_compact:
            return runs
        # A tombstone must be retained as long as an older run may contain its key.
        fully_compacted = [
            int(bucket) for bucket in to_compact if to_compact[bucket] == runs[bucket]
        ]
        is_obsolete = col("_deleted") & col("_bucket").isin(fully_compacted)
        compacted_runs = self._write(
            self._latest(to_compact, lit(True)).filter(~is_obsolete),
            f"merged/{version}",
        )
        older_runs = {
            bucket: dict(list(runs[bucket].items())[: -len(to_compact[bucket])])
            for bucket in to_compact
        }
        return _append_runs(runs | older_runs, compacted_runs)

    def _bucket(self) -> Column:
        return pmod(xxhash64(self.keys[0]), lit(self.buckets))

    def _write_changes(
        self, version: int, df: DataFrame, cleared: DataFrame | None
    ) -> Runs:
        changes_df = enforce_schema(df, self.schema).withColumn("_deleted", lit(False))
        if cleared is not None:
            tombstones_df = cleared.select(*self.keys, lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        metadata_cols = {"_version": lit(version).cast(LONG), "_bucket": self._bucket()}
        return self._write(changes_df.withColumns(metadata_cols), f"changes/{version}")

    def _write(self, df: DataFrame, subdir: str) -> Runs:
        if self.buckets > 1:
            # Repartition by bucket, or every task would write a file to every bucket.
            num_tasks = task_count(self.spark)
            salt = pmod(F.hash(*self.keys), lit(math.ceil(num_tasks / self.buckets)))
            df = df.repartitionById(
                num_tasks, (salt * self.buckets + col("_bucket")).cast(INT)
            )
        writer = df.withColumn("bucket", col("_bucket")).write.partitionBy("bucket")
        writer = writer.option("partitionOverwriteMode", "static").mode("overwrite")
        writer.parquet(files.join_path(self.path, subdir))
        return self._runs_in(subdir)

    def _latest(self, runs: Runs, predicate: Column) -> DataFrame:
        """Return the latest version of each key among the rows matching ``predicate``.

        A bucket's oldest run is its largest, so only the newer runs are aggregated.
        """
        base_dirs = [next(iter(dirs)) for dirs in runs.values()]
        delta_dirs = [run_dir for dirs in runs.values() for run_dir in list(dirs)[1:]]
        base_df = self._scan(base_dirs).filter(predicate)
        if not delta_dirs:
            return base_df
        changes_df = self._scan(delta_dirs).filter(predicate)
        latest_versions_df = changes_df.groupBy(*self.keys).agg(
            F.max("_version").alias("_version")
        )
        return lookup_join(
            base_df, latest_versions_df, self.keys, "left_anti"
        ).unionByName(
            lookup_join(
                changes_df, latest_versions_df, [*self.keys, "_version"], "left_semi"
            )
        )

    def _scan(self, run_dirs: list[str]) -> DataFrame:
        file_schema = build_schema(
            **get_column_types(self.schema),
            _deleted=BOOLEAN,
            _version=LONG,
            _bucket=LONG,
        )
        if not run_dirs:
            return create_local_df(self.spark, [], file_schema)
        return self.spark.read.schema(file_schema).parquet(
            *(files.join_path(self.path, d) for d in run_dirs)
        )

    def _live(self, df: DataFrame) -> DataFrame:
        return df.filter(~col("_deleted")).select(*self.schema.names)


def _list_run_folders(runs: Runs) -> list[str]:
    return [run_dir for dirs in runs.values() for run_dir in dirs]


def _append_runs(runs: Runs, new_runs: Runs) -> Runs:
    return {
        bucket: runs.get(bucket, {}) | new_runs.get(bucket, {})
        for bucket in runs | new_runs
    }


def _select_runs_to_compact(runs: dict[str, int]) -> dict[str, int]:
    """Select the first run no larger than all newer runs combined, and every run after it.

    At least the last two runs are always selected.
    """
    sizes = list(runs.values())
    start = next(
        (i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])), -2
    )
    return dict(list(runs.items())[start:])
