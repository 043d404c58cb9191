"""Stage checkpoints: stored outputs that later runs reuse if they are complete and up to date."""

import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from catalogrec.sources.tables import read_table, table_path
from catalogrec.storage import files
from catalogrec.storage.publish import Layout, publish

log = logging.getLogger(__name__)


class StageCheckpoints:
    """Checkpoints for pipeline stages, stored in one directory.

    When a stage finishes, a manifest records its settings and the fingerprints of its input and
    output files. The stage is skipped only if all three still match, so a partially written or
    stale table is recomputed, along with every downstream stage.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def paths(self, *names: str) -> list[str]:
        """Return the table paths of these stages, for use as inputs to downstream stages."""
        return [table_path(self.folder, name) for name in names]

    def table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        inputs: Sequence[str],
        settings: object = None,
        layout: Layout = (),
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Return a stage's table, calling ``build`` only if its checkpoint cannot be reused."""
        schema_json = self.step(
            name,
            lambda: publish(
                build(), self.folder, name, layout, options
            ).schema.jsonValue(),
            inputs,
            self.paths(name),
            (settings, layout),
        )
        return read_table(
            self.spark, self.folder, name, StructType.fromJson(schema_json)
        )

    def step(
        self,
        name: str,
        run: Callable[[], dict],
        inputs: Sequence[str],
        outputs: Sequence[str],
        settings: object = None,
    ) -> dict:
        """Call ``run`` unless its checkpoint is still valid, and return its JSON summary."""
        manifest_path = files.join_path(self.folder, "_finished", f"{name}.json")
        cache_key = {
            "settings": repr(settings),
            "inputs": files.fingerprints(self.spark, inputs),
        }
        manifest = files.read_json(self.spark, manifest_path)
        outputs_match = manifest.get("outputs") == files.fingerprints(
            self.spark, outputs
        )
        if outputs_match and manifest["basis"] == cache_key:
            log.info("%s is up to date", name)
            return manifest["summary"]
        if manifest:
            files.write_text(self.spark, manifest_path, "{}")
        log.info("computing %s", name)
        summary = run()
        output_fingerprints = files.fingerprints(self.spark, outputs)
        manifest = {
            "basis": cache_key,
            "outputs": output_fingerprints,
            "summary": summary,
        }
        files.write_text(self.spark, manifest_path, json.dumps(manifest))
        return summary
