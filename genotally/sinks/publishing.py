"""Commit protocol for replacing output so that readers never treat partial writes as complete.

New output is written to a staging folder and then moved into place. A manifest in the output folder
lists the published entries and is marked complete last. Previous output is never deleted: it is
moved to `_superseded` in the same folder, which Spark ignores. Unrelated files are left in place.
"""

import json
import threading
import time
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from genotally.runtime import storage
from genotally.runtime.jobs import run_concurrently
from genotally.runtime.moves import move_all
from genotally.sinks.files import FileWriteSpec, write_files

_MANIFEST = "_published.json"
_SUPERSEDED = "_superseded"
_extension_lock = threading.Lock()


@dataclass(frozen=True)
class OutputFolder:
    """An output folder whose entries are replaced as a unit."""

    path: str

    def record(self) -> dict | None:
        """Return the latest publication's metadata, or None if it is missing or incomplete."""
        return self._manifest()["record"]

    def lost_entries(self) -> list[str]:
        """Return the published entries that are missing or have changed size."""
        existing = storage.list_children(self.path)
        return [
            name
            for name, n_bytes in self._manifest()["entries"].items()
            if name not in existing
            or n_bytes not in (None, storage.data_bytes(existing[name]))
        ]

    def replace(
        self,
        staged: Mapping[str, str],
        record: dict | None = None,
        keep: Collection[str] = (),
    ) -> None:
        """Publish `staged` paths under their names, superseding previous entries not in `keep`."""
        previous = self._manifest()["entries"]
        self._write_manifest(previous | dict.fromkeys(staged), record=None)
        retained = {name: n_bytes for name, n_bytes in previous.items() if name in keep}
        self._write_manifest(
            retained | self._move_in(staged, set(previous) - set(retained)),
            record or {},
        )

    def extend(self, staged: Mapping[str, str], record: dict) -> None:
        """Add entries and metadata to a completed publication without marking it incomplete."""
        new_entries = self._move_in(staged)
        with _extension_lock:
            manifest = self._manifest()
            self._write_manifest(
                manifest["entries"] | new_entries, manifest["record"] | record
            )

    def _move_in(
        self, staged: Mapping[str, str], outdated: Collection[str] = ()
    ) -> dict[str, int]:
        """Archive superseded entries, move staged ones into place and return the new sizes."""
        sizes = {name: storage.data_bytes(path) for name, path in staged.items()}
        archive_id = storage.unique_name(time.strftime("%Y%m%dT%H%M%SZ", time.gmtime()))
        move_all(
            {
                path: f"{self.path}/{_SUPERSEDED}/{archive_id}/{name}"
                for name, path in storage.list_children(self.path).items()
                if name in outdated or name in staged
            }
        )
        move_all({path: f"{self.path}/{name}" for name, path in staged.items()})
        return sizes

    def _manifest(self) -> dict:
        path = f"{self.path}/{_MANIFEST}"
        if not storage.exists(path):
            return {"entries": {}, "record": None}
        with storage.open_file(path) as file:
            manifest = json.loads(file.read())
        sizes = dict.fromkeys(manifest["entries"]) | manifest.get("sizes", {})
        return {"entries": sizes, "record": manifest["record"]}

    def _write_manifest(
        self, sizes: Mapping[str, int | None], record: dict | None
    ) -> None:
        temp_path = f"{self.path}/{storage.unique_name('_draft')}"
        manifest = {"entries": sorted(sizes), "sizes": sizes, "record": record}
        with storage.create_file(temp_path) as out:
            out.write(json.dumps(manifest, indent=2).encode())
        storage.move(temp_path, f"{self.path}/{_MANIFEST}")


def publish(
    folder: str, *files: FileWriteSpec, **tables: DataFrame
) -> dict[str, DataFrame]:
    """Replace the output in `folder` with `files` and a `<name>.parquet` for each table.

    Return the tables, read back from their published paths.
    """
    folder = storage.qualify(folder)
    spark = [*(spec.rows for spec in files), *tables.values()][0].sparkSession
    staging = storage.WorkFolder(folder, "_staging")
    write_actions = [partial(write_files, staging.path, *files)]
    write_actions += [
        partial(df.write.parquet, f"{staging.path}/{name}.parquet")
        for name, df in tables.items()
    ]
    run_concurrently(spark, write_actions)
    OutputFolder(folder).replace(storage.list_children(staging.path))
    staging.discard()
    return {
        name: spark.read.schema(df.schema).parquet(
            storage.escape_glob(f"{folder}/{name}.parquet")
        )
        for name, df in tables.items()
    }
