"""Tables of one lakehouse: folders under a root, registered by name in the session catalog.

Writes never overwrite the folder a table is read from. A table that is merged into (a type 1
dimension, the fact) is written to a new version folder and the catalog name is then pointed at
it, so a failed write leaves the previous version readable. Names are two-part
(``silver.sales``, ``gold.products``); a name counts as present in a lake only when it points
inside that lake's root, so two lakes in one session never read each other's tables.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


class Lake:
    """Folders and catalog names of one lakehouse rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def folder(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def prepare(self, database: str) -> None:
        """Create a database of this lake ahead of concurrent writers."""
        self._ensure_database(database)

    def _ensure_database(self, database: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.root}/_catalog/{database}.db'"
        )

    def location(self, name: str) -> str | None:
        """Folder a registered name points to, or None when the name is absent."""
        if not self.spark.catalog.tableExists(name):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        for row in rows:
            if row["col_name"] == "Location":
                return row["data_type"]
        return None

    def has_table(self, name: str) -> bool:
        """Whether ``name`` is registered and points inside this lake."""
        loc = self.location(name)
        return loc is not None and _strip_scheme(loc).startswith(_strip_scheme(self.root) + "/")

    def stored_folder(self, name: str) -> str | None:
        """The newest complete folder written for ``name`` under this lake's root, if any."""
        jvm_path = self.spark._jvm.org.apache.hadoop.fs.Path
        top = jvm_path(self.folder(*name.split(".")))
        files = top.getFileSystem(self.spark._jsc.hadoopConfiguration())

        def complete(folder) -> bool:
            return files.exists(jvm_path(folder, "_SUCCESS"))

        if not files.exists(top):
            return None
        found = [s.getPath() for s in files.listStatus(top) if s.getPath().getName().startswith("v-")]
        versions = sorted(p.toString() for p in found if complete(p))
        return versions[-1] if versions else top.toString() if complete(top) else None

    def register(self, name: str, folder: str) -> bool:
        """Register ``name`` over ``folder`` if absent; re-point a name of another lake.

        Returns True when the catalog changed. A name already pointing at ``folder`` is left
        in place.
        """
        database = name.split(".")[0]
        self._ensure_database(database)
        current = self.location(name)
        if current is None:
            # Bronze folders hold one folder a load.
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} USING parquet "
                f"OPTIONS (recursiveFileLookup 'true') LOCATION '{folder}'"
            )
            return True
        if _strip_scheme(current).rstrip("/") != _strip_scheme(folder).rstrip("/"):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
            self.spark.catalog.refreshTable(name)
            return True
        return False

    def overwrite(self, df: DataFrame, name: str) -> DataFrame:
        """Replace a rebuildable table (silver) in place and register it; returns it by name."""
        layer, table = name.split(".")
        folder = self.folder(layer, table)
        df.write.mode("overwrite").parquet(folder)
        changed = self.register(name, folder)
        if not changed:
            self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def write_version(self, df: DataFrame, name: str, **write_options) -> DataFrame:
        """Write ``df`` to a new version folder, then point ``name`` at it; returns it by name."""
        layer, table = name.split(".")
        # Names sort by the time of writing, so the newest version is found again later.
        folder = f"{self.folder(layer, table)}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"
        writer = df.write.mode("errorifexists")
        for key, value in write_options.items():
            writer = writer.option(key, value)
        writer.parquet(folder)
        self.register(name, folder)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def table(self, name: str) -> DataFrame | None:
        """The table by name, else None. A table that an earlier process stored is registered."""
        if not self.has_table(name):
            folder = self.stored_folder(name)
            if folder is None:
                return None
            self.register(name, folder)
        return self.spark.table(name)


def _strip_scheme(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path
