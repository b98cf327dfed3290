"""Tables and folders that change as a whole.

New data always goes to a fresh folder ``version=<id>``. It takes effect when a manifest that
names it is put in place, in one step: a writer that dies before leaves the old state, complete.
The manifest of a table lists the folder in force for each partition and the inputs taken in so
far, so data and progress can't disagree, and a stopped job goes on with the first input that
isn't listed. Readers that have started keep reading the files that they began with, since
folders no longer in force stay until they are cleaned up outside this library.

One writer at a time is assumed. A manifest grows with the number of partitions, like the file
list that Spark keeps of a table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Manifests:
    """Numbered JSON files under ``path``; the last one is in force."""

    def __init__(self, spark: SparkSession, path: str):
        self.jvm = spark.sparkContext._jvm
        self.folder = f"{path.rstrip('/')}/_manifests"
        self.files = self._path(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(name)

    def _names(self) -> list[str]:
        folder = self._path(self.folder)
        found = self.files.listStatus(folder) if self.files.exists(folder) else []
        return sorted(name for x in found if (name := x.getPath().getName()).endswith(".json") and name[0].isdigit())

    def latest(self) -> dict:
        names = self._names()
        if not names:
            return {}
        stream = self.files.open(self._path(f"{self.folder}/{names[-1]}"))
        try:
            return json.loads(self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def put(self, content: dict) -> None:
        """Write the next manifest under another name and rename it when it is whole."""
        names = self._names()
        number = int(names[-1].split(".")[0]) + 1 if names else 0
        draft = self._path(f"{self.folder}/_{uuid.uuid4().hex}")
        stream = self.files.create(draft, False)
        stream.write(bytearray(json.dumps(content).encode()))
        stream.close()
        if not self.files.rename(draft, self._path(f"{self.folder}/{number:012d}.json")):
            raise OSError(f"can't put manifest {number} of {self.folder} in place")

    def partitions(self, folder: str, depth: int) -> list[str]:
        """The partition folders below ``folder``, relative to it."""
        found = self.files.globStatus(self._path(folder + "/*=*" * depth)) or []
        return ["/".join(x.getPath().toString().split("/")[-depth:]) for x in found]


class VersionedTable:
    """A partitioned Parquet table whose updates take effect as a whole."""

    def __init__(self, spark: SparkSession, path: str, partition_by: Sequence[str]):
        self.spark, self.path, self.partition_by = spark, path.rstrip("/"), list(partition_by)
        self.manifests = Manifests(spark, path)

    def inputs(self) -> set[str]:
        """The inputs that the table holds."""
        return set(self.manifests.latest().get("inputs", []))

    def read(self) -> DataFrame:
        """The table in force; it must have been written at least once."""
        state = self.manifests.latest()
        if "schema" not in state:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self._load(state["schema"], state["folders"])

    def _load(self, schema: dict, folders: dict[str, str]) -> DataFrame:
        columns = T.StructType.fromJson(schema)
        if not folders:
            return self.spark.createDataFrame([], columns)
        # partition values are read with the written types, not inferred from folder names
        stored = T.StructType([*columns.fields, T.StructField("version", T.StringType())])
        paths = [f"{self.path}/{version}/{name}" for name, version in folders.items()]
        return self.spark.read.schema(stored).option("basePath", self.path).parquet(*paths).select(*columns.names)

    def start_over(self) -> None:
        """Forget all rows and inputs."""
        if self.manifests.latest():
            self.manifests.put({})

    def update(self, rows: DataFrame, merge: Callable[[DataFrame], DataFrame], inputs: Iterable[str] = (),
               match: Sequence[str] | None = None) -> None:
        """Merge ``rows`` into the partitions that they touch and take note of their ``inputs``.

        ``merge`` gets the new rows together with the stored ones of these partitions (with the
        columns of ``rows``) and returns what replaces them. Stored partitions are touched if they
        agree with a new row in the partition columns ``match``, by default in all. Partition values
        must be neither null nor empty, which folder names can't hold.
        """
        state = self.manifests.latest()
        folders, match = state.get("folders", {}), list(match or self.partition_by)
        touched = {tuple(r) for r in rows.select(*[F.col(c).cast("string") for c in match]).distinct().collect()}
        old = {name: version for name, version in folders.items() if self._values(name, match) in touched}
        if old:
            rows = self._load(state["schema"], old).select(*rows.columns).unionByName(rows)
        merged = merge(rows)
        version = f"version={uuid.uuid4().hex}"
        merged.write.partitionBy(*self.partition_by).parquet(f"{self.path}/{version}")
        written = self.manifests.partitions(f"{self.path}/{version}", len(self.partition_by))
        kept = {name: folder for name, folder in folders.items() if name not in old}
        self.manifests.put({"schema": json.loads(merged.schema.json()), "folders": kept | dict.fromkeys(written, version),
                            "inputs": sorted({*state.get("inputs", []), *inputs})})

    @staticmethod
    def _values(name: str, columns: Sequence[str]) -> tuple[str, ...]:
        values = dict(part.split("=", 1) for part in name.split("/"))
        return tuple(unquote(values[c]) for c in columns)


def publish_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a fresh folder, then make it the one in force at ``path``."""
    folder = f"{path.rstrip('/')}/version={uuid.uuid4().hex}"
    write(folder)
    Manifests(spark, path).put({"folder": folder.rsplit("/", 1)[1]})
    return folder


def current_folder(spark: SparkSession, path: str) -> str:
    """The folder in force at ``path``."""
    state = Manifests(spark, path).latest()
    if "folder" not in state:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return f"{path.rstrip('/')}/{state['folder']}"
