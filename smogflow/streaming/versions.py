"""Tables that are replaced as a whole while others read them.

A table is a folder of data folders and of commit files.  Each commit file names
the data folders that make up one version; a version exists once its file is
complete, so readers see either all of a change or nothing of it, also after a
restart.  Data folders are never changed.  A commit also notes how far each
input had been taken in, so that a repeated micro-batch is recognised.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

KEPT_VERSIONS = 3  # what readers that have begun may still need


def _fs_path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def delete_path(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """The names directly below ``path``, none if it does not exist."""
    fs, p = _fs_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


@dataclass(frozen=True)
class Version:
    number: int = -1
    parts: dict[str, str] = field(default_factory=dict)  # name of each part and its data folder
    done: dict[str, int] = field(default_factory=dict)  # last batch taken in from each input


class VersionedTable:
    """A table of parquet files with whole versions.

    With ``view_name`` the table can be queried under that name in SQL; the
    view follows every version that this object writes.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, view_name: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.view_name = view_name
        self._made: list[str] = []
        self._versions: list[Version] = []

    def latest(self) -> Version:
        """The newest complete version; number -1 if there is none."""
        return next((v for v in map(self._version, reversed(self._commits())) if v), Version())

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """The rows of the newest version, or of some of its parts."""
        folders = self.latest().parts
        if parts is not None:
            folders = {name: folders[name] for name in parts if name in folders}
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.path}/{folder}" for folder in folders.values()]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, rows: DataFrame, keep: bool = True, done: dict[str, int] | None = None) -> None:
        """A new version with ``rows``, added to the earlier ones or (``keep=False``) in their place."""
        folder = self._store(rows.select(*self.schema.names).write)
        self._commit({folder: folder}, keep, done)

    def write_parts(self, rows: DataFrame, part: str, done: dict[str, int] | None = None) -> None:
        """A new version in which the rows of each value of the column ``part`` replace that part.

        Parts without rows keep their files.
        """
        folder = self._store(rows.select(*self.schema.names, part).write.partitionBy(part))
        names = [n.split("=", 1)[1] for n in list_names(self.spark, f"{self.path}/{folder}") if "=" in n]
        self._commit({name: f"{folder}/{part}={name}" for name in names}, True, done)

    def unused(self) -> list[str]:
        """Data folders that no recent version needs, left by runs that ended early or by earlier runs."""
        recent = filter(None, map(self._version, self._commits()[-KEPT_VERSIONS:]))
        needed = {folder.split("/")[1] for version in recent for folder in version.parts.values()}
        return [f"{self.path}/data/{n}" for n in list_names(self.spark, f"{self.path}/data") if n not in needed]

    def register(self) -> None:
        if self.view_name:
            self.read().createOrReplaceTempView(self.view_name)

    def _commits(self) -> list[str]:
        return [n for n in list_names(self.spark, f"{self.path}/commits") if n.endswith(".json")]

    def _version(self, commit: str) -> Version | None:
        fs, p = _fs_path(self.spark, f"{self.path}/commits/{commit}")
        stream = fs.open(p)
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        try:
            return Version(int(commit.split(".")[0]), **json.loads(text))
        except ValueError:  # cut short when its writer was stopped
            return None

    def _store(self, writer) -> str:
        folder = f"data/{uuid.uuid4().hex}"
        self._made.append(folder)
        writer.parquet(f"{self.path}/{folder}")
        return folder

    def _commit(self, parts: dict[str, str], keep: bool, done: dict[str, int] | None) -> None:
        before, names = self.latest(), self._commits()
        number = int(names[-1].split(".")[0]) + 1 if names else 0
        version = Version(number, {**(before.parts if keep else {}), **parts}, {**before.done, **(done or {})})
        # Creating the file fails if another writer has just made the same version.
        fs, p = _fs_path(self.spark, f"{self.path}/commits/{number:012d}.json")
        out = fs.create(p, False)
        out.write(bytearray(json.dumps({"parts": version.parts, "done": version.done}).encode()))
        out.close()
        self._versions = [*self._versions, version][-KEPT_VERSIONS:]
        self._clean()
        self.register()

    def _clean(self) -> None:
        """Remove the data folders that this object made and no recent version needs."""
        if len(self._versions) < KEPT_VERSIONS:
            return
        needed = {"/".join(folder.split("/")[:2]) for v in self._versions for folder in v.parts.values()}
        for folder in [f for f in self._made if f not in needed]:
            delete_path(self.spark, f"{self.path}/{folder}")
            self._made.remove(folder)
