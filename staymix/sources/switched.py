"""Versioned directories whose contents are replaced atomically."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staymix.sources.filesystem import FileSystem

_written_by_this_process: set[str] = set()


class VersionedFolder:
    """Writes to a hidden staging directory, then commits by renaming it to the next `version-<number>`.

    A failed write therefore has no effect, and `read` always sees a complete version. The previous version is
    deleted if this process wrote it. A version from an earlier run is only hidden from readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        file_format: str = "parquet",
    ) -> None:
        self._spark = spark
        self._files = FileSystem(spark, path)
        self._path = self._files.absolute(path)
        self._schema = schema
        self._format = file_format

    def read(self) -> DataFrame:
        if versions := self._files.find(self._path, "version-*"):
            return self._spark.read.load(versions[-1], self._format, self._schema)
        return self._spark.createDataFrame([], self._schema)

    def replace(self, df: DataFrame) -> None:
        write_id = uuid.uuid4().hex[:12]
        staging_path = f"{self._path}/_staged-{write_id}"
        old_paths = self._files.find(self._path, "version-*")
        next_version = int(old_paths[-1].split("-")[-2]) + 1 if old_paths else 0
        version_path = f"{self._path}/version-{next_version:010d}-{write_id}"
        try:
            df.write.save(staging_path, format=self._format)
            self._files.move(staging_path, version_path)
        finally:
            self._files.remove(staging_path)
        _written_by_this_process.add(version_path)
        for old_path in old_paths:
            if old_path in _written_by_this_process:
                _written_by_this_process.remove(old_path)
                self._files.remove(old_path)
            else:
                self._files.move(
                    old_path, f"{self._path}/_{old_path.rpartition('/')[2]}"
                )

    def superseded_folders(self) -> list[str]:
        """Return stale version and staging directories from earlier runs, for a retention job to delete."""
        return self._files.find(self._path, "_{version,staged}-*")
