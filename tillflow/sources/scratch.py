"""Scratch storage for intermediate results in the cluster's shared checkpoint folder."""

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillflow.sources.folders import Folder, TemporaryFolder


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    base_path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
    )
    return TemporaryFolder(Folder(spark, base_path), f"tillflow-{uuid.uuid4().hex}")


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the application exits, and return its path.

    It is created under `spark.checkpoint.dir`, falling back to the SparkContext's checkpoint
    folder and then the warehouse folder.
    """
    return _create_temp_folder(spark).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    This truncates the lineage and survives executor loss. Later reads benefit from column pruning,
    and Spark uses the table's actual size when deciding whether to broadcast it.
    """
    return _stored(rows, _create_temp_folder(rows.sparkSession))


def _stored(rows: DataFrame, folder: Folder) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Workspace:
    """Context manager for scratch tables that are deleted on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize a DataFrame, then release `replacing` if it belongs to this workspace."""
        folder = _create_temp_folder(rows.sparkSession)
        materialized_df = _stored(rows, folder)
        self._folders[materialized_df] = folder
        if replacing in self._folders:
            self.release(replacing)
        return materialized_df

    def release(self, *tables: DataFrame) -> None:
        """Delete the given scratch tables from this workspace. They must not be read afterwards."""
        for table in tables:
            self._folders.pop(table).remove()
