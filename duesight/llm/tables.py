"""Reading input tables and keeping intermediate ones where every executor can reach them."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from duesight.sources.store import new_version_name, workspace

# The folder that ``keep`` made for each table it returned.
_made: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared workspace; nothing is created yet."""
    return workspace(spark, "llm", name, new_version_name())


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared workspace and read it back.

    The lineage ends at the written files, so a lost executor costs no
    recomputation, and values that depend on task order stay fixed.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    kept = df.sparkSession.read.schema(df.schema).parquet(path)
    _made[kept] = path
    return kept


def drop(*tables: DataFrame) -> None:
    """Delete the files of tables that ``keep`` returned, once all that reads them is written."""
    for table in tables:
        path = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_made.pop(table))
        path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def unused(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        out.append(name)
    return out
