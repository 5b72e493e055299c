"""Tables of the session's catalog, which any SQL statement can name.

A table can be bucketed by a key.  Its rows are then stored by a hash of the key, and tables
with the same buckets are joined and grouped by it without moving rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.session import new_run_dir


class Catalog:
    """The tables of one database; each save writes below the shared work folder.

    A bucketed table has as many buckets as the session has shuffle partitions, or as given.
    """

    def __init__(self, spark: SparkSession, database: str, buckets: int | None = None):
        self.spark, self.database = spark, database
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.root = new_run_dir(spark, database)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def save(self, df: DataFrame, name: str, bucket_by: str | None = None, mode: str = "overwrite") -> DataFrame:
        """Save a table and return it as others read it.

        ``mode`` is ``overwrite`` to replace the table, ``append`` to add rows, or ``ignore`` to
        create it only if it is absent.  Rows are dealt to their buckets first, so that each bucket is one file.
        """
        table = f"`{self.database}`.`{name}`"
        path = None
        if mode == "append" and self.spark.catalog.tableExists(table):
            path = self.spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first()["data_type"]
        if bucket_by:
            df = df.repartition(self.buckets, bucket_by)
        writer = df.write.mode(mode).option("path", path or f"{self.root}/{name}")
        if bucket_by:
            writer = writer.bucketBy(self.buckets, bucket_by).sortBy(bucket_by)
        writer.saveAsTable(table)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"`{self.database}`.`{name}`")
