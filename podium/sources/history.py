"""Distinct rows kept day by day, in buckets by row digest.

New rows are compared with the digests of stored ones.  As these lie in buckets
of the digest, Spark moves only the new rows to where their bucket is read, and
reads one column of the history.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)
DIGEST = "row_digest"


class RowHistory:
    """Rows of ``schema`` under ``path``, each once, with the day that brought them.

    The files are a bucketed table of Spark, entered in the session's catalog.
    ``buckets`` must stay the same for a path.  Choose at least as many as there are
    shuffle partitions: with fewer, Spark prefers to deal the stored rows out anew.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, buckets: int = 200):
        self.spark, self.columns = spark, schema.names
        self.name = f"row_history_{hashlib.md5(path.encode()).hexdigest()}"
        if not spark.catalog.tableExists(self.name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            spark.sql(
                f"CREATE TABLE {self.name} ({columns}, {DIGEST} binary, day int) USING parquet PARTITIONED BY (day) "
                f"CLUSTERED BY ({DIGEST}) INTO {buckets} BUCKETS LOCATION '{path}'"
            )
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
            spark.catalog.recoverPartitions(self.name)  # the days that are there already

    def new_rows(self, rows: DataFrame, day: int) -> DataFrame:
        """Distinct ``rows`` that equal none of another day in all columns (NULL equals NULL)."""
        # NULL fields are left out of the text, so it differs for any two different rows.
        digest = F.unhex(F.sha2(F.to_json(F.struct(*(F.col(f"`{c}`") for c in self.columns))), 256))
        stored = self.spark.table(self.name).where(F.col("day") != day).select(DIGEST)
        return rows.select(*self.columns, digest.alias(DIGEST)).dropDuplicates([DIGEST]).join(stored, DIGEST, "left_anti")

    def add(self, rows: DataFrame, day: int) -> None:
        """Store what is new in ``rows`` as ``day``, in place of what that day had before."""
        seen, kept = Observation(), Observation()
        count = F.count(F.lit(1)).alias("rows")
        new = self.new_rows(rows.observe(seen, count), day).select(*self.columns, DIGEST).observe(kept, count)
        # Written before the table it was compared with is written to.
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION (day = {int(day)}) SELECT * FROM {{new}}", new=new.checkpoint())
        log.info("day %d: %d rows in, %d new", day, seen.get["rows"], kept.get["rows"])

    def day(self, day: int) -> DataFrame:
        """The rows that ``day`` brought."""
        return self.rows().where(F.col("day") == day).drop("day")

    def rows(self) -> DataFrame:
        """All rows, with their ``day``."""
        return self.spark.table(self.name).select(*self.columns, "day")
