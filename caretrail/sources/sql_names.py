"""SQL views that switch atomically from old to new data when a table is overwritten.

A catalog entry cannot track a directory across a rename, so views do not point at the table directory.
Instead, each commit writes a *version* to a fixed location and registers it as an external table.
The view selects from the current version, and a single ``ALTER VIEW`` switches it to the next, including
any schema or bucketing change. In-flight queries finish on the files they have already listed.

Only catalog tables support bucketing, so bucketing by owner is also applied to these versions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when
from pyspark.sql.types import StructType

from caretrail.operators.skew import HOT_KEY_FLAG_COL, with_crowded_flag
from caretrail.sources import files
from caretrail.sources.tables import bloom_filter_options


@dataclass(frozen=True)
class TableVersion:
    """A version of the table ``database.name``, registered in the catalog as ``table``.

    If ``owner`` is set, the data is bucketed and sorted by that column and has Bloom filters on it. Hot keys
    (owners with very many rows) go to a separate partition so they can be read without a bucketed scan.
    ``earlier`` holds the catalog table names of the previous two versions.
    """

    database: str
    name: str
    table: str
    folder: str
    columns: str
    owner: str | None
    buckets: int
    earlier: Sequence[str]

    @property
    def view(self) -> str:
        """The stable view name, quoted for SQL."""
        return f"`{self.database}`.`{self.name}`"

    def write(self, df: DataFrame) -> None:
        """Write this version's data files without updating the view."""
        spark = df.sparkSession
        self._create_database(spark)
        if (
            spark.catalog.tableExists(self.view)
            and spark.catalog.getTable(self.view).tableType != "VIEW"
        ):
            raise ValueError(
                f"The name {self.view} belongs to a table that was not published by this library"
            )
        if not self.owner:
            df.write.parquet(self.folder)
            return
        # Write each bucket from one task, but spread hot-key rows across all tasks.
        partition_hash = when(col(HOT_KEY_FLAG_COL), F.hash(*df.columns)).otherwise(
            F.hash(self.owner)
        )
        partitioned_df = with_crowded_flag(df, self.owner).repartitionById(
            self.buckets, pmod(partition_hash, lit(self.buckets))
        )
        writer = (
            partitioned_df.write.partitionBy(HOT_KEY_FLAG_COL)
            .bucketBy(self.buckets, self.owner)
            .sortBy(self.owner)
        )
        writer.saveAsTable(
            self.table,
            format="parquet",
            path=self.folder,
            **bloom_filter_options(self.owner),
        )

    def take_name(self, spark: SparkSession) -> None:
        """Atomically point the view at this version and unregister versions older than the previous one."""
        self._enter(spark)
        select_list = ", ".join(
            f"`{column}`" for column in StructType.fromDDL(self.columns).names
        )
        ddl_command = "ALTER" if spark.catalog.tableExists(self.view) else "CREATE"
        spark.sql(
            f"{ddl_command} VIEW {self.view} AS SELECT {select_list} FROM {self.table}"
        )
        for table in self.earlier[1:]:
            spark.sql(
                f"DROP TABLE IF EXISTS {table}"
            )  # External table, so the data files are kept

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows. Filtering on the owner column enables bucket pruning and row group skipping."""
        self._enter(spark)
        return spark.table(self.table).drop(HOT_KEY_FLAG_COL)

    def split(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Return regular-key rows as a bucketed scan and hot-key rows as a plain file scan."""
        self._enter(spark)
        unbucketed_df = spark.read.schema(
            f"{self.columns}, {HOT_KEY_FLAG_COL} BOOLEAN"
        ).parquet(files.escape_glob(self.folder))
        return spark.table(self.table).filter(~col(HOT_KEY_FLAG_COL)).drop(
            HOT_KEY_FLAG_COL
        ), unbucketed_df.filter(col(HOT_KEY_FLAG_COL)).drop(HOT_KEY_FLAG_COL)

    def _create_database(self, spark: SparkSession) -> None:
        if not spark.catalog.databaseExists(f"`{self.database}`"):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")

    def _enter(self, spark: SparkSession) -> None:
        """Register this version in the session catalog. Each statement is idempotent, so retries are safe."""
        self._create_database(spark)
        location = self.folder.replace("\\", "\\\\").replace("'", "\\'")
        table_ddl = f"({self.columns}) USING parquet"
        if self.owner:
            table_ddl = (
                f"({self.columns}, {HOT_KEY_FLAG_COL} BOOLEAN) USING parquet PARTITIONED BY ({HOT_KEY_FLAG_COL})"
                f" CLUSTERED BY (`{self.owner}`) SORTED BY (`{self.owner}`) INTO {self.buckets} BUCKETS"
            )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} {table_ddl} LOCATION '{location}'"
        )
        if self.owner:
            spark.catalog.recoverPartitions(self.table)
