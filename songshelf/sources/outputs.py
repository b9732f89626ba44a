"""Write the outputs of a job run and publish them atomically."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songshelf.functions.columns import quoted
from songshelf.operators.changes import SENDING_ORDER
from songshelf.operators.sheet.deliveries import column_usage
from songshelf.operators.skew import lookup_join
from songshelf.sources import files
from songshelf.sources.buckets import Edit, StoredTable
from songshelf.sources.scratch import materialize
from songshelf.sources.sheets import write_named_sheets, write_sheet, write_sheet_file
from songshelf.sources.stored import new_version, resolve_path

REQUESTS = "requests"


@dataclass(frozen=True)
class OutputVersion:
    """An in-progress ``version`` of a job's output ``folder``."""

    folder: str
    version: str

    def path(self, name: str) -> str:
        """Return the path of an output in the new version."""
        return files.child(self.version, name)

    def earlier(self, name: str, seed_df: DataFrame) -> DataFrame:
        """Read the named table from the last successful run, or return ``seed_df`` if there is none."""
        path = self.earlier_path(seed_df.sparkSession, name)
        return seed_df.sparkSession.read.parquet(path) if path else seed_df

    def earlier_path(self, spark: SparkSession, name: str) -> str | None:
        """Return the path of the named output from the last successful run, or None if it does not exist."""
        path = resolve_path(spark, files.child(self.folder, name))
        return path if files.exists(spark, path) else None

    def sheet(
        self,
        name: str,
        df: DataFrame,
        quote_all: bool = False,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write human-readable output as a folder of CSV files, or as one file if the session enables that."""
        write_sheet(df, self.path(name), quote_all, partition_by)

    def sheet_file(self, name: str, df: DataFrame, quote_all: bool = False) -> None:
        """Write human-readable output as a single CSV file."""
        write_sheet_file(df, self.path(name), quote_all)

    def lines(self, name: str, df: DataFrame) -> None:
        """Like ``sheet``, but restore the original line order by sorting on ``row_id`` if it is present."""
        self.sheet(name, df.orderBy("row_id") if "row_id" in df.columns else df)

    def table(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write a Parquet table for downstream jobs."""
        df.write.partitionBy(*partition_by).parquet(self.path(name))

    def edited(
        self, name: str, stored_table: StoredTable, ids_df: DataFrame, edit: Edit
    ) -> None:
        """Apply ``edit`` to the rows whose ``id`` is in ``ids_df`` and write the resulting table.

        For a bucketed table, only the affected buckets are written.
        """
        stored_table.write_edited(self.path(name), ids_df.select("id"), edit)

    def requests(self, changes_df: DataFrame) -> None:
        """Write a change set as JSON Lines, partitioned by phase. File name and line order define the send order."""
        changes_df.orderBy(*SENDING_ORDER).write.partitionBy("phase").json(
            self.path(REQUESTS)
        )

    def sheet_per_value(
        self, df: DataFrame, group_col: str, columns: Sequence[str]
    ) -> None:
        """Write ``<value>.csv`` for each value of ``group_col``, keeping only the ``columns`` populated in that group.

        Rows with a null value go to ``unknown.csv``. Groups with the same columns are written in a single Spark job.
        """
        group_value = F.coalesce(F.col(group_col).cast("string"), F.lit("unknown"))
        tagged_df = df.select(
            F.concat(group_value, F.lit(".csv")).alias("_sheet"), *map(quoted, columns)
        )
        populated_cols = F.sort_array(
            F.collect_set(F.when(F.col("kept"), F.col("column_name")))
        ).alias("filled")
        sheets_df = (
            column_usage(tagged_df, ["_sheet"], columns)
            .groupBy("_sheet")
            .agg(populated_cols)
            .filter("size(filled) > 0")
        )
        sheets_df = materialize(
            sheets_df.withColumn("_layout", F.sha2(F.to_json("filled"), 256))
        )
        partitioned_df = materialize(
            lookup_join(tagged_df, sheets_df.drop("filled"), "_sheet", "inner"),
            partition_by=["_layout"],
        )
        for layout, layout_cols in (
            sheets_df.select("_layout", "filled").distinct().toLocalIterator()
        ):
            output_df = partitioned_df.filter(F.col("_layout") == layout).drop(
                "_layout", *set(columns).difference(layout_cols)
            )
            write_named_sheets(output_df, "_sheet", self.version)


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[OutputVersion]:
    """Yield a new version of an output folder, which replaces the previous one if the block exits without error."""
    with new_version(spark, folder) as version:
        yield OutputVersion(folder, version)
