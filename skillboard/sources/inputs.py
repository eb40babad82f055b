"""The four input tables, each a `<name>.parquet` file or directory under the data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skillboard import schemas
from skillboard.sources.folder import HadoopDirectory


@dataclass(frozen=True)
class InputTable:
    """An input table that is always read with its declared schema."""

    name: str
    schema: StructType

    def exists(self, spark: SparkSession, data_dir: str) -> bool:
        """Return whether this table exists in `data_dir`."""
        return HadoopDirectory(spark, data_dir).has(f"{self.name}.parquet")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the whole table."""
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a file stream, with at most `files_per_batch` files per micro-batch."""
        reader = spark.readStream.schema(self.schema)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")


BOARD_PAGES = InputTable("board_pages", schemas.BOARD_PAGES)
RAW_PLAYERS = InputTable("raw_players", schemas.RAW)
CUR_PLAYERS = InputTable("cur_players", schemas.CURATED)
BACKUP_FILES = InputTable("backup_files", schemas.BACKUP_FILES)
ALL_INPUTS = (BOARD_PAGES, RAW_PLAYERS, CUR_PLAYERS, BACKUP_FILES)
