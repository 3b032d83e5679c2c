"""Reader for lake exports, which store one Parquet table per dataset at ``<folder>/<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotelake import schemas
from quotelake.errors import MissingLayerError
from quotelake.operators.gold import repartition_by_date_range
from quotelake.sources.bronze import BronzeTables
from quotelake.sources.folder import Folder
from quotelake.sources.lake import Lake
from quotelake.sources.scratch import new_scratch_path

TABLE_SCHEMAS = {
    "api_responses": schemas.RESPONSES,
    "bronze_uploads": schemas.UPLOADS,
    "bronze_files": schemas.BRONZE_LISTING,
    "bronze_quotes": schemas.BRONZE_RECORDS,
    "processed_files": schemas.LEDGER,
    "silver_quotes": schemas.SILVER,
    "gold_quotes": schemas.GOLD,
    "symbol_universe": schemas.SYMBOL_LIST,
    "run_logs": schemas.RUN_LOGS,
}


@dataclass(frozen=True)
class Export:
    """Read-only access to an export. Each table may be a single file or a folder of files."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, batch_bytes: int = 64 * 2**30) -> DataFrame:
        """Read a table as a file stream, in micro-batches of about ``batch_bytes``."""
        if not Folder(self.spark, self.path(name)).exists():
            raise MissingLayerError(f"there is no table at {self.path(name)}")
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name]).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # A file stream accepts a single file only through a glob pattern, hence the braces.
        return reader.parquet(self.path(f"{{{name}}}"))

    def bronze(self) -> BronzeTables:
        """Return the exported file listing and records as a Bronze layer."""
        return BronzeTables(self.table("bronze_files"), self.table("bronze_quotes"))

    def restore(self, *table_names: str) -> Lake:
        """Create a lake in the shared scratch folder, seeded with the given tables.

        Jobs can then run end to end without modifying the export. Silver and the ledger are attached
        in place; uploads and Gold are rewritten in the lake's own layout.
        """
        lake = Lake(self.spark, new_scratch_path(self.spark, "lake"))
        for name in table_names:
            match name:
                case "bronze_uploads":
                    lake.bronze.write_uploads(self.table(name))
                case "processed_files":
                    lake.ledger.attach(self.path(name), schemas.LEDGER)
                case "silver_quotes":
                    lake.silver.attach(self.path(name), schemas.SILVER_WITH_SOURCE_FILE)
                case "gold_quotes":
                    lake.write_gold(repartition_by_date_range(self.table(name)))
                case _:
                    raise ValueError(f"{name} is not a layer of the lake")
        return lake
