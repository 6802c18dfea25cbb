"""Feed messages and their verdicts, partitioned by day so each day can be replaced independently.

Each partition is versioned as ``received_day=<date>/version=<n>``. Readers get the current version
of every partition, and earlier versions are retained for rollback.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hamsieve import storage
from hamsieve.runtime import create_local_df

DAY_COLUMN = "received_day"

_SCHEMA = (
    "msg_id bigint, received_at timestamp_ntz, text string, model_name string, model_digest string, "
    f"prediction bigint, previous_prediction bigint, {DAY_COLUMN} date"
)


class DailyVerdicts:
    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location

    def _folder(self, day: str) -> str:
        return f"{self._location}/{DAY_COLUMN}={day}"

    def days(self) -> list[str]:
        """List the days that have a published version, in ISO format."""
        all_days = storage.list_partition_values(
            self._spark, self._location, DAY_COLUMN
        )
        return [
            day
            for day in all_days
            if storage.get_max_partition_value(
                self._spark, self._folder(day), "version"
            )
        ]

    def read(self, days: Sequence[str] | None = None) -> DataFrame:
        """Read the current verdicts for ``days`` (all days by default)."""
        days = self.days() if days is None else days
        if not days:
            return create_local_df(self._spark, [], _SCHEMA)
        version_dirs = [
            storage.get_current_version_path(self._spark, self._folder(day))
            for day in days
        ]
        reader = self._spark.read.schema(_SCHEMA).option("basePath", self._location)
        return reader.parquet(*version_dirs).drop("version")

    def replace_days(self, verdicts_df: DataFrame) -> None:
        """Replace every day partition present in ``verdicts_df``. The replacement is atomic per partition."""
        # Without the rebalance, every task would write a small file for every day.
        rebalanced_df = verdicts_df.select(self.read([]).columns).hint(
            "rebalance", DAY_COLUMN
        )
        with storage.staging_area(self._spark, self._location) as staging_dir:
            rebalanced_df.write.partitionBy(DAY_COLUMN).parquet(staging_dir)
            for day in storage.list_partition_values(
                self._spark, staging_dir, DAY_COLUMN
            ):
                version_dir = storage.get_next_version_path(
                    self._spark, self._folder(day)
                )
                storage.publish(
                    self._spark, f"{staging_dir}/{DAY_COLUMN}={day}", version_dir
                )
