"""Which of several saved price models is in use.

Each decision is appended to a small log table, and the last one counts. Saved models are never changed, so
an earlier one can be put in use again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

LOG = "turn bigint, model_path string, reason string, decided_at timestamp"


@dataclass
class ModelStore:
    """The log of model choices in ``folder``."""

    spark: SparkSession
    folder: str

    def _last(self):
        try:
            return self.spark.read.schema(LOG).parquet(f"{self.folder}/in_use").orderBy(F.desc("turn")).first()
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def in_use(self) -> str | None:
        """Path of the model in use, None before the first choice."""
        last = self._last()
        return last and last["model_path"]

    def put_in_use(self, model_path: str, reason: str) -> None:
        last = self._last()
        choice = self.spark.createDataFrame([(last["turn"] + 1 if last else 1, model_path, reason)], "turn bigint, model_path string, reason string")
        choice.withColumn("decided_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{self.folder}/in_use")
