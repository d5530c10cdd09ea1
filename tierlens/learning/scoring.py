"""Container for a model's output and evaluation metrics."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelResult:
    """A model's output rows and evaluation metrics. A metric is None if there was no data to evaluate."""

    rows: DataFrame
    metrics: Mapping[str, float | None]

    def logged(self, model_name: str) -> DataFrame:
        """Log the metrics and return the output rows."""
        logger.info("%s: %s", model_name, dict(self.metrics))
        return self.rows
