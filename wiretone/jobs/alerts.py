"""Monitoring alert feed with one line of UTF-8 text per anomaly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, when

from wiretone.operators.anomalies import alert_line, alert_lines
from wiretone.schemas import TEXT, struct
from wiretone.sources.corrections import WEIGHT
from wiretone.sources.tables import Batch, FileTable

WITHDRAWN = "WITHDRAWN "


class AlertFeed:
    """A sink that writes stored anomalies to text files as alert lines."""

    def __init__(self, spark: SparkSession, path: str):
        self.lines = FileTable(spark, path, struct(alert_line=TEXT), file_format="text")

    def has_applied(self, batch: Batch | None) -> bool:
        """Check whether this batch has already been written to the feed."""
        return self.lines.has_applied(batch)

    def append(self, anomalies: DataFrame, batch: Batch | None = None) -> None:
        """Append one line per anomaly, skipping the batch if it was already applied."""
        self.lines.append(alert_lines(anomalies), batch)

    def correct(self, corrections: DataFrame, batch: Batch | None = None) -> None:
        """Append one line per anomaly added or retracted by a revision, prefixing retractions with `WITHDRAWN`."""
        line = concat(when(col(WEIGHT) < 0, WITHDRAWN).otherwise(""), alert_line())
        revision_batch = batch and Batch(f"{batch.writer}-revised", batch.number)
        self.lines.append(corrections.select(line.alias("alert_line")), revision_batch)
