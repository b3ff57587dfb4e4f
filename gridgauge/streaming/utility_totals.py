"""Incrementally update each utility's yearly outage consumer-hours, including corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when
from pyspark.sql.streaming import DataStreamWriter

from gridgauge.functions.dates import year_month
from gridgauge.sources.indicators import valid_reports
from gridgauge.streaming.inputs import stream_source
from gridgauge.streaming.job import StreamJob

_REPORTS_SCHEMA = (
    "set_id string, year bigint, "
    "duration struct<published_on: date, value: double, utility: string>, "
    "consumers struct<published_on: date, value: double>, year_month bigint, batch bigint"
)
_TOTALS_SCHEMA = (
    "utility string, set_months bigint, weighted_months bigint, consumer_hours double, "
    "consumers double, year bigint"
)
_SUM_COLUMNS = ("set_months", "weighted_months", "consumer_hours", "consumers")


def stream_utility_year_to_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the indicator rows in ``data_dir`` into a table of totals per utility and year."""
    job = UtilityTotalsJob(spark, output_dir)
    return job.catch_up(stream_source(spark, data_dir, "indicator_rows", job.folder))


class UtilityTotalsJob(StreamJob):
    """Logs reports by month and re-aggregates only the months present in each batch.

    Re-aggregating a month removes superseded values exactly, whereas subtracting them from a
    running total would accumulate floating-point error.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.reports = self._log("reports", _REPORTS_SCHEMA, "year_month")
        self.months = self._table(
            "months", f"{_TOTALS_SCHEMA}, year_month bigint", "year_month"
        )
        self.years = self._table("years", _TOTALS_SCHEMA, "year")

    def read(self) -> DataFrame:
        weighted_dec = (col("consumer_hours") / col("consumers")).alias("weighted_dec")
        return (
            self.years.read()
            .select("utility", "year", *_SUM_COLUMNS, weighted_dec)
            .drop("consumers")
        )

    def take(self, indicator_rows: DataFrame, batch_id: int) -> None:
        """Update the monthly and yearly totals from a micro-batch of raw indicator rows."""
        is_duration = col("indicator") == "DEC"
        reports = valid_reports(indicator_rows, ["DEC", "NumCon"]).select(
            "set_id",
            "year",
            year_month(),
            when(is_duration, struct("published_on", "value", "utility")).alias(
                "duration"
            ),
            when(~is_duration, struct("published_on", "value")).alias("consumers"),
        )
        affected_months = self.reports.append(_get_latest_reports(reports), batch_id)[
            "partitions"
        ]
        if not affected_months:
            return
        self.months.replace(
            _monthly_totals(_get_latest_reports(self.reports.read(affected_months)))
        )

        full_year_months = {
            month // 100 * 100 + month_num
            for month in affected_months
            for month_num in range(1, 13)
        }
        grouped = self.months.read(full_year_months).groupBy("utility", "year")
        self.years.replace(
            grouped.agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.take)


def _get_latest_reports(reports: DataFrame) -> DataFrame:
    return reports.groupBy("set_id", "year", "year_month").agg(
        F.max("duration").alias("duration"), F.max("consumers").alias("consumers")
    )


def _monthly_totals(set_months: DataFrame) -> DataFrame:
    weight = when(col("consumers.value") > 0, col("consumers.value"))
    return (
        set_months.filter(isnotnull("duration.utility"))
        .groupBy("duration.utility", "year", "year_month")
        .agg(
            count("*").alias("set_months"),
            count(weight).alias("weighted_months"),
            F.sum(col("duration.value") * weight).alias("consumer_hours"),
            F.sum(weight).alias("consumers"),
        )
    )
