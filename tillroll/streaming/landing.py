"""Landing files ingested continuously as they arrive.

The stream source is the landing folder itself. Each micro-batch reads only the files
that arrived since the last one, audits their headers, writes rejected objects to the
quarantine and appends the accepted files' conformed rows to the sales fact. Every
micro-batch writes under its own batch id, replacing a partial earlier attempt,
and the checkpoint records which files are done, so a restart neither repeats nor
skips a file. Empty and hidden files, which Spark's file stream leaves out, follow in a
batch of their own.

The incentive stream reads that sales fact as a stream, joins the dimensions
(stream-static joins, broadcast after a size check) and keeps per store,
salesperson and month totals in checkpointed state. Each trigger republishes
ranks and incentives from the complete totals, whose size is bounded by
store-months times sellers, not by sales.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.values import full_name, month_key
from tillroll.operators import audit as audit_ops
from tillroll.operators import conform, enrich, metrics
from tillroll.operators.quarantine import rejected_objects, write_quarantine
from tillroll.schema import CONFORMED_COLUMNS, FACT_SCHEMA
from tillroll.session import at_most
from tillroll.sources.folder import FILES, arrived_zone, arriving_lines, few_lookup_tasks, passed_over
from tillroll.sources.tables import Dimensions, LandingZone

CONFORMED_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("line_no", T.LongType())]
    + FACT_SCHEMA.fields
)


@dataclass(frozen=True)
class StreamLayout:
    """Folders of one streaming deployment."""

    root: str

    @property
    def fact(self) -> str:
        return f"{self.root}/sales_fact"

    @property
    def files(self) -> str:
        return f"{self.root}/files"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def ingest_checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/ingest"

    @property
    def totals_checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/incentives"

    @property
    def incentives(self) -> str:
        return f"{self.root}/incentives"


def _take(zone: LandingZone, layout: StreamLayout, batch_id: int) -> None:
    """Write what the files of ``zone`` bring in; the list of them comes last."""
    audited = audit_ops.audit_headers(zone)
    write_quarantine(zone, rejected_objects(zone, audited), f"{layout.quarantine}/batch_id={batch_id}")
    conform.conform_columns(zone, audited).write.mode("overwrite").parquet(f"{layout.fact}/batch_id={batch_id}")
    zone.files.write.mode("overwrite").parquet(f"{layout.files}/batch_id={batch_id}")
    audited.files.unpersist()


def read_files(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """path, modification_time, length and batch_id of every file taken so far."""
    schema = f"{FILES}, batch_id long"
    try:
        return spark.read.schema(schema).parquet(layout.files)
    except AnalysisException:  # nothing taken yet
        return spark.createDataFrame([], schema)


def _take_passed_over(spark: SparkSession, folder: str, layout: StreamLayout) -> None:
    """Take empty and hidden files, in batches numbered from -1 down."""
    done = read_files(spark, layout)
    zone = passed_over(spark, folder, done.where("batch_id < 0").select("path"))
    if not zone.files.isEmpty():
        last = done.agg(F.least(F.min("batch_id"), F.lit(0))).first()[0]
        _take(zone, layout, last - 1)


def landing_stream_ingest(
    spark: SparkSession, folder: str, layout: StreamLayout, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Process every file below ``folder`` not yet done, then return the sales fact."""
    with few_lookup_tasks(spark):
        query = (
            arriving_lines(spark, folder, max_files_per_trigger)
            .writeStream.foreachBatch(lambda batch, batch_id: _take(arrived_zone(spark, batch), layout, batch_id))
            .option("checkpointLocation", layout.ingest_checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    _take_passed_over(spark, folder, layout)
    return read_fact(spark, layout)


def read_fact(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    return (
        spark.read.schema(T.StructType([*CONFORMED_SCHEMA, T.StructField("batch_id", T.LongType())]))
        .parquet(layout.fact)
        .select(*CONFORMED_COLUMNS)
    )


def streaming_sales_incentive(
    spark: SparkSession, layout: StreamLayout, dims: Dimensions, max_files_per_trigger: int = 1
) -> DataFrame:
    """Keep store-month totals current as conformed sales arrive; return the
    incentive rows after all available sales are in."""
    sales = (
        spark.readStream.schema(CONFORMED_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(layout.fact)
    )
    kept = sales.select("customer_id", "store_id", "sales_person_id", "sales_date", "total_cost")
    enriched = (
        kept.join(enrich.store_columns(dims.stores), "store_id")
        .join(enrich.resolve_columns(dims.staff), "sales_person_id")
        .join(
            enrich.customer_columns(enrich.joinable(dims.shoppers)).select("customer_id"),
            "customer_id",
        )
    )
    totals = (
        enriched.withColumn("sales_month", month_key(F.col("sales_date")))
        .withColumn(
            "full_name", full_name(F.col("sales_person_first_name"), F.col("sales_person_last_name"))
        )
        .groupBy("store_id", "sales_person_id", "full_name", "sales_month")
        .agg(F.sum("total_cost").alias("amount"))
    )

    def publish(current: DataFrame, batch_id: int) -> None:
        paid = metrics.incentives(metrics.ranked_totals(current))
        metrics.incentive_rows(paid).write.mode("overwrite").parquet(layout.incentives)

    # Totals are few, and every trigger opens and saves all parts of their state. A restart
    # keeps the number of parts that the checkpoint has.
    with at_most(spark, "spark.sql.shuffle.partitions", 2 * spark.sparkContext.defaultParallelism):
        query = (
            totals.writeStream.outputMode("complete")
            .foreachBatch(publish)
            .option("checkpointLocation", layout.totals_checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return spark.read.parquet(layout.incentives)
