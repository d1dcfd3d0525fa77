"""Streaming queries that maintain stored tables and resume from checkpoints.

Each query stores its checkpoint in its output folder, so restarting with the same folder neither
loses nor duplicates input. Without an ``interval``, a query processes the available data and
stops; with one, such as ``"5 minutes"``, it keeps running on that trigger. No watermarks are used,
because late-arriving lines must always be counted.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.retail import subsets
from tillroll.retail.lines import filter_valid_sales
from tillroll.retail.sales import aggregate_monthly_revenue
from tillroll.session import setting_unless_chosen
from tillroll.sources.csv_files import parse_csv_lines
from tillroll.streaming.store import VersionedTableStore, TableSpec

INGESTED_LINES = "ingested_lines"
MONTHLY_REVENUE = TableSpec(
    "monthly_revenue",
    "year_month string, country string, line_count bigint, total_revenue double",
    ["year_month", "country"],
)
CUSTOMER_TOTALS = TableSpec(
    "customer_totals",
    "customer_id bigint, last_purchase timestamp_ntz, frequency bigint, monetary double",
    ["customer_id"],
)

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def ingest_csv_files(
    files: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append typed records from incoming CSV files to the table ``folder/ingested_lines``."""
    lines = parse_csv_lines(files.select("file_id", "file_bytes"))
    return _start_append_query(lines.writeStream, folder, INGESTED_LINES, interval)


def route_lines(
    lines: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append enriched lines to the stored ``subsets``, committing them together per micro-batch.

    The file sink rereads the session config on every batch to decide whether to sort, so the
    setting that avoids the sort is left enabled. To restore it afterwards, start and await the
    query within ``subsets.concurrent_subset_writers``.
    """
    subsets.enable_concurrent_subset_writers(lines.sparkSession)
    writer = subsets.route_to_subsets(lines).writeStream.partitionBy("subset")
    return _start_append_query(writer, folder, subsets.LINE_SUBSETS, interval)


def track_monthly_revenue(
    lines: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``MONTHLY_REVENUE`` from valid sales, with one state row per output row."""
    totals = aggregate_monthly_revenue(filter_valid_sales(lines), ["country"])
    return _start_upsert_query(totals, folder, MONTHLY_REVENUE, interval)


def track_customers(
    lines: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``CUSTOMER_TOTALS`` from valid sales, upserting only the changed customers.

    Exact order counts require keeping every customer's invoices in state. That state is unbounded,
    so it is stored off-heap in RocksDB unless the session already configures a state store.
    """
    valid_sales = filter_valid_sales(lines)
    orders = valid_sales.select("customer_id", "invoice").dropna()
    distinct_orders = _deduplicate_per_batch(orders).dropDuplicates()
    totals = (
        valid_sales.select("customer_id", "invoice_date", "revenue")
        .unionByName(distinct_orders, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.max("invoice_date").alias("last_purchase"),
            F.count("invoice").alias("frequency"),
            F.sum("revenue").alias("monetary"),
        )
    )
    with setting_unless_chosen(
        lines.sparkSession, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
    ):
        return _start_upsert_query(totals, folder, CUSTOMER_TOTALS, interval)


def read_tracked_table(spark: SparkSession, folder: str, table: TableSpec) -> DataFrame:
    """Read the current rows of a table maintained in ``folder`` by a ``track_`` query."""
    return VersionedTableStore(spark, f"{folder}/{table.name}").current_rows(table)


def await_termination(query: StreamingQuery) -> None:
    """Wait for the query to terminate, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _deduplicate_per_batch(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming deduplication has no map-side partial aggregation, so on its own it would shuffle
    every line of a very large invoice to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.column_names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def _start_append_query(
    writer: DataStreamWriter, folder: str, table_name: str, interval: str | None
) -> StreamingQuery:
    writer = writer.format("parquet").option("path", f"{folder}/{table_name}")
    return _start_query(writer, folder, table_name, interval)


def _start_upsert_query(
    totals: DataFrame, folder: str, table: TableSpec, interval: str | None
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = VersionedTableStore(batch_df.sparkSession, f"{folder}/{table.name}")
        if store.has_load(str(batch_id)):
            # Spark only commits state when a batch is computed, so a replayed batch must still run.
            batch_df.write.format("noop").mode("append").save()
        else:
            store.upsert(table, batch_df)
            store.record(str(batch_id))

    writer = totals.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return _start_query(writer, folder, table.name, interval)


def _start_query(
    writer: DataStreamWriter, folder: str, table_name: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{folder}/_checkpoints/{table_name}"
    )
