"""Update tables incrementally from loads of invoice lines, without reprocessing earlier loads.

Each load has a caller-supplied ID, such as its folder name. Loads are idempotent: replaying an ID
or retrying after an interruption gives the same result as applying it once. Distinct counts stay
exact because previously seen keys are stored alongside the totals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import line_rules
from tillroll.operators.joins import null_safe_join
from tillroll.operators.results import union_by_name
from tillroll.retail.invoices import (
    FIRST_VALUE_COLUMNS,
    compute_invoice_partials,
    filter_invoiced_sales,
    mean_price,
    merge_invoice_partials,
)
from tillroll.retail.lines import filter_sale_lines, filter_valid_sales
from tillroll.sources.publish import write_table
from tillroll.streaming.store import VersionedTableStore, TableSpec
from tillroll.workspace import pin

INVOICES = TableSpec(
    "invoices",
    "invoice string, line_count bigint, total_quantity bigint, total_revenue double, "
    "price_sum double, unique_products bigint, customer_id bigint, customer_id_row bigint, "
    "country string, country_row bigint, invoice_date timestamp_ntz, invoice_date_row bigint",
    ["invoice"],
    by_key_range=True,
)
INVOICE_PRODUCTS = TableSpec(
    "invoice_products",
    "invoice string, stock_code string",
    ["invoice", "stock_code"],
    by_key_range=True,
)

COUNTRY_TOTALS = TableSpec(
    "country_totals",
    "country string, line_count bigint, order_count bigint, client_count bigint, "
    "total_revenue double",
    ["country"],
)
# Distinct keys seen per country. Each row holds either an invoice or a customer ID.
COUNTRY_KEYS = TableSpec(
    "country_keys",
    "country string, invoice string, customer_id bigint",
    ["country", "invoice", "customer_id"],
    by_key_range=True,
)
COUNTRY_SUMMARY = "country_summary"


def upsert_invoices(lines: DataFrame, load_id: str, folder: str) -> None:
    """Insert the load's new invoices and update existing invoices that receive more lines.

    Only affected invoices are upserted, and only files that may contain them are read.
    """
    store = VersionedTableStore(lines.sparkSession, folder)
    if store.has_load(load_id):
        return
    lines = filter_invoiced_sales(filter_valid_sales(lines))
    partials = compute_invoice_partials(lines)
    products = lines.select(*INVOICE_PRODUCTS.keys).dropna().distinct()
    if not store.is_empty:
        partials = pin(partials)
        existing_invoices = pin(
            store.current_rows(INVOICES, among=partials.select("invoice"))
        )
        partials = union_by_name(partials, existing_invoices)
        # Only the few invoices with late-arriving lines can duplicate a stored product.
        existing_products = store.current_rows(
            INVOICE_PRODUCTS, among=existing_invoices.select("invoice")
        )
        products = products.join(
            existing_products, list(INVOICE_PRODUCTS.keys), "left_anti"
        )

    new_products = store.upsert(INVOICE_PRODUCTS, products)
    partials = union_by_name(
        partials,
        new_products.groupBy("invoice").agg(F.count("*").alias("unique_products")),
    )
    product_count = F.zeroifnull(F.sum("unique_products")).alias("unique_products")
    store.upsert(INVOICES, merge_invoice_partials(partials, product_count))
    store.record(load_id)


def read_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Read the invoice table maintained by ``upsert_invoices``."""
    return (
        VersionedTableStore(spark, folder)
        .current_rows(INVOICES)
        .select(
            "invoice",
            "line_count",
            "total_quantity",
            "total_revenue",
            mean_price().alias("avg_price"),
            "unique_products",
            *FIRST_VALUE_COLUMNS,
        )
    )


def refresh_country_summary(lines: DataFrame, load_id: str, folder: str) -> DataFrame:
    """Add the load to the totals, then overwrite and return the table ``folder/country_summary``.

    A replayed load republishes the summary, in case the first run failed between the two steps.
    """
    store = VersionedTableStore(lines.sparkSession, folder)
    if not store.has_load(load_id):
        sales = filter_sale_lines(lines).filter(line_rules.has_customer())
        new_keys = store.upsert(
            COUNTRY_KEYS, _filter_new_keys(_get_distinct_country_keys(sales), store)
        )
        deltas = union_by_name(
            sales.groupBy("country").agg(
                F.count("*").alias("line_count"),
                F.sum("revenue").alias("total_revenue"),
            ),
            new_keys.groupBy("country").agg(
                F.count("invoice").alias("order_count"),
                F.count("customer_id").alias("client_count"),
            ),
        )
        totals = union_by_name(store.current_rows(COUNTRY_TOTALS), deltas)
        sum_exprs = [F.sum(name).alias(name) for name in totals.columns[1:]]
        store.upsert(COUNTRY_TOTALS, totals.groupBy("country").agg(*sum_exprs))
        store.record(load_id)
    revenue_per_client = F.try_divide("total_revenue", "client_count")
    summary = store.current_rows(COUNTRY_TOTALS).withColumn(
        "revenue_per_client", revenue_per_client
    )
    return write_table(summary, folder, COUNTRY_SUMMARY)


def list_superseded_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the version folders of the invoice and country tables superseded by compaction."""
    store = VersionedTableStore(spark, folder)
    tables = (INVOICES, INVOICE_PRODUCTS, COUNTRY_TOTALS, COUNTRY_KEYS)
    return [path for table in tables for path in store.superseded(table)]


def _get_distinct_country_keys(sales: DataFrame) -> DataFrame:
    stacked_keys = F.stack(F.lit(2), "invoice", F.lit(None), F.lit(None), "customer_id")
    keys = sales.select("country", stacked_keys.alias("invoice", "customer_id"))
    return keys.dropna(how="all", subset=["invoice", "customer_id"]).distinct()


def _filter_new_keys(keys: DataFrame, store: VersionedTableStore) -> DataFrame:
    """Return the country keys that are not yet in the store."""
    if store.is_empty:
        return keys
    keys = pin(keys)
    existing_keys = store.current_rows(COUNTRY_KEYS, among=keys)
    return null_safe_join(keys, existing_keys, COUNTRY_KEYS.keys, "left_anti")
