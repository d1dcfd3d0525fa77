"""Schemas, readers and writers for the input tables in a data folder.

Each table is ``<data_dir>/<name>.parquet``, which may be a file or a folder of files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LINE_TYPES: dict[str, DataType] = {
    "invoice": StringType(),
    "stock_code": StringType(),
    "description": StringType(),
    "category": StringType(),
    "quantity": LongType(),
    "invoice_date": TimestampNTZType(),
    "price": DoubleType(),
    "customer_id": LongType(),
    "country": StringType(),
    "discount": DoubleType(),
    "shipping_cost": DoubleType(),
}
LINE_COLUMNS = list(LINE_TYPES)

# Maps each invoice line column to its header in CSV exports and workbooks.
EXPORT_HEADERS = {
    "invoice": "Invoice",
    "stock_code": "StockCode",
    "description": "Description",
    "category": "Category",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "price": "Price",
    "customer_id": "CustomerID",
    "country": "Country",
    "discount": "Discount",
    "shipping_cost": "ShippingCost",
}
# Revenue is always computed, even if an export includes this column.
REVENUE_HEADER = "Revenue"

MAX_BYTES_PER_BATCH = 64 * 2**30


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_FILES_SCHEMA = _build_schema(
    file_id=LongType(),
    delivery_id=LongType(),
    file_path=StringType(),
    file_bytes=BinaryType(),
)

SCHEMAS = {
    "invoice_lines": _build_schema(row_id=LongType(), **LINE_TYPES),
    "text_lines": _build_schema(
        row_id=LongType(), **dict.fromkeys(LINE_COLUMNS, StringType())
    ),
    "csv_files": _FILES_SCHEMA,
    "workbook_files": _FILES_SCHEMA,
    "country_shapes": _build_schema(
        shape_id=LongType(),
        shape_name=StringType(),
        geometry_wkb=BinaryType(),
        min_lon=DoubleType(),
        min_lat=DoubleType(),
        max_lon=DoubleType(),
        max_lat=DoubleType(),
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Write a new input table, raising an error if it already exists."""
    df.to(SCHEMAS[name]).write.mode("errorifexists").parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines, which are typed but not cleaned."""
    return read_table(spark, data_dir, "invoice_lines")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream of its existing and newly added files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    # The file source treats a plain path as a directory. A glob also matches a single file.
    path_glob = f"{data_dir}/{{{name}.parquet}}"
    return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(path_glob)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists. Supports any file system that Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(
        hadoop_path
    )
