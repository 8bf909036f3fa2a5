"""Region order books kept as files, each one JSON array of orders.

The market service returns a region's book as arrays of orders that don't name
the region, so files lie under ``region_id=<id>`` folders and the region comes
from there. A file counts as a whole: one that was cut off, or holds anything
but one array, gives no orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.functions.timefmt import issued_instant
from tradewind.operators.orders import ORDER_COLUMNS
from tradewind.session import prepare
from tradewind.sinks.writers import read_current, write_version
from tradewind.sources.schemas import MARKET_ORDERS, POLLED_ORDER

# The landed order columns, with the issue time as a timestamp.
TYPED_ORDERS = T.StructType([T.StructField(f.name, T.TimestampType() if f.name == "issued" else f.dataType)
                             for f in MARKET_ORDERS.fields])
REJECTED_FILES = T.StructType([T.StructField("region_id", T.LongType()), T.StructField("file", T.StringType())])
# JSON proper: the parser would also take single quotes.
_STRICT = {"allowSingleQuotes": "false"}


def read_books(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(orders of the whole files under ``path``, the other files with their region).

    Repeated orders stay repeated, in any split over files. ``issued`` becomes a
    timestamp, null unless well formed; absent fields are null. Elements that are
    no objects are no orders, and files without a byte are in neither result.
    """
    prepare(spark)
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("region_id", T.LongType())])
    files = (spark.read.schema(schema).text(path, wholetext=True)
             .select("region_id", F.col("_metadata.file_path").alias("file"), "value"))
    # Inside an array, a file with anything after its own array is no single element.
    alone = F.json_array_length(F.concat(F.lit("["), "value", F.lit("]"))) == 1
    elements = F.when(alone & F.json_array_length("value").isNotNull(), F.from_json("value", "array<string>", _STRICT))
    parsed = files.select("region_id", "file", elements.alias("elements"))
    orders = (parsed.select("region_id", F.explode("elements").alias("element")).filter(F.col("element").startswith("{"))
              .select("region_id", F.from_json("element", POLLED_ORDER, _STRICT).alias("o"))
              .select("region_id", "o.*").withColumn("issued", issued_instant("issued")).select(*ORDER_COLUMNS))
    return orders, parsed.filter("elements IS NULL").select("region_id", "file")


def load_books(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Load all book files under ``path`` into the typed order table ``<out>/orders`` and return it.

    Files that are not one whole array are listed in ``<out>/rejected_files``.
    """
    orders, rejected = read_books(spark, path)
    write_version(orders, f"{out}/orders", ["region_id"], replaces={})
    write_version(rejected, f"{out}/rejected_files", [], replaces={})
    return read_current(spark, f"{out}/orders", TYPED_ORDERS, ["region_id"]).select(*ORDER_COLUMNS)
