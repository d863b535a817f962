"""Product sales: typed keyed loading, range partitioning, key checks and sales reports.

Key of a sales row: (product_id, sales_year, country), country as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monsoon.functions.text import strip_spaces
from monsoon.operators.integrity import any_null, check_primary_key, flag_repeated_keys
from monsoon.operators.joins import join_dimension
from monsoon.operators.merge import upsert_greatest
from monsoon.operators.ranges import Bounds, labels_overlapping, range_label
from monsoon.operators.topk import top_k_per_group
from monsoon.operators.versions import balanced, read_version
from monsoon.schemas import PRODUCT_SALES
from monsoon.session import materialize, run_dir
from monsoon.sources.tables import read_table, typed

KEY = ["product_id", "sales_year", "country"]
SALES_COLUMNS = [f.name for f in PRODUCT_SALES.fields]
COUNTRY_MAX_CHARS = 50
YEAR_MAX_DIGITS = 4
KEYED_TABLE = "SALES_DATA"
RANGE_TABLE = "SALES_DATA_RANGE"
# Year-range partitions of the range-partitioned table: name and exclusive upper bound.
YEAR_RANGES: list[tuple[str, int]] = [("p2022", 2023), ("p2023", 2024), ("p2024", 2025)]
PARTITION_COLUMN = "range_partition"
RANGE_TABLE_SCHEMA = T.StructType(PRODUCT_SALES.fields + [T.StructField(PARTITION_COLUMN, T.StringType())])
KEYED_TABLE_SCHEMA = T.StructType(PRODUCT_SALES.fields + [T.StructField("year_part", T.IntegerType())])


def read_range_table(spark: SparkSession, target: str) -> DataFrame:
    """The range-partitioned table (empty, not an error, when no row was accepted)."""
    return spark.read.schema(RANGE_TABLE_SCHEMA).parquet(target)


def classify_sales_rows(sales: DataFrame) -> DataFrame:
    """Every sales row with ``reason``: null when it fits the declared table, else the first
    broken rule of 'null_key', 'too_long', 'year_digits', 'duplicate_key'."""
    flagged = flag_repeated_keys(sales, KEY, "_dup")
    reason = (
        F.when(any_null(KEY), F.lit("null_key"))
        .when(F.length("country") > COUNTRY_MAX_CHARS, F.lit("too_long"))
        .when(F.abs(F.col("sales_year")) >= 10**YEAR_MAX_DIGITS, F.lit("year_digits"))
        .when(F.col("_dup"), F.lit("duplicate_key"))
    )
    return flagged.withColumn("reason", reason).drop("_dup")


def sales_table_load(spark: SparkSession, sales: DataFrame, target: str, replace: bool = False) -> DataFrame:
    """Create the typed keyed table at ``target`` (replacing an earlier one when ``replace`` is
    set), append the rows that fit and return the rejects with their reason; accepted plus
    rejected rows are the input.

    The classified rows are checkpointed once so both outputs come from the same evaluation.
    """
    classified = materialize(classify_sales_rows(sales))
    empty = spark.createDataFrame([], PRODUCT_SALES)
    empty.write.mode("overwrite" if replace else "errorifexists").parquet(target)
    classified.filter(F.col("reason").isNull()).select(*SALES_COLUMNS).write.mode("append").parquet(target)
    return classified.filter(F.col("reason").isNotNull())


def append_to_keyed_table(spark: SparkSession, batch: DataFrame, target: str) -> DataFrame:
    """Append a later batch of sales rows to the existing keyed table at ``target``.

    Rows are checked as in :func:`sales_table_load`, and additionally against the keys already
    in the table ('existing_key'); only rows passing every rule are appended. Returns the
    rejects with their reason. Parquet has no transactions, so this is safe with one writer
    per table at a time.
    """
    classified = classify_sales_rows(batch)
    existing = spark.read.schema(PRODUCT_SALES).parquet(target).select(*KEY).distinct()
    present = existing.withColumn("_present", F.lit(True))
    reason = F.when(F.col("reason").isNull() & F.col("_present"), F.lit("existing_key")).otherwise(F.col("reason"))
    checked = materialize(join_dimension(classified, present, KEY, how="left").withColumn("reason", reason).drop("_present"))
    checked.filter(F.col("reason").isNull()).select(*SALES_COLUMNS).write.mode("append").parquet(target)
    return checked.filter(F.col("reason").isNotNull())


def sales_primary_key_violations(sales: DataFrame) -> DataFrame:
    """Key values that have a null part or occur in more than one row (null parts group
    together), with their row counts."""
    return check_primary_key(sales, KEY)


def route_to_ranges(sales: DataFrame, bounds: Bounds = YEAR_RANGES) -> DataFrame:
    """Sales rows with the name of the year range that accepts them (null: none does)."""
    return sales.withColumn(PARTITION_COLUMN, range_label(F.col("sales_year"), bounds))


def sales_range_partition_load(sales: DataFrame, target: str, bounds: Bounds = YEAR_RANGES) -> DataFrame:
    """Write the rows a year range accepts to ``target``, partitioned by range name, and
    return the rows no range accepts (null year or beyond the last bound), unchanged."""
    routed = materialize(route_to_ranges(sales, bounds))
    routed.filter(F.col(PARTITION_COLUMN).isNotNull()).write.partitionBy(PARTITION_COLUMN).parquet(target)
    return routed.filter(F.col(PARTITION_COLUMN).isNull()).select(*SALES_COLUMNS)


def read_year_range(
    spark: SparkSession, target: str, low: int | None = None, high: int | None = None, bounds: Bounds = YEAR_RANGES
) -> DataFrame:
    """Rows of the range-partitioned table with ``low <= sales_year <= high``.

    A filter on the year alone cannot prune directories named by range, so the reader adds the
    matching range names, which Spark turns into partition pruning.
    """
    df = read_range_table(spark, target).filter(F.col(PARTITION_COLUMN).isin(labels_overlapping(bounds, low, high)))
    if low is not None:
        df = df.filter(F.col("sales_year") >= low)
    if high is not None:
        df = df.filter(F.col("sales_year") <= high)
    return df


def partition_report(range_table: DataFrame, bounds: Bounds = YEAR_RANGES, table_name: str = RANGE_TABLE) -> DataFrame:
    """The range partitions in order with their bounds as text and row counts, empty ones
    included."""
    spark = range_table.sparkSession
    spec = spark.createDataFrame(
        [(i, name, str(upper)) for i, (name, upper) in enumerate(bounds)],
        "position int, partition_name string, high_value string",
    )
    counts = range_table.groupBy(F.col(PARTITION_COLUMN).alias("partition_name")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    joined = spec.join(F.broadcast(counts), "partition_name", "left")
    return joined.orderBy("position").select(
        F.lit(table_name).alias("table_name"),
        "partition_name",
        "high_value",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
    )


def fits_range_table(sales: DataFrame, bounds: Bounds = YEAR_RANGES) -> DataFrame:
    """The sales rows that a year range accepts and whose country is not too long, with ``partition_name``."""
    routed = sales.select(*SALES_COLUMNS, range_label(F.col("sales_year"), bounds).alias("partition_name"))
    short = F.col("country").isNull() | (F.length("country") <= COUNTRY_MAX_CHARS)
    return routed.where(F.col("partition_name").isNotNull() & short)


def fill_catalog_table(spark: SparkSession, database: str, files: str, inserted: DataFrame, bounds: Bounds = YEAR_RANGES) -> str:
    """Create the range-partitioned sales table in catalog ``database`` and fill it; return its full name.

    It takes the rows of the Parquet ``files`` and then those ``inserted``. Rows that fit no partition or are
    too long stay out and do not stop the load. A filter on ``partition_name`` reads only that partition.
    """
    table = f"{database}.{RANGE_TABLE.lower()}"
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PRODUCT_SALES.fields)
    spark.sql(f"CREATE TABLE {table} ({columns}, partition_name string) USING parquet PARTITIONED BY (partition_name)")
    for rows in (typed(spark.read.parquet(files), PRODUCT_SALES), inserted):
        balanced(fits_range_table(rows, bounds), "partition_name").write.insertInto(table)
    return table


def table_row_counts(keyed_table: DataFrame, range_table: DataFrame) -> DataFrame:
    """Row counts of the keyed and the range-partitioned tables, stacked; an empty table
    still gives its row."""
    keyed = keyed_table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(KEYED_TABLE).alias("table_name"), "row_count")
    ranged = range_table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(RANGE_TABLE).alias("table_name"), "row_count")
    return keyed.union(ranged)


def normalized_country(col: str = "country"):
    """Country trimmed of surrounding white space, in upper case."""
    return F.upper(strip_spaces(F.col(col)))


def sales_by_country_year(sales: DataFrame) -> DataFrame:
    """Total amount (exact decimal), quantity and rows per normalised country and year."""
    return sales.groupBy(normalized_country().alias("country"), "sales_year").agg(
        F.sum("sales_amount").alias("total_amount"),
        F.sum("quantity").alias("total_quantity"),
        F.count(F.lit(1)).alias("rows"),
    )


def sales_year_over_year(sales: DataFrame) -> DataFrame:
    """Per country and year: total amount, the previous calendar year's total and the growth
    in percent (null without a previous year or from zero)."""
    totals = sales_by_country_year(sales).filter(F.col("country").isNotNull() & F.col("sales_year").isNotNull())
    prev_window = Window.partitionBy("country").orderBy("sales_year").rangeBetween(-1, -1)
    amount_type = T.DecimalType(22, 2)
    prev = F.sum("total_amount").over(prev_window).cast(amount_type)
    out = totals.select("country", "sales_year", "total_amount", prev.alias("prev_amount"))
    t, p = F.col("total_amount").cast("double"), F.col("prev_amount").cast("double")
    growth = F.when(p.isNotNull() & (p != 0), (t - p) / p * 100)
    return out.withColumn("growth_pct", growth)


def top_products_per_year(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the largest total amount per year (ties: smaller product id)."""
    rows = sales.filter(~any_null(["product_id", "sales_year", "sales_amount"]))
    totals = rows.groupBy("sales_year", "product_id").agg(F.sum("sales_amount").alias("total_amount"))
    best = top_k_per_group(totals, ["sales_year"], [F.col("total_amount").desc(), F.col("product_id").asc()], k)
    return best.select("sales_year", F.col("rank").cast("int"), "product_id", "total_amount")


def sales_keyed_upsert(spark: SparkSession, sales: DataFrame, target: str) -> None:
    """Merge sales rows into the keyed table at ``target``: one row per key, the greatest
    sales amount (null lowest) then quantity winning; rows with a null key part are left out.
    Merging the same rows again changes nothing."""
    incoming = sales.filter(~any_null(KEY)).withColumn("year_part", F.col("sales_year"))
    upsert_greatest(spark, incoming, target, KEY, ["sales_amount", "quantity"], "year_part")


def read_keyed_sales(spark: SparkSession, target: str) -> DataFrame:
    """The rows of a table that :func:`sales_keyed_upsert` maintains."""
    return read_version(spark, target, KEYED_TABLE_SCHEMA, "year_part").select(*SALES_COLUMNS)


# --- jobs over a data directory --------------------------------------------------------------


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_sales")


def run_sales_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "sales_table_load")
    return sales_table_load(spark, _sales(spark, data_dir), f"{out}/{KEYED_TABLE}", replace=True)


def run_sales_primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_primary_key_violations(_sales(spark, data_dir))


def run_sales_range_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "sales_range_partition_load")
    return sales_range_partition_load(_sales(spark, data_dir), f"{out}/{RANGE_TABLE}")


def run_sales_partition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    out = f"{run_dir(spark, 'sales_partition_report')}/{RANGE_TABLE}"
    sales_range_partition_load(_sales(spark, data_dir), out)
    return partition_report(read_range_table(spark, out))


def run_table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "table_row_counts")
    sales = _sales(spark, data_dir)
    sales_table_load(spark, sales, f"{out}/{KEYED_TABLE}", replace=True)
    sales_range_partition_load(sales, f"{out}/{RANGE_TABLE}")
    keyed = spark.read.schema(PRODUCT_SALES).parquet(f"{out}/{KEYED_TABLE}")
    return table_row_counts(keyed, read_range_table(spark, f"{out}/{RANGE_TABLE}"))


def run_sales_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_country_year(_sales(spark, data_dir))


def run_sales_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_year_over_year(_sales(spark, data_dir))


def run_top_products_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_per_year(_sales(spark, data_dir))


def run_sales_keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all sales rows into a fresh keyed table and return the table as read back."""
    target = f"{run_dir(spark, 'sales_keyed_upsert')}/{KEYED_TABLE}"
    sales_keyed_upsert(spark, _sales(spark, data_dir), target)
    return read_keyed_sales(spark, target)
