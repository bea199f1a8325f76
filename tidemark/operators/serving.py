"""Serving view and sales summaries over the current state.

All summaries are single ``groupBy`` aggregations with map-side partial
aggregation, so a hot group never moves more than one partial row per task.
Group values are compared exactly as stored; nulls form their own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.spec import SALES, TableSpec

FACT_SALES = "FACT_SALES"


def fact_sales(state: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """The serving projection: payload columns upper-cased, coordinates as double."""
    cols = []
    for f in spec.payload_fields:
        c = F.col(f.column)
        if f.name in ("LATITUDE", "LONGITUDE"):
            c = c.cast("double")
        cols.append(c.alias(f.name))
    return state.select(*cols)


def publish_view(spark: SparkSession, state: DataFrame, name: str = FACT_SALES, replace: bool = True,
                 spec: TableSpec = SALES) -> None:
    """Expose the serving projection of a table as a view of this session.

    ``replace=False`` creates the view only when it does not exist yet.
    Call it again after each commit so the view points at the new files.
    """
    if not replace and spark.catalog.tableExists(name):
        return
    fact_sales(state, spec).createOrReplaceTempView(name)


def publish_global_view(spark: SparkSession, state: DataFrame, name: str = FACT_SALES, spec: TableSpec = SALES) -> str:
    """Expose the serving projection to every session of the application, as ``global_temp.<name>``."""
    fact_sales(state, spec).createOrReplaceGlobalTempView(name)
    return f"global_temp.{name}"


def sales_summary(state: DataFrame, dims: list[str], distinct: dict[str, str] | None = None) -> DataFrame:
    """Lines (live keys) and units (sum of non-null quantity) per group of ``dims``.

    ``distinct`` adds exact distinct counts of non-null values, as
    ``{output_name: column}``.
    """
    aggs = [F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")]
    for name, col in (distinct or {}).items():
        aggs.append(F.count_distinct(col).alias(name))
    return state.groupBy(*dims).agg(*aggs)


def province_sales_now(state: DataFrame) -> DataFrame:
    return sales_summary(state, ["province"])


def sales_by_province_period(state: DataFrame) -> DataFrame:
    return sales_summary(state, ["province", "year", "month"])


def sales_by_category_brand(state: DataFrame) -> DataFrame:
    return sales_summary(state, ["gd_cat", "gd_brand"], {"products": "gd_barcode"})


def sales_by_provider(state: DataFrame) -> DataFrame:
    return sales_summary(state, ["provider"], {"invoices": "invoice_id"})


def sales_by_city_day(state: DataFrame) -> DataFrame:
    return sales_summary(state, ["city", "m_date"])


def top_products_by_units(state: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` products per category by units; ties by barcode ascending."""
    per_product = (
        state.where(F.col("gd_barcode").isNotNull())
        .groupBy("gd_cat", "gd_barcode")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"))
    )
    w = Window.partitionBy("gd_cat").orderBy(F.col("units").desc(), F.col("gd_barcode").asc())
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("gd_cat", F.col("rank").cast("int"), "gd_barcode", "units")
    )


def invoice_totals(state: DataFrame) -> DataFrame:
    return (
        state.where(F.col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.min("m_date").alias("first_m_date"))
    )


def order_by_key(state: DataFrame, label: str | None = None, spec: TableSpec = SALES) -> DataFrame:
    """A state sorted by key, optionally with a constant description column."""
    out = state.orderBy(spec.key)
    return out if label is None else out.withColumn("description", F.lit(label))


def preview(state: DataFrame, n: int = 10, spec: TableSpec = SALES) -> DataFrame:
    """The ``n`` rows with the smallest keys, in key order (a distributed top-k)."""
    return state.orderBy(spec.key).limit(n)


def column_null_profile(state: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """Null count per state column in one pass, unpivoted to one row per column."""
    cols = spec.state_columns
    wide = state.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(cols)],
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("n_null")) for i, c in enumerate(cols)])
    return wide.select(F.inline(pairs), "n_rows")


P_DATE_PATTERN = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"


def date_field_consistency(state: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """Live rows whose text date, date parts and date column disagree, with the first issue."""
    y, m, d, md = F.col("year"), F.col("month"), F.col("day"), F.col("m_date")
    parts_text = F.when(y.isNotNull() & m.isNotNull() & d.isNotNull(), F.format_string("%04d/%02d/%02d", y, m, d))
    p = F.col("p_date")
    issue = (
        F.when(p.isNotNull() & ~p.rlike(P_DATE_PATTERN), F.lit("p_date_format"))
        .when(~p.eqNullSafe(parts_text), F.lit("p_date_mismatch"))
        .when(
            ~(y.eqNullSafe(F.year(md)) & m.eqNullSafe(F.month(md)) & d.eqNullSafe(F.dayofmonth(md))),
            F.lit("m_date_mismatch"),
        )
    )
    return (
        state.select(spec.key, "p_date", "year", "month", "day", "m_date", issue.alias("issue"))
        .where(F.col("issue").isNotNull())
    )


def approx_distinct_customers_by_province(state: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct trimmed customer codes per province."""
    return state.groupBy("province").agg(
        F.approx_count_distinct("ncode_masked", rsd).cast("double").alias("approx_customers")
    )
