"""Table specification: the one place that knows the shape of a captured table.

Every schema, projection and conversion in the library is generated from a
``TableSpec``: the upper-case field names of the change-event row images, the
type each field has in the landed log, and the type and conversion it gets in
the current-state table.  Operators take a spec, so the same merge keeps
tables with other columns, keys of several columns and other tie rules.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import types as T

# Conversion kinds from an image field to a state column.
PLAIN = "plain"  # value unchanged
BIGINT = "bigint"  # decimal(19,0) to bigint; out-of-range values are invalid
TRIM = "trim"  # blank-padded CHAR value, leading and trailing spaces removed
EPOCH_DATE = "epoch_date"  # epoch milliseconds to the UTC calendar date
WHOLE = "whole"  # text of a number to bigint; null unless it is a whole number


@dataclass(frozen=True)
class Field:
    """One image field and its state column."""

    name: str
    image_type: T.DataType
    kind: str = PLAIN

    @property
    def column(self) -> str:
        return self.name.lower()

    @property
    def state_type(self) -> T.DataType:
        if self.kind in (BIGINT, WHOLE):
            return T.LongType()
        if self.kind == EPOCH_DATE:
            return T.DateType()
        return self.image_type


@dataclass(frozen=True)
class TableSpec:
    """A captured source table: key, payload fields, layout settings.

    ``key_field`` is the first field of the primary key and ``more_key_fields``
    names the others.  Events of one key are ordered by source time; where
    times are equal, by ``tie_fields`` (null lowest) and then by log position.
    """

    table: str
    key_field: str
    fields: tuple[Field, ...]
    buckets: int = 16
    topic_prefix: str = "cdc1"
    schema: str = "SALESAPP"
    more_key_fields: tuple[str, ...] = ()
    tie_fields: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.key_field.lower()

    @property
    def key_fields(self) -> tuple[str, ...]:
        return (self.key_field, *self.more_key_fields)

    @property
    def keys(self) -> list[str]:
        return [k.lower() for k in self.key_fields]

    @property
    def position_columns(self) -> list[str]:
        """Stored columns that order a key's events, the most important first."""
        return ["_ts_ms", *(["_ties"] if self.tie_fields else []), "_log_offset", "_log_partition"]

    @property
    def meta_columns(self) -> list[str]:
        return [*self.position_columns, "_deleted"]

    def with_fields(self, *added: Field) -> TableSpec:
        """The same table after columns were added at the source; rows written before hold null in them."""
        return replace(self, fields=(*self.fields, *added))

    @property
    def topic(self) -> str:
        return f"{self.topic_prefix}.{self.schema}.{self.table}"

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def payload_fields(self) -> list[Field]:
        return [f for f in self.fields if f.name not in self.key_fields]

    @property
    def payload_columns(self) -> list[str]:
        return [f.column for f in self.payload_fields]

    @property
    def state_columns(self) -> list[str]:
        return [f.column for f in self.fields]

    @property
    def range_checked(self) -> list[str]:
        """Image fields that must fit bigint for an event to be valid."""
        return [f.name for f in self.fields if f.kind == BIGINT]

    def image_struct(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.image_type, True) for f in self.fields])

    def envelope_schema(self) -> T.StructType:
        """Declared schema of the landed change log."""
        image = self.image_struct()
        return T.StructType(
            [
                T.StructField("before", image, True),
                T.StructField("after", image, True),
                T.StructField("op", T.StringType(), True),
                T.StructField("ts_ms", T.LongType(), True),
                T.StructField("topic", T.StringType(), True),
                T.StructField("log_partition", T.IntegerType(), True),
                T.StructField("log_offset", T.LongType(), True),
                T.StructField("log_time", T.TimestampType(), True),
            ]
        )

    def state_schema(self) -> T.StructType:
        cols = [T.StructField(f.column, f.state_type, f.name not in self.key_fields) for f in self.fields]
        cols.append(T.StructField("last_updated", T.TimestampType(), True))
        return T.StructType(cols)

    def stored_schema(self) -> T.StructType:
        """State columns, then what orders a key's events and whether the key is deleted."""
        types = {f.name: f.image_type for f in self.fields}
        meta = {"_ts_ms": T.LongType(), "_ties": T.StructType([T.StructField(n, types[n]) for n in self.tie_fields]),
                "_log_offset": T.LongType(), "_log_partition": T.IntegerType(), "_deleted": T.BooleanType()}
        return T.StructType([*self.state_schema().fields, *[T.StructField(c, meta[c]) for c in self.meta_columns]])


_DEC19 = T.DecimalType(19, 0)
_DEC20_10 = T.DecimalType(20, 10)
_S = T.StringType()

# The sales-line table: primary key ID and 20 payload fields, in source column order.
SALES = TableSpec(
    table="CUSTOMERS",
    key_field="ID",
    fields=(
        Field("ID", T.LongType()),
        Field("PROVIDER", _S),
        Field("QUANTITY", _DEC19, BIGINT),
        Field("GD_BARCODE", _S),
        Field("GD_NAME", _S),
        Field("P_DATE", _S),
        Field("INVOICE_ID", _S),
        Field("NCODE_MASKED", _S, TRIM),
        Field("MOBILE_MASKED", _S, TRIM),
        Field("YEAR", _DEC19, BIGINT),
        Field("MONTH", _DEC19, BIGINT),
        Field("DAY", _DEC19, BIGINT),
        Field("CITY", _S),
        Field("PROVINCE", _S),
        Field("M_DATE", T.LongType(), EPOCH_DATE),
        Field("LATITUDE", _DEC20_10),
        Field("LONGITUDE", _DEC20_10),
        Field("PROVINCE_CODE", _S),
        Field("MONTH_NAME", _S),
        Field("GD_CAT", _S),
        Field("GD_BRAND", _S),
    ),
)

# The sales table after the source added a discount column.
SALES_WITH_DISCOUNT = SALES.with_fields(Field("DISCOUNT_PCT", _S, WHOLE))

# A second captured table: order lines, known by order and line number.  Its rows carry no log position.
ORDER_LINES = TableSpec(
    table="ORDER_LINES",
    key_field="l_orderkey",
    more_key_fields=("l_linenumber",),
    fields=(
        Field("l_orderkey", T.LongType()),
        Field("l_linenumber", T.IntegerType()),
        Field("l_partkey", T.LongType()),
        Field("l_suppkey", T.LongType()),
        Field("l_quantity", T.DoubleType()),
        Field("l_extendedprice", T.DoubleType()),
        Field("l_discount", T.DoubleType()),
        Field("l_tax", T.DoubleType()),
        Field("l_returnflag", _S),
        Field("l_linestatus", _S),
    ),
    tie_fields=("l_partkey", "l_suppkey", "l_quantity", "l_extendedprice", "l_discount", "l_tax", "l_returnflag",
                "l_linestatus"),
)

# The headers of those orders, and the lines as they are read together with them.
ORDER_HEADERS = TableSpec(
    table="ORDERS",
    key_field="o_orderkey",
    fields=(
        Field("o_orderkey", T.LongType()),
        Field("o_custkey", T.LongType()),
        Field("o_orderstatus", _S),
        Field("o_totalprice", T.DoubleType()),
        Field("o_orderpriority", _S),
    ),
)
WIDE_ORDER_LINES = replace(ORDER_LINES, table="WIDE_ORDER_LINES", tie_fields=()).with_fields(
    *ORDER_HEADERS.payload_fields, Field("o_ts_ms", T.LongType()))

# Operation codes of change events: snapshot read, create, update, delete.
VALID_OPS = ("r", "c", "u", "d")
