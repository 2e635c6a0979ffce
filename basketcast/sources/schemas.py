"""Declared schemas of the three inputs, so no job depends on schema inference."""

from pyspark.sql import types as T

#: Receipt-line columns as exported by the sales warehouse, in file order.
RECEIPT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("token_primary_account_identifier", T.StringType()),
        T.StructField("dw_gc_header", T.LongType()),
        T.StructField("dw_gc_header_2", T.StringType()),
        T.StructField("business_date", T.TimestampNTZType()),
        T.StructField("fiscal_week_end", T.DateType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("fiscal_week", T.IntegerType()),
        T.StructField("daypart_name", T.StringType()),
        T.StructField("lineitem_sequence", T.IntegerType()),
        T.StructField("lineitem_seq_parent", T.IntegerType()),
        T.StructField("lineitem_description", T.StringType()),
        T.StructField("parent_product_code", T.StringType()),
        T.StructField("parent_product_description", T.StringType()),
        T.StructField("child_product_code", T.StringType()),
        T.StructField("child_product_description", T.StringType()),
        T.StructField("modification_product_code", T.StringType()),
        T.StructField("modification_description", T.StringType()),
        T.StructField("actqtysold", T.StringType()),
        T.StructField("actprodprice", T.DoubleType()),
        T.StructField("actgrosssales", T.DoubleType()),
        T.StructField("acttax", T.DoubleType()),
        T.StructField("actnetsales", T.DoubleType()),
        T.StructField("actdiscsales", T.DoubleType()),
        T.StructField("actpromosales", T.DoubleType()),
        T.StructField("actpromoqty", T.IntegerType()),
        T.StructField("actmodqty", T.IntegerType()),
        T.StructField("actdiscqty", T.IntegerType()),
    ]
)

#: The 17 product traits, in the order that forms the trait vector.
TRAIT_COLUMNS = [
    "food", "combo", "beverage",
    "has_meat", "beef", "chicken", "beans", "cheese", "potatoes", "pork", "egg",
    "price_lt_2", "price_2_4", "price_4_6", "price_6_8", "price_8_10", "price_ge_10",
]

PRODUCT_TRAITS_SCHEMA = T.StructType(
    [T.StructField("child_product_code", T.StringType())]
    + [T.StructField(c, T.IntegerType()) for c in TRAIT_COLUMNS]
)

#: Scored-customer file of an earlier scoring run; every column is text.
TIMING_CLASSES_SCHEMA = T.StructType(
    [
        T.StructField("token_primary_account_identifier", T.StringType()),
        T.StructField("predicted_cluster", T.StringType()),
        T.StructField("run_date", T.StringType()),
    ]
)

#: The key that identifies a receipt line; rows equal in it are copies of one line.
LINE_KEY = ["dw_gc_header", "lineitem_sequence"]
