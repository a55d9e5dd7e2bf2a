"""Fixed schemas of the change messages, decoded records and warehouse tables."""

from pyspark.sql import types as T

# A change message as delivered by a topic (or landed from one).
MESSAGE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("broker_ts", T.TimestampType()),
])
MESSAGE_KEY = ["topic", "kafka_partition", "msg_offset"]

AMOUNT = T.DecimalType(18, 2)
TOTAL = T.DecimalType(28, 2)

# Positional fields of a levy change line and of a payer change line.
LEVY_FIELDS = ["tax_amount", "item_code", "levy_id", "reg_id", "etl_date", "op", "seq"]
PAYER_FIELDS = ["taxpayer_id", "reg_id", "etl_date", "op", "seq"]

LEVY = T.StructType([
    T.StructField("tax_amount", AMOUNT),
    T.StructField("item_code", T.StringType()),
    T.StructField("levy_id", T.StringType()),
    T.StructField("reg_id", T.StringType()),
    T.StructField("etl_date", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("seq", T.LongType()),
])
PAYER = T.StructType([
    T.StructField("taxpayer_id", T.StringType()),
    T.StructField("reg_id", T.StringType()),
    T.StructField("etl_date", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("seq", T.LongType()),
])

DETAIL_COLUMNS = ["taxpayer_id", "reg_id", "tax_amount", "levy_id", "item_code"]
DETAIL = T.StructType([
    T.StructField("taxpayer_id", T.StringType()),
    T.StructField("reg_id", T.StringType()),
    T.StructField("tax_amount", AMOUNT),
    T.StructField("levy_id", T.StringType()),
    T.StructField("item_code", T.StringType()),
])
TOTAL_COLUMNS = ["taxpayer_id", "tax_amount"]
PAYER_TOTAL = T.StructType([
    T.StructField("taxpayer_id", T.StringType()),
    T.StructField("tax_amount", TOTAL),
])

# An order text line and its decoded form.
ORDER = T.StructType([
    T.StructField("users", T.IntegerType()),
    T.StructField("product", T.StringType()),
    T.StructField("amount", T.IntegerType()),
])

# Flags: on input only 'I' marks a live version; on output a changelog row
# is 'I' (added) or 'D' (withdrawn).
LIVE_OP = "I"
INSERT = "I"
DELETE = "D"
