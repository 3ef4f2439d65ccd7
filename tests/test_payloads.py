"""Payload parsing on made-up texts: what counts as an object, and how values read."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions.payloads import is_object, parse_payload, read_key


def test_only_a_whole_object_is_accepted(spark):
    texts = {
        '{"label":"x"}': True, ' {"label":"x"} \n': True, '{"label":"x","label":"y"}': True, "{}": True,
        '{"label":"x"} trailing': False, '{"label":"x"}}': False, '{"a":1},{"b":2}': False, '{"a":1}] x {}': False,
        '{"a":1},0] {}': False, "{'a':1}": False, "[1]": False, '"x"': False, "": False, "{bad": False,
    }
    df = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("v", parse_payload(F.col("text")))
    got = {r[0]: r[1] for r in df.select("text", F.coalesce(is_object(F.col("v"), F.col("text")), F.lit(False))).collect()}
    assert got == texts


def test_other_values_keep_their_text(spark):
    values = {
        '"a 1.50, \\"2\\" b"': 'a 1.50, "2" b', "1e10": "1e10", "1.50": "1.50", "-7": "-7", "true": "true", "null": None,
        "12345678901234567890123.50": "12345678901234567890123.50",
        '{"z":1.0,"a":[2.50,"3.0"]}': '{"z":1.0,"a":[2.50,"3.0"]}',
    }
    df = spark.createDataFrame([(v, '{"n":0.10,"label":' + v + "}") for v in values], "value string, text string")
    df = df.withColumn("v", parse_payload(F.col("text")))
    got = {r[0]: r[1] for r in df.select("value", read_key(F.col("v"), "label", T.StringType(), F.col("text"))).collect()}
    assert got == values
