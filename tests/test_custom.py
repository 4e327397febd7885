from math import prod

from pyspark.sql import types as T

from rivulet.operators.custom import flat_map_rows, running_product
from tests.compare import rows_of


def test_running_product_is_exact(spark):
    # Made-up values for the test: large enough that a double would round.
    values = {"a": [3, 10**12, None, 7, 10**17 + 1], "b": [2, 2, 2], "c": [None, -(2**62) + 3]}
    rows = [(k, i, v) for k, vs in values.items() for i, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "k string, i long, v long")
    got = rows_of(running_product(df, "v", by=["k"], order_by=["i"], keep=["i"]))
    want = []
    for k, vs in values.items():
        want.append((k, 0, None, "1"))
        for n in range(1, len(vs) + 1):
            want.append((k, n, n - 1, str(prod(v for v in vs[:n] if v is not None))))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_flat_map_rows(spark):
    df = spark.createDataFrame([(1, "a b"), (2, ""), (3, "c")], "id long, text string")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("word", T.StringType())])
    got = rows_of(flat_map_rows(df, lambda r: [(r["id"], w) for w in r["text"].split()], schema))
    assert sorted(got) == [(1, "a"), (1, "b"), (3, "c")]
