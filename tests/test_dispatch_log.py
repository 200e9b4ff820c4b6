"""Reading the dispatch log back."""

from pyspark.sql import functions as F

from wasteflow.sources.dispatch_log import read_dispatch


def test_dispatch_value_is_parsed_once(spark):
    # made-up log values for the test
    values = ['{"terminal":"1","data":{"b":"[1]","a":1.5,"c":null,"d":[1,"x"]}}', '{"terminal":7}', '["terminal"]', '"terminal"', "{", None]
    log = spark.createDataFrame(list(enumerate(values)), "offset long, value string").withColumn("key", F.lit("1")).repartition(1)
    read = read_dispatch(log)
    assert read.out._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
    assert [(r.offset, r.data_json) for r in read.out.collect()] == [(0, '{"a":1.5,"b":"[1]","c":null,"d":[1,"x"]}')]
    assert sorted(int(r.source) for r in read.rejects.collect()) == [1, 2, 3, 4, 5]
