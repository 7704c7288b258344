import numpy as np
import pytest
from pyspark.sql import functions as F

from loadbay.llm import queries
from loadbay.llm.training import sample_per_class
from tests.support import assert_rows, collect_rows

SYLLABLES = {
    "aa": "ta ki mo ru".split(),
    "bb": "sch ung ei öl".split(),
    "cc": "да ле ни".split(),
}


def test_sample_is_capped_per_class_and_independent_of_partitioning(spark):
    df = spark.range(5000).withColumn("label", (F.col("id") < 7).cast("string"))
    sample = sample_per_class(df, "label", 50)
    assert_rows(sample.groupBy("class_rows").count(), [(7, 7), (4993, 50)])
    assert_rows(sample_per_class(df.repartition(3), "label", 50), collect_rows(sample))
