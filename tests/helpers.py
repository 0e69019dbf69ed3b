"""Small inputs built inside the tests."""

from pyspark.sql import functions as F

# The seven golden user lines: case A is the first five, case B all seven.
GOLDEN_LINES = [
    "u1,1.0,1.0,[1, 2, 3, 4]",
    "u2,0.0,1.0,[4, 3, 2, 1, 5]",
    "u3,1.0,9.0,[1, 2, 3, 3, 0]",
    "u4,1.0,1.0,[2, 3, 4, 5, 77]",
    "u5,0.0,1.0,[1, 2]",
    "u6,1.0,1.0,[1, 2, 3, 800]",
    "u7,0.0,1.0,[1, 2, 3, 4, 800]",
]


def lines_frame(spark, texts, dt="202111", file_name="f1.txt"):
    rows = [(i + 1, file_name, i + 1, dt, f"2022-01-02 00:00:{i % 60:02d}", t)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "line_id long, file_name string, line_no int, dt string, ts string, line string") \
        .withColumn("arrived_at", F.to_timestamp_ntz("ts")).drop("ts") \
        .select("line_id", "file_name", "line_no", "dt", "arrived_at", "line")


def as_dict(df, key="zuhe", values=("sumfx", "sumzx")):
    return {r[key]: tuple(r[v] for v in values) for r in df.collect()}


def counting_reads(df, column):
    """``df`` and an accumulator that counts how often a value of ``column`` is read."""
    reads = df.sparkSession.sparkContext.accumulator(0)

    def see(value):
        reads.add(1)
        return value

    seen = F.udf(see, df.schema[column].dataType).asNondeterministic()
    return df.withColumn(column, seen(column)), reads
