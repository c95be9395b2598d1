from pyspark.sql import DataFrame, SparkSession

# Six invented reviews over three categories, with the stop list below.
CORPUS = [
    ("Audio", "The bass is deep, deep BASS!"),
    ("Audio", "Deep sound and great cable"),
    ("Garden", "Great hose; the hose is 50ft"),
    ("Garden", "hose and cable"),
    ("Toys", "great great puzzle"),
    ("Toys", "the 123"),
]
STOP = ["the", "and", "is", "a"]


def docs(spark: SparkSession, rows=CORPUS) -> DataFrame:
    return spark.createDataFrame(rows, "category string, review_text string")


def rows_of(df: DataFrame, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
