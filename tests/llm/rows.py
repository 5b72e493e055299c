"""Small documents made up for the tests, odd ones included."""

import random

from pyspark.sql import SparkSession

WORDS = ("river stone market candle window paper garden silver morning kitchen letter bridge "
         "winter summer orange ladder pocket mirror blanket harbour").split()

# Further columns whose names operators might use themselves.
EXTRA = {"size": 1, "digest": "x", "start": 2, "target": 3.0, "hub": 4, "position": 5, "ids": "y"}


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(words))


def odd_texts() -> list:
    """Null, empty, blank, repeated, nearly repeated, very short and very long texts."""
    long = prose(1, 9000)
    same = prose(2, 120)
    return [None, "", "  \n\t ", same, same, same.replace(" ", "\n", 3), same + " end", "one", "one two",
            "É ß 漢字 \U0001f600 don't", long, long.replace("river", "brook", 2), prose(3, 60), prose(4, 400),
            "a" * 5000, "x y " * 700, prose(5, 70) + " " + same, same + " " + prose(6, 70), "ONE two", "<|endoftext|> 12"]


def documents(spark: SparkSession, texts: list, extra: bool = True):
    """Documents numbered from 10, from sources a, b, c and null in turn."""
    rows = [(10 + i, text, (None, "a", "b", "c", "a")[i % 5]) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    if extra:
        from pyspark.sql import functions as F
        df = df.withColumns({name: F.lit(value) for name, value in EXTRA.items()})
    return df


def empty(spark: SparkSession):
    return documents(spark, ["x"]).where("false")
