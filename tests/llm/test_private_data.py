"""Personal data that only the trees find."""

from pyspark.sql import functions as F

from scarcity.llm import private_data


def test_an_address_made_of_letters_is_found(spark):
    """A made-up address, alone in a text without digits."""
    texts = spark.createDataFrame([("the server at fe:ab:cd:ef:aa:bb:cc:dd answered",), ("note: a bad:example",)], "text string")
    found = texts.select(private_data.listed(private_data.find(F.col("text"))["spans"])).collect()
    assert [r[0] for r in found] == ["ip:14:37", ""]
