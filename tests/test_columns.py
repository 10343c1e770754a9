"""Card numbers written as text, and summaries of odd tables."""

import pytest
from pyspark.sql import functions as F

from cartwise.functions.columns import parse_card_text

CARDS = {
    " 210012345678 ": 210012345678, "2.10012345678E+11": 210012345678, "2.10E+1": 21,
    "1200.0E-2": 12, "0E-5": 0, "1E-7": None, "2.15E+1": None, "1.500E0": None,
    "5.0000001E0": None, "12E-1": None, "1E+40": None, "": None, "n/a": None,
}


@pytest.fixture(scope="module")
def parsed(spark):
    cards = spark.createDataFrame([(c,) for c in CARDS], "text string")
    return dict(cards.select("text", parse_card_text(F.col("text"))).collect())


@pytest.mark.parametrize("text", CARDS)
def test_card_text(parsed, text):
    assert parsed[text] == CARDS[text]
