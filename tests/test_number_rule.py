"""The number rule against a plain Python statement of it, on generated text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from panelfit.functions.parsing import is_unparsable, parse_number

DECIMAL = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def expected(text):
    if text is None:
        return None
    cleaned = text.strip(" ").replace(",", "")
    return float(cleaned) if DECIMAL.fullmatch(cleaned) else None


PIECES = st.sampled_from(["1", "0", "12", ",", ".", "-", "+", "e", "E", " ", "NaN", "n/a", "−", "5d", "\t",
                          "nan", "3,456", "1e3", ""])
TEXTS = st.one_of(st.none(), st.lists(PIECES, max_size=6).map("".join))


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXTS, min_size=50, max_size=200))
def test_parse_number_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r[0], r[1]) for r in df.select(parse_number("t"), is_unparsable("t")).collect()]
    for text, (value, bad) in zip(texts, got):
        want = expected(text)
        assert value == want, text
        blank = text is None or text.strip(" ") == "" or text.strip(" ").lower() == "nan"
        assert bad == (want is None and not blank), text
