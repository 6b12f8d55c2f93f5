"""The Spark check and the exact Python check agree on generated JSON texts."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedkit.functions.json_member import classify_text
from feedkit.operators.records import tag_integer_records

KEYS = st.sampled_from(["value", "Value", "ts", "note", "source", "v"])
SCALARS = (
    st.none()
    | st.booleans()
    | st.integers(min_value=-(2**70), max_value=2**70)
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=8)
)
VALUES = st.recursive(SCALARS, lambda inner: st.lists(inner, max_size=3) | st.dictionaries(KEYS, inner, max_size=3), max_leaves=6)


@st.composite
def json_texts(draw):
    # repeated member names are allowed on purpose
    pairs = draw(st.lists(st.tuples(KEYS, VALUES), max_size=4))
    compact = draw(st.booleans())
    sep = (",", ":") if compact else (", ", ": ")
    body = sep[0].join(json.dumps(k) + sep[1] + json.dumps(v, separators=sep) for k, v in pairs)
    text = "{" + body + "}"
    damage = draw(st.sampled_from(["none", "none", "truncate", "trail", "wrap", "pad"]))
    if damage == "truncate" and text:
        text = text[: draw(st.integers(min_value=0, max_value=len(text) - 1))]
    elif damage == "trail":
        text += draw(st.sampled_from(["}", " x", ",{}", "{}", "]", ' "s"', "\n"]))
    elif damage == "wrap":
        text = "[" + text + "]"
    elif damage == "pad":
        text = draw(st.sampled_from(["  ", "\n", "\t\r\n"])) + text + draw(st.sampled_from(["\t", "\n", " "]))
    return text


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(json_texts(), min_size=30, max_size=60))
def test_spark_check_agrees_with_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id BIGINT, payload STRING")
    got = {r.id: (r.outcome, r.value) for r in tag_integer_records(df).collect()}
    assert got == {i: classify_text(t) for i, t in enumerate(texts)}


NUMBERISH = st.text(alphabet=" \t+-.eE0123456789dfx,/na", max_size=8)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cells=st.lists(NUMBERISH, min_size=30, max_size=60))
def test_feed_number_parse_agrees_with_python(spark, cells):
    import re



    from feedkit.functions.text import DECIMAL_PATTERN, feed_number, feed_number_status

    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "id BIGINT, c STRING")
    got = {r.id: (r.s, r.n) for r in df.select("id", feed_number_status("c").alias("s"), feed_number("c").alias("n")).collect()}
    for i, c in enumerate(cells):
        t = c.strip(" \t\n\x0b\f\r")
        if t == "":
            expected = ("blank", None)
        elif re.fullmatch(DECIMAL_PATTERN.removeprefix("^").removesuffix(r"\z"), t):
            expected = ("number", float(t))
        else:
            expected = ("not_numeric", None)
        assert got[i] == expected, (c, got[i], expected)

