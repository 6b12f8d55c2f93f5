"""Decide whether a JSON text holds an integer member, and which rule fails if not.

Outcomes, first that applies:

* ``malformed``      NULL text, not JSON, not a JSON object, or the member repeated
* ``missing_field``  no member with exactly that name (case matters)
* ``null_value``     the member is JSON null
* ``not_integer``    anything but an integer literal within 64 bits: strings such
                     as "-3", booleans, fractions (5.0), exponents (12e2), objects,
                     arrays, larger integers
* ``valid``          otherwise; the member's value is returned as BIGINT

Almost every row is decided in the JVM: ``try_parse_json`` builds a VARIANT and
``schema_of_variant`` tells an integer literal (BIGINT) from a fraction (DECIMAL),
an exponent (DOUBLE), a string, a boolean or JSON null (VOID).

Each text is parsed as the first item of an array whose second item is a marker, so
text after the object shows: the marker is then not second, or something is third.

The VARIANT parser rejects an object with any repeated member name, while only the
checked member must not repeat. Texts that start with ``{`` and fail to parse are
therefore sent, and only those, to a small exact Python check (``classify_text``), as
are texts that hold the marker themselves. An object nested deeper than the parsers
allow (about 1,000 levels) counts as ``malformed``.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
NULL_VALUE = "null_value"
NOT_INTEGER = "not_integer"
VALID = "valid"
OUTCOMES = (VALID, MALFORMED, MISSING_FIELD, NULL_VALUE, NOT_INTEGER)
REJECT_REASONS = OUTCOMES[1:]

_MIN_LONG = -(2**63)
_MAX_LONG = 2**63 - 1
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
# Follows each text inside the array that is parsed.
_MARKER = "end-of-json-text-5d1f"


class _Object(list):
    """A parsed JSON object, kept as its (name, value) pairs in text order."""


class _Integer(str):
    """A number written as an integer literal, as its text: it can have any length."""


class _Fraction(str):
    """A number written with a fraction or an exponent."""


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def classify_text(text: str | None, field: str = "value") -> tuple[str, int | None]:
    """Exact outcome of one JSON text, by the rules in the module docstring."""
    if text is None:
        return MALFORMED, None
    try:
        doc = json.loads(
            text,
            object_pairs_hook=_Object,
            parse_int=_Integer,
            parse_float=_Fraction,
            parse_constant=_reject_constant,
        )
    except (ValueError, RecursionError):
        return MALFORMED, None
    if not isinstance(doc, _Object):
        return MALFORMED, None
    values = [v for k, v in doc if k == field]
    if len(values) > 1:
        return MALFORMED, None
    if not values:
        return MISSING_FIELD, None
    v = values[0]
    if v is None:
        return NULL_VALUE, None
    if type(v) is _Integer and len(v) <= 20 and _MIN_LONG <= int(v) <= _MAX_LONG:
        return VALID, int(v)
    return NOT_INTEGER, None


def _python_check(field: str):
    @F.pandas_udf("reason string, value long")
    def check(texts: pd.Series) -> pd.DataFrame:
        reasons, values = [], []
        for t in texts:
            if t is None:
                reasons.append(None)
                values.append(None)
            else:
                r, v = classify_text(t, field)
                reasons.append(r)
                values.append(v)
        return pd.DataFrame({"reason": reasons, "value": pd.array(values, dtype="Int64")})

    return check.asNondeterministic()


def _check_name(field: str) -> None:
    if not _NAME.match(field):
        raise ValueError(f"member name must be a plain identifier, got {field!r}")


def _jvm_outcome(parsed: Column, is_object: Column, member: Column, member_type: Column) -> Column:
    return (
        F.when(~parsed | ~is_object, F.lit(MALFORMED))
        .when(member.isNull(), F.lit(MISSING_FIELD))
        .when(member_type == "VOID", F.lit(NULL_VALUE))
        .when(member_type == "BIGINT", F.lit(VALID))
        .otherwise(F.lit(NOT_INTEGER))
    )


def tag_integer_member(df: DataFrame, text: str, field: str, outcome: str, value: str) -> DataFrame:
    """Add ``outcome`` and ``value`` columns for the JSON text column ``text``.

    The work is staged in projections that each reuse an expensive column
    several times (the parsed document, the member, the Python result), so the
    optimizer keeps them apart and every row is parsed once. The Python check is
    marked non-deterministic only so that no filter on the outcome is pushed
    below it, which would run it a second time.
    """
    _check_name(field)
    t = F.col(text)
    doc = F.col("_doc")
    alone = (F.try_variant_get(doc, "$[1]", "string") == _MARKER) & F.try_variant_get(doc, "$[2]", "variant").isNull()
    is_object = F.schema_of_variant(F.try_variant_get(doc, "$[0]", "variant")).startswith("OBJECT<")
    staged = (
        df.withColumn("_doc", F.try_parse_json(F.concat(F.lit("["), t, F.lit(f',"{_MARKER}"]'))))
        .withColumns(
            {
                "_parsed": doc.isNotNull(),
                "_is_object": F.coalesce(is_object & alone, F.lit(False)),
                "_member": F.try_variant_get(doc, f"$[0].{field}", "variant"),
            }
        )
        .drop("_doc")
    )
    parsed, is_object, member = F.col("_parsed"), F.col("_is_object"), F.col("_member")
    # JSON white space is space, tab, line feed and carriage return.
    starts_object = F.ltrim(t, F.lit(" \t\n\r")).startswith("{")
    routed = staged.withColumns(
        {
            "_member_type": F.schema_of_variant(member),
            "_send": F.coalesce((~parsed & starts_object) | t.contains(_MARKER), F.lit(False)),
        }
    )
    checked = routed.withColumn("_py", _python_check(field)(F.when(F.col("_send"), t)))
    member_type, send = F.col("_member_type"), F.col("_send")
    jvm_value = F.when(is_object & (member_type == "BIGINT"), F.try_variant_get(member, "$", "bigint"))
    return checked.withColumns(
        {
            outcome: F.when(send, F.col("_py.reason")).otherwise(_jvm_outcome(parsed, is_object, member, member_type)),
            value: F.when(send, F.col("_py.value")).otherwise(jvm_value),
        }
    ).drop("_member", "_parsed", "_is_object", "_member_type", "_send", "_py")


def text_members(df: DataFrame, text: str, fields: tuple[str, ...]) -> DataFrame:
    """Add a column for each of ``fields``: that member of the JSON object in ``text`` if it is
    text and occurs once, else NULL. ``text`` must hold one object and nothing after it, as
    texts with a ``valid`` outcome do."""
    for field in fields:
        _check_name(field)
    ddl = ", ".join(f"{field} string" for field in fields)

    @F.pandas_udf(ddl)
    def read(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            doc = [] if t is None else json.loads(t, object_pairs_hook=_Object, parse_int=_Integer, parse_float=_Fraction)
            found = {field: [v for k, v in doc if k == field] for field in fields}
            rows.append([v[0] if len(v) == 1 and type(v[0]) is str else None for v in found.values()])
        return pd.DataFrame(rows, columns=list(fields), dtype=object)

    doc = F.try_parse_json(text)
    # Only objects with some repeated member name fail to parse here.
    parsed = df.withColumn("_doc", doc).withColumn("_py", read.asNondeterministic()(F.when(F.col("_doc").isNull(), F.col(text))))

    def member(field: str) -> Column:
        value = F.try_variant_get("_doc", f"$.{field}", "variant")
        in_jvm = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get("_doc", f"$.{field}", "string"))
        return F.when(F.col("_doc").isNull(), F.col(f"_py.{field}")).otherwise(in_jvm)

    return parsed.withColumns({field: member(field) for field in fields}).drop("_doc", "_py")
