"""Per-value rules of the record model, as column expressions.

REST records hold ``variant`` values (exact integers, decimals, doubles,
strings, booleans, arrays, objects and JSON null); CSV records hold strings.
These helpers give a value's kind, its emptiness and its plain text form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**53: integers above it in magnitude do not survive a trip through a double.
EXACT_DOUBLE_LIMIT = 9007199254740992


def variant_kind(v: Column) -> Column:
    """JSON type of a variant: null, string, number, boolean, array or object."""
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(t == "VOID", F.lit("null"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("number"))
    )


def is_integer_variant(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | t.rlike("^DECIMAL\\(\\d+,0\\)$")


def variant_is_empty(v: Column) -> Column:
    """Empty means JSON null, "", [] or {} (or no value at all); nothing else is."""
    kind = variant_kind(v)
    return (
        v.isNull()
        | (kind == "null")
        | ((kind == "string") & (F.try_variant_get(v, "$", "string") == ""))
        | (kind.isin("array", "object") & F.to_json(v).isin("[]", "{}"))
    )


def string_is_empty(s: Column) -> Column:
    return s.isNull() | (s == "")


def double_text(d: Column) -> Column:
    """Shortest decimal text of a double, without exponent for 1e-6 <= |x| < 1e21."""
    s = d.cast("string")
    pat = "^(-?)(\\d)\\.(\\d+)E(-?\\d+)$"
    sign = F.regexp_extract(s, pat, 1)
    lead = F.regexp_extract(s, pat, 2)
    frac = F.regexp_replace(F.regexp_extract(s, pat, 3), "0+$", "")
    exp = F.regexp_extract(s, pat, 4).cast("int")
    digits = F.concat(lead, frac)
    k = exp + 1
    n = F.length(digits)
    plain = (
        F.when(k <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -k), digits))
        .when(k >= n, F.concat(digits, F.repeat(F.lit("0"), k - n)))
        .otherwise(F.concat(F.substring(digits, 1, k), F.lit("."), F.substring(digits, k + 1, 1 << 20)))
    )
    sci = F.concat(
        lead,
        F.when(F.length(frac) > 0, F.concat(F.lit("."), frac)).otherwise(F.lit("")),
        F.lit("e"),
        F.when(exp > 0, F.lit("+")).otherwise(F.lit("")),
        exp.cast("string"),
    )
    with_exp = F.concat(sign, F.when((exp >= 21) | (exp < -6), sci).otherwise(plain))
    return (
        F.when(d.isNull(), F.lit(None))
        .when(F.isnan(d) | (F.abs(d) == float("inf")), F.lit(None))
        .when(s.contains("E"), with_exp)
        .otherwise(F.regexp_replace(s, "\\.0$", ""))
    )


def variant_text(v: Column) -> Column:
    """Plain text of a variant value.

    JSON null gives null; strings are unquoted; integers keep their exact
    digits; other numbers give the shortest text that reads back to the same
    double; booleans give true/false; arrays and objects compact JSON.
    """
    kind = variant_kind(v)
    t = F.schema_of_variant(v)
    as_double = F.try_variant_get(v, "$", "double")
    decimal_text = F.try_variant_get(v, "$", "string")
    precision = F.regexp_extract(t, "^DECIMAL\\((\\d+),", 1).cast("int")
    number = (
        F.when(is_integer_variant(v), decimal_text)
        .when(t.startswith("DECIMAL") & (precision <= 15), decimal_text)
        .otherwise(double_text(as_double))
    )
    return (
        F.when(kind.isNull() | (kind == "null"), F.lit(None))
        .when(kind == "string", F.try_variant_get(v, "$", "string"))
        .when(kind == "boolean", F.try_variant_get(v, "$", "string"))
        .when(kind == "number", number)
        .otherwise(F.to_json(v))
    )


def is_big_int(v: Column) -> Column:
    """An integer whose magnitude exceeds 2**53."""
    big = F.try_variant_get(v, "$", "decimal(38,0)")
    return is_integer_variant(v) & (F.abs(big) > F.lit(EXACT_DOUBLE_LIMIT))


ALLOW_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"


def with_json_parsed(df: DataFrame, text: Column, out: str, allow_duplicate_keys: bool = False) -> DataFrame:
    """``df`` with ``out`` = :func:`strict_parse_json` of ``text``.

    With ``allow_duplicate_keys`` a repeated key keeps its last value instead
    of failing the parse. The parser reads that setting when the expression
    is analysed, so it is set only while this projection is built and then
    restored; the session is left as it was. Joining or uniting the result
    with itself analyses the copy again, under the session's own setting:
    store the result first where that is needed.
    """
    if not allow_duplicate_keys:
        return df.withColumn(out, strict_parse_json(text))
    spark = df.sparkSession
    before = spark.conf.get(ALLOW_DUPLICATE_KEYS, None)
    spark.conf.set(ALLOW_DUPLICATE_KEYS, "true")
    try:
        parsed = df.withColumn(out, strict_parse_json(text))
    finally:
        if before is None:
            spark.conf.unset(ALLOW_DUPLICATE_KEYS)
        else:
            spark.conf.set(ALLOW_DUPLICATE_KEYS, before)
    return parsed


def strict_parse_json(text: Column) -> Column:
    """Parse text that must be exactly one JSON value (white space around it allowed).

    ``try_parse_json`` stops after the first value and ignores what follows,
    so ``{"a": 1} junk`` would pass. Trailing text that escapes an array
    wrapper must start with ``]``, which an object wrapper rejects, and text
    that escapes an object wrapper must start with ``}``, which an array
    wrapper rejects; so the text is a single value exactly when both wrappers
    are valid JSON. The wrappers are only checked with the streaming parser
    (no value is built), and it accepts repeated keys.
    """
    as_item = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    as_value = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(as_item.isNotNull() & as_value.isNotNull(), F.try_parse_json(text))
