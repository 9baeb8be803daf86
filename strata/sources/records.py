"""CSV records held as text, one per row: split into typed columns, or rejected with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.feeds import MAX_TEXT, columns_of

#: One field: quoted text in which a doubled quote stands for one, text that starts otherwise, or nothing.
FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|'
NUMBER = r"\A[+-]?[0-9]+\z"


def parse_records(df: DataFrame, feed: str, record: str = "record") -> DataFrame:
    """Adds ``reason`` and the columns of ``feed``, parsed from the CSV text in ``record``.

    ``reason`` is NULL for a record that fits.  Otherwise it is the first that applies: 'fields'
    (a wrong number of fields or broken quoting), 'type' (a number that is none or out of range)
    or 'length' (text over the bronze limit).  One carriage return at the end is no part of the
    record, and empty fields are NULL.  Only text and whole-number columns are supported.
    """
    columns = columns_of(feed)
    bare = F.regexp_replace(record, r"\r\z", "")
    line = F.concat(bare, F.lit(","))
    whole = line.rlike(rf"\A(?:(?:{FIELD}),){{{len(columns)}}}\z")

    def text(field):
        inner = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), inner).when(field != "", field)

    quoted = F.when(whole, F.transform(F.regexp_extract_all(line, F.lit(f"({FIELD}),"), F.lit(1)), text))
    # Few records have quotes; all others need no pattern to be split.
    fields = F.when(F.contains(bare, F.lit('"')), quoted).otherwise(F.split(bare, ","))
    # Each mention of a result would repeat the parsing; generators of one row keep the mentions above it.
    split = df.select("*", F.explode(F.array(fields)).alias("_fields"))
    values, mistyped, too_long = [], F.lit(False), F.lit(False)
    for i, (name, kind) in enumerate(columns):
        value = F.get("_fields", F.lit(i))
        if kind == "string":
            values.append(F.nullif(value, F.lit("")).alias(name))
            too_long = too_long | F.coalesce(F.length(value) > MAX_TEXT, F.lit(False))
        else:
            digits = F.trim(value)
            values.append(F.when(digits.rlike(NUMBER), digits.try_cast(kind)).alias(name))
            mistyped = mistyped | (F.coalesce(digits != "", F.lit(False)) & F.col("_typed")[name].isNull())
    typed = F.when(F.size("_fields") == len(columns), F.struct(*values))
    parsed = split.select("*", F.explode(F.array(typed)).alias("_typed"))
    reason = F.when(F.col("_typed").isNull(), "fields").when(mistyped, "type").when(too_long, "length")
    return parsed.select(*df.columns, reason.alias("reason"), *[F.col("_typed")[name].alias(name) for name, _ in columns])
