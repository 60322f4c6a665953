"""JSON wire format of the post record.

Encoding writes all nine keys, nulls included, because readers treat a missing
key and a null value differently.  Decoding is strict: the value is parsed once
into a VARIANT (:func:`parse_whole`) and every required field is checked for
presence, null and exact JSON type, so numbers, objects or strings in the wrong
place are rejected rather than silently coerced.  A bad value never fails the
batch; it is returned with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.schemas import POST, POST_COLUMNS

#: Rejection reasons, in the order they are tested.
REASONS = ["null_value", "not_json", "not_object", "missing_field", "null_field", "wrong_type"]

_INT32_MIN, _INT32_MAX = -(2 ** 31), 2 ** 31 - 1
_STRING_FIELDS = ["user", "sentence", "country", "lang", "keySearch", "eventDate"]


def encode_post(fields: list[str] | None = None) -> Column:
    """JSON object text of the post columns, with null fields written as null."""
    names = fields or POST_COLUMNS
    return F.to_json(F.struct(*[F.col(n) for n in names]), {"ignoreNullFields": "false"})


def utf8_text(value: Column) -> Column:
    """Bytes read as UTF-8; invalid sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(value.cast("string"))


def parse_whole(text: Column) -> Column:
    """The VARIANT of a text that is one JSON value and nothing else, else null.

    Spark's parser stops after the first value and ignores what follows.  Here
    the text is put into an array before its own digest: only when the text is
    exactly one value is the digest the second element.
    """
    digest = F.sha2(text, 256)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    return F.when(F.try_variant_get(wrapped, "$[1]", "string") == digest, F.try_variant_get(wrapped, "$[0]", "variant"))


def decode_post_columns(text: Column, doc: Column, fields: dict[str, Column]) -> tuple[Column, dict[str, Column]]:
    """Reason column and typed post fields from a JSON text, its parsed VARIANT and that one's fields.

    Only an object has fields, so what ``doc`` is has to be looked up only when one is missing.
    """
    types = {n: F.schema_of_variant(fields[n]) for n in POST_COLUMNS}
    rc = F.try_variant_get(fields["retweetCount"], "$", "bigint")
    typed = [types["id"] == "BIGINT", (types["retweetCount"] == "BIGINT") & rc.between(_INT32_MIN, _INT32_MAX),
             types["isRetweet"] == "BOOLEAN", *[types[n] == "STRING" for n in _STRING_FIELDS]]

    def all_of(conds: list[Column]) -> Column:
        out = conds[0]
        for c in conds[1:]:
            out = out & c
        return out

    reason = (F.when(text.isNull(), F.lit("null_value"))
              .when(doc.isNull(), F.lit("not_json"))
              .when(~all_of([fields[n].isNotNull() for n in POST_COLUMNS]),
                    F.when(F.schema_of_variant(doc).startswith("OBJECT"), F.lit("missing_field")).otherwise(F.lit("not_object")))
              .when(~all_of([~F.is_variant_null(fields[n]) for n in POST_COLUMNS]), F.lit("null_field"))
              .when(~all_of(typed), F.lit("wrong_type")))

    values = {f.name: F.try_variant_get(fields[f.name], "$", f.dataType.simpleString()) for f in POST.fields}
    return reason, values


def decode_posts(records: DataFrame, value_col: str = "value",
                 keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Validate topic values against the post record.

    One row per input row with the kept record columns, ``reason`` (null for an
    accepted post) and the nine post fields, which are null for rejected rows.
    Accepted plus rejected rows equal the input.

    Each value is parsed once into a VARIANT column; the checks and typed
    fields then read that column.  The result leaves through a generator step
    (``inline`` of a one-element array), so a later filter on ``reason`` stays
    above it instead of being copied, parse and all, into the scan's filter.
    An object may repeat a key (the last one counts): the session's setting for
    that is switched on here.
    """
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    staged = records.select(*keep, utf8_text(F.col(value_col)).alias("_text"))
    staged = staged.select(*keep, "_text", parse_whole(F.col("_text")).alias("_doc"))
    fields = {n: F.try_variant_get("_doc", f"$.{n}", "variant") for n in POST_COLUMNS}
    staged = staged.select(*keep, "_text", "_doc", *[field.alias(f"_{n}") for n, field in fields.items()])
    reason, values = decode_post_columns(F.col("_text"), F.col("_doc"), {n: F.col(f"_{n}") for n in POST_COLUMNS})
    accepted = reason.isNull()
    post = F.struct(reason.alias("reason"), *[F.when(accepted, values[n]).alias(n) for n in POST_COLUMNS])
    staged = staged.select(*keep, post.alias("_post"))
    return staged.select(*keep, F.inline(F.array(F.col("_post"))))
