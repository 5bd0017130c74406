"""Parsing raw review records with Spark expressions.

A raw record is a block of ``prefix/key: value`` lines. Parsing runs as one
narrow projection over the record column: the lines are split into an array,
every line is turned into a ``(key, value)`` struct with ``transform``, and
the last valid line of each kept key is picked with ``filter`` and
``try_element_at``. No Python runs per row.

Rules, line by line:

* the key is the second ``/``-separated piece of the text before the first
  ``:``, case-sensitive and untrimmed; a line without one is ignored;
* the value is the remaining ``:``-separated pieces, each trimmed of
  characters up to U+0020 and joined with nothing, so colons inside a value
  vanish;
* votes ``a/b`` are valid when ``b`` is an integer and, for ``b != 0``, ``a``
  is one too; any other votes line is ignored;
* for a repeated key the last valid line wins.

A record is complete when it has all five kept keys (an empty value counts),
its score is a decimal number and its time an integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.functions.columns import helpfulness_pct

#: Raw keys the analyses keep, mapped to the typed column they feed.
KEPT_KEYS = {
    "productId": "product_id",
    "userId": "user_id",
    "score": "score",
    "time": "review_time",
    "helpfulness": "helpfulness",
}

#: An integer: optional sign and ASCII digits.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_ZERO_PATTERN = r"\A[+-]?0+\z"
#: Digits of a vote count that fit a decimal after multiplication by 100.
_WIDE_DIGITS = 36
#: A decimal number: optional sign, digits with an optional fraction, and an
#: optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
#: Characters trimmed from both ends of each value piece: U+0000 to U+0020.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"

#: Reasons a record is rejected, in the order they are tested.
REJECT_REASONS = (
    "no_product_id",
    "no_user_id",
    "no_helpfulness",
    "no_score",
    "no_time",
    "bad_score",
    "bad_time",
)


def _line_entry(line: Column) -> Column:
    """``(key, value)`` of one raw line.

    Only lines of a kept key get a value; the others (profile name, summary,
    the long review text) are never split or trimmed.
    """
    head = F.substring_index(line, ":", 1)
    key = F.get(F.split(head, "/"), 1)
    pieces = F.split(line, ":")
    rest = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))
    value = F.array_join(
        F.transform(rest, lambda p: F.regexp_replace(p, _EDGE_CONTROL, "")), ""
    )
    kept = key.isin(list(KEPT_KEYS))
    return F.struct(key.alias("key"), F.when(kept, value).alias("value"))


def line_entries(body: Column | str = "body") -> Column:
    """The ``(key, value)`` entries of a record's kept-key lines, in order."""
    text = F.col(body) if isinstance(body, str) else body
    entries = F.transform(F.split(text, "\n"), _line_entry)
    return F.filter(entries, lambda e: e["value"].isNotNull())


def _valid_votes(value: Column) -> Column:
    parts = F.split(value, "/")
    is_integer = lambda i: F.coalesce(F.get(parts, i).rlike(INTEGER_PATTERN), F.lit(False))
    return is_integer(1) & (F.get(parts, 1).rlike(_ZERO_PATTERN) | is_integer(0))


def _votes_to_pct(value: Column) -> Column:
    parts = F.split(value, "/")
    helpful, total = F.get(parts, 0), F.get(parts, 1)
    counts = helpful.try_cast("long"), total.try_cast("long")
    return (
        F.when(total.rlike(_ZERO_PATTERN), 0)
        .when(counts[0].isNotNull() & counts[1].isNotNull(), helpfulness_pct(*counts))
        .otherwise(_wide_votes_to_pct(helpful, total))
    )


def _wide_votes_to_pct(helpful: Column, total: Column) -> Column:
    """Percentage of integers beyond 64 bits, exact up to ``_WIDE_DIGITS`` digits.

    Of longer ones only the leading digits of both decide.
    """
    digits = [F.regexp_replace(count, r"^[+-]?0*", "") for count in (helpful, total)]
    left_out = F.greatest(F.lit(_WIDE_DIGITS), *map(F.length, digits)) - _WIDE_DIGITS
    leading = [F.substring(d, F.lit(1), F.length(d) - left_out) for d in digits]
    a, b = [F.coalesce(d.try_cast(f"decimal({_WIDE_DIGITS},0)"), F.lit(0)) for d in leading]
    share = F.call_function("div", a * 100, b).cast("int")
    same_sign = helpful.startswith("-") == total.startswith("-")
    fits = a.cast("double") < 1e7 * b.cast("double")
    return F.when(same_sign & (a >= b), 100).when(same_sign, share).when(fits, -share)


def _has_key(raw_key: str):
    def predicate(entry: Column) -> Column:
        return entry["key"] == F.lit(raw_key)

    return predicate


def fields_from_entries(entries: Column | str = "_entries") -> Column:
    """Struct of the last valid raw value of each kept key (null if absent).

    Fields: ``productId``, ``userId``, ``score``, ``time`` as raw strings and
    ``helpfulness`` as the percentage of the last valid votes line.
    """
    entries = F.col(entries) if isinstance(entries, str) else entries
    fields = []
    for raw_key in ("productId", "userId", "score", "time"):
        last = F.try_element_at(F.filter(entries, _has_key(raw_key)), F.lit(-1))
        fields.append(last["value"].alias(raw_key))
    votes = F.try_element_at(
        F.filter(entries, lambda e: (e["key"] == "helpfulness") & _valid_votes(e["value"])),
        F.lit(-1),
    )["value"]
    fields.append(F.when(votes.isNotNull(), _votes_to_pct(votes)).alias("helpfulness"))
    return F.struct(*fields)


def parsed_fields(body: Column | str = "body") -> Column:
    """``fields_from_entries`` of a record column in one expression."""
    return fields_from_entries(line_entries(body))


FIELD_NAMES = ("productId", "userId", "score", "time", "helpfulness")


def with_parsed(frame, body: str = "body"):
    """``frame`` with the parsed struct ``_f`` and the drop reason ``reason``.

    Evaluated in stages so each expensive step runs once per record: the
    kept lines are extracted once, the five values are computed once as flat
    columns, and the struct is then assembled from those columns. The result
    passes through a one-row ``inline``: a filter on ``reason`` (keeping or
    quarantining records) cannot be pushed beneath a generator, so the
    optimizer never copies the whole parse into the filter condition.
    """
    staged = frame.withColumn("_entries", line_entries(body))
    fields = fields_from_entries("_entries")
    flat = staged.select(
        *[F.col(c) for c in frame.columns],
        *[fields[name].alias(f"_f_{name}") for name in FIELD_NAMES],
    )
    packed = flat.select(
        *[F.col(c) for c in frame.columns],
        F.struct(*[F.col(f"_f_{name}").alias(name) for name in FIELD_NAMES]).alias("_f"),
    )
    checked = packed.withColumn("reason", reject_reason(F.col("_f")))
    columns = [*frame.columns, "_f", "reason"]
    return checked.select(F.inline(F.array(F.struct(*[F.col(c) for c in columns]))))


def reject_reason(fields: Column) -> Column:
    """First reason a parsed record is dropped, or null when it is complete."""
    score_ok = F.coalesce(fields["score"].rlike(DECIMAL_PATTERN), F.lit(False)) & fields[
        "score"
    ].try_cast("double").isNotNull()
    time_ok = F.coalesce(fields["time"].rlike(INTEGER_PATTERN), F.lit(False)) & fields[
        "time"
    ].try_cast("long").isNotNull()
    return (
        F.when(fields["productId"].isNull(), F.lit("no_product_id"))
        .when(fields["userId"].isNull(), F.lit("no_user_id"))
        .when(fields["helpfulness"].isNull(), F.lit("no_helpfulness"))
        .when(fields["score"].isNull(), F.lit("no_score"))
        .when(fields["time"].isNull(), F.lit("no_time"))
        .when(~score_ok, F.lit("bad_score"))
        .when(~time_ok, F.lit("bad_time"))
    )


def typed_review_columns(fields: Column) -> list[Column]:
    """The five typed review columns of a complete parsed record."""
    return [
        fields["userId"].alias("user_id"),
        fields["productId"].alias("product_id"),
        fields["score"].try_cast("double").alias("score"),
        fields["time"].try_cast("long").alias("review_time"),
        fields["helpfulness"].alias("helpfulness"),
    ]
