"""Order numbers and item suffixes.

A manifest's ``parcel_reference1`` is usually ``<order number>_<item id>...``
and a marketplace ``order_ref`` is ``<order number>_<shop letter>``.  Both
carry the order number before the first underscore.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point, optional exponent.
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_STRICT_INTEGER = r"^[+-]?[0-9]+$"


def order_number_text(ref: Column) -> Column:
    """The text before the first ``_``, or all of it when there is none."""
    return F.substring_index(ref, "_", 1)


def item_refs(ref: Column) -> Column:
    """The ``_``-separated tokens after the first, in order.

    ``'1'`` gives ``[]``, ``'1_'`` gives ``['']`` and ``'1__2'`` gives ``['', '2']``.
    """
    parts = F.split(ref, "_", -1)
    return F.slice(parts, 2, F.size(parts) - 1)


def classify_order_number(ref: Column) -> Column:
    """Read the order number of a manifest reference as a decimal number.

    Returns ``struct(order_id BIGINT, reason STRING)``.  ``order_id`` is set
    when the text before the first ``_`` is a finite decimal number (optional
    sign, leading zeros, fraction and exponent) that is integral and fits in
    signed 64 bits, so ``0012``, ``+12``, ``12.0`` and ``1e3`` give 12, 12, 12
    and 1000 and ``9007199254740993`` stays exact.  Otherwise ``reason`` says
    why: ``null_ref``, ``return`` (prefix ``RET``), ``fractional``,
    ``out_of_range`` or ``not_numeric``.

    Plain decimals are decided on the text (the fraction must be all zeros,
    the integer part must fit a long), so no rounding is involved; numbers
    with an exponent go through a 38-digit decimal.  Only built-in,
    code-generated expressions are used.
    """
    text = order_number_text(ref)
    valid = F.coalesce(text.rlike(_DECIMAL_TEXT), F.lit(False))
    has_exp = text.contains("e") | text.contains("E")
    int_part = F.substring_index(text, ".", 1)
    int_text = F.when(int_part.isin("", "+", "-"), F.concat(int_part, F.lit("0"))).otherwise(int_part)
    frac = F.when(F.instr(text, ".") > 0, F.substring_index(text, ".", -1)).otherwise(F.lit(""))
    plain_integral = F.btrim(frac, F.lit("0")) == ""
    plain_value = int_text.try_cast("long")
    mantissa_nonzero = F.substring_index(F.lower(text), "e", 1).rlike("[1-9]")
    negative_exp = F.lower(text).contains("e-")
    d = text.try_cast("decimal(38,18)")
    exp_integral = (d == F.floor(d)) & ~((d == 0) & mantissa_nonzero)
    reason = (
        F.when(ref.isNull(), F.lit("null_ref"))
        .when(text == "RET", F.lit("return"))
        .when(~valid, F.lit("not_numeric"))
        .when(has_exp & d.isNull() & negative_exp, F.lit("fractional"))
        .when(has_exp & d.isNull(), F.lit("out_of_range"))
        .when(has_exp & ~exp_integral, F.lit("fractional"))
        .when(has_exp & d.try_cast("long").isNull(), F.lit("out_of_range"))
        .when(~has_exp & ~plain_integral, F.lit("fractional"))
        .when(~has_exp & plain_value.isNull(), F.lit("out_of_range"))
    )
    value = F.when(has_exp, d.try_cast("long")).otherwise(plain_value)
    return F.struct(F.when(reason.isNull(), value).alias("order_id"), reason.alias("reason"))


def strict_order_id(ref: Column) -> Column:
    """Order number of an ``order_ref`` as a signed 64-bit integer of digits, else null."""
    text = order_number_text(ref)
    return F.when(text.rlike(_STRICT_INTEGER), text.try_cast("long"))
