"""Column functions shared by the tag, profile and index stages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest bitmap member: ids are 0 .. 2^63-1.
DIGITS = "^[0-9]+$"
BUCKET_BITS = 15
BUCKET_SIZE = 1 << BUCKET_BITS  # 32768 ids per bitmap row


def default_if_blank(col: Column, default: str) -> Column:
    """``default`` when the value is NULL or exactly the empty string."""
    return F.coalesce(F.nullif(col, F.lit("")), F.lit(default))


def member_of(uid: Column) -> Column:
    """The 64-bit bitmap member of a text user id, or NULL when it cannot be one.

    Only ASCII digits are accepted (leading zeros allowed, so '007' is 7);
    signs, spaces, letters and values above 2^63-1 give NULL.
    """
    return F.when(uid.rlike(DIGITS), uid.try_cast("bigint"))


def member_or_fail(uid: Column) -> Column:
    """The bitmap member of ``uid``; an invalid id fails the job."""
    return F.when(uid.rlike(DIGITS) & uid.try_cast("bigint").isNotNull(), uid.try_cast("bigint")) \
        .otherwise(F.raise_error(F.concat(F.lit("invalid user id for a bitmap: "),
                                          F.coalesce(uid, F.lit("NULL")))).cast("bigint"))


def bucket_of(member: Column) -> Column:
    return F.shiftright(member, BUCKET_BITS)


def bit_of(member: Column) -> Column:
    return member.bitwiseAND(BUCKET_SIZE - 1)


def cast_or_fail(value: Column, target: str) -> Column:
    """``value`` as the type ``target``; one that the type can't hold fails the job, under any ANSI setting."""
    typed = value.try_cast(target)
    refused = F.raise_error(F.concat(F.lit(f"value can't be stored as {target}: "), value.cast("string")))
    return F.when(value.isNotNull() & typed.isNull(), refused.cast(target)).otherwise(typed)
