"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Age band labels and their lower bounds; a NULL age falls into the last band.
AGE_BANDS = [("Under 30", None, 30), ("30-44", 30, 45), ("45-59", 45, 60)]
AGE_BAND_OTHERWISE = "60+"

# Characters the sign-in form strips from typed text: the range from '"' to '-'
# (" # $ % & ' ( ) * + , -) plus ';'.
FORBIDDEN_SIGN_IN_CHARACTERS = "\"#$%&'()*+,-;"


def age_group(age: Column | str) -> Column:
    """'Under 30', '30-44', '45-59', else '60+' (a NULL age is '60+')."""
    age = F.col(age) if isinstance(age, str) else age
    expr = None
    for label, low, high in AGE_BANDS:
        cond = age < high if low is None else (age >= low) & (age < high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(AGE_BAND_OTHERWISE)


def _regex_class(chars: str) -> str:
    escaped = "".join("\\" + c if c in "\\[]^-" else c for c in chars)
    return f"[{escaped}]"


def sanitize_text(text: Column | str) -> Column:
    """Remove every forbidden sign-in character; nothing else changes, NULL stays NULL.

    This is text cleaning, not protection against injection.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(text, _regex_class(FORBIDDEN_SIGN_IN_CHARACTERS), "")


def pseudonym(value: Column | str, secret: str) -> Column:
    """Stable, secret-keyed pseudonym of a key value; NULL stays NULL.

    The key's decimal text is encrypted with AES (ECB mode, so equal inputs give
    equal outputs) under a 256-bit key derived from the secret, then Base64
    encoded.  AES is a permutation, so two ids share a pseudonym exactly when
    they are equal, and the id cannot be recovered without the secret.
    """
    if not secret:
        raise ValueError("a non-empty masking secret is required")
    value = F.col(value) if isinstance(value, str) else value
    key = F.unhex(F.sha2(F.lit(secret), 256))
    encrypted = F.aes_encrypt(value.cast("string").cast("binary"), key,
                              F.lit("ECB"), F.lit("PKCS"))
    return F.when(value.isNotNull(), F.base64(encrypted))


def to_decimal(value: Column | str, precision: int, scale: int) -> Column:
    """Round half away from zero to ``scale`` decimals and store as DECIMAL(p, s).

    Values that do not fit give NULL instead of an error; the type checks
    report them before a load.
    """
    value = F.col(value) if isinstance(value, str) else value
    return value.try_cast(T.DecimalType(precision, scale))


def text_too_long(text: Column | str, limit: int) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.length(text) > limit, F.lit(False))


def not_finite(value: Column | str) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(
        F.isnan(value) | (value == float("inf")) | (value == float("-inf")), F.lit(False)
    )


def decimal_overflow(value: Column | str, precision: int, scale: int) -> Column:
    """True when a finite value, rounded to ``scale`` decimals, exceeds DECIMAL(p, s)."""
    value = F.col(value) if isinstance(value, str) else value
    bound = float(10 ** (precision - scale)) - 10.0 ** (-scale)
    rounded = F.round(value, scale)
    return F.coalesce(~not_finite(value) & (F.abs(rounded) > F.lit(bound)), F.lit(False))
