"""Number parsing and rendering.

``decimal_number`` accepts what Python's ``float()`` accepts for plain decimal
text (outer white space, sign, digits with optional fraction, optional exponent,
``nan``/``inf``/``infinity`` in any case) and rejects what Spark's cast would
otherwise let through (``1.5d``, ``0x1p3``) or Python would allow (``1_000``).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidewater.functions.text import strip_outer

_DECIMAL = r"^[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)$"
_NAN = r"^[+-]?(?i:nan)$"
_POS_INF = r"^\+?(?i:inf|infinity)$"
_NEG_INF = r"^-(?i:inf|infinity)$"


def decimal_number(text: Column) -> Column:
    """Parse decimal text into a double; null when the text is not a number."""
    s = strip_outer(text)
    return (
        F.when(s.rlike(_DECIMAL), s.try_cast("double"))
        .when(s.rlike(_NAN), F.lit(float("nan")))
        .when(s.rlike(_POS_INF), F.lit(float("inf")))
        .when(s.rlike(_NEG_INF), F.lit(float("-inf")))
    )


def normalized_double(c: Column) -> Column:
    """Fold -0.0 into 0.0 so equal values also have equal bits as keys."""
    return c + F.lit(0.0)


@F.pandas_udf(StringType())
def _python_float_text(values: pd.Series) -> pd.Series:
    return values.map(lambda v: repr(float(v)))


def python_float_text(c: Column) -> Column:
    """Render doubles as Python's ``repr(float)``: shortest round-trip digits.

    The JVM's ``Double.toString`` on Java 17 is not always the shortest form
    (``1e23`` prints as ``9.999999999999999E22``) and switches to exponent form
    at other magnitudes, so content fingerprints that must match text written
    by Python tools use this Arrow-batched helper. Nulls stay null.
    """
    return F.when(c.isNotNull(), _python_float_text(c))
