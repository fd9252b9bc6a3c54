"""Surrogate keys: the MD5 of a row's natural-key parts as text.

A key is the lower-case hexadecimal MD5 of its parts joined by ``-``.  A NULL part is
written as a fixed marker so that the key itself is never NULL; this is the marker
used by the widely used dbt-utils surrogate-key convention, kept so that keys agree
with warehouses built that way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL part inside a surrogate key.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"


def _text(part: Column | str) -> Column:
    col = F.col(part) if isinstance(part, str) else part
    return col.cast("string")


def coordinate_text(coordinate: Column | str) -> Column:
    """Shortest exact text of a coordinate: equal numbers, and only those, have equal text."""
    col = F.col(coordinate) if isinstance(coordinate, str) else coordinate
    return (col.cast("double") + F.lit(0.0)).cast("string")  # -0.0 + 0.0 is 0.0


def exact_key(*parts: Column | str) -> Column:
    """MD5 key that differs for any two different lists of parts.

    Each part's length stands before it, so a separator inside free text can't make two
    members look alike; a NULL part has no length.
    """
    texts = [_text(p) for p in parts]
    return F.md5(F.concat(*[F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def surrogate_key(*parts: Column | str) -> Column:
    """MD5 key over the parts; NULL parts are written as :data:`NULL_KEY_TEXT`."""
    texts = [F.coalesce(_text(p), F.lit(NULL_KEY_TEXT)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def guarded_key(*parts: Column | str) -> Column:
    """The key a row gets from an equality lookup on its parts.

    An equality join never matches a NULL part, so a row with any NULL part gets no
    key (NULL) rather than the key of the NULL member.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    all_present = cols[0].isNotNull()
    for c in cols[1:]:
        all_present = all_present & c.isNotNull()
    return F.when(all_present, surrogate_key(*parts))
