"""Row fingerprints, so reruns and later editions can skip what a target already holds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def pipe_sha256(fields: Sequence[str | Column]) -> Column:
    """Lower-case hex SHA-256 of the fields' text joined by ``|``, NULL as empty text, UTF-8."""
    parts = [F.coalesce((F.col(f) if isinstance(f, str) else f).cast("string"), F.lit("")) for f in fields]
    return F.sha2(F.concat_ws("|", *parts), 256)
