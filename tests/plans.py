"""Read a DataFrame's physical plan as text, as ``explain()`` prints it."""

from __future__ import annotations

import contextlib
import io


def plan_text(df, mode: str = "formatted") -> str:
    conf = df.sparkSession.conf
    key = "spark.sql.maxMetadataStringLength"
    before = conf.get(key)
    conf.set(key, "100000")
    buf = io.StringIO()
    try:
        with contextlib.redirect_stdout(buf):
            df.explain(mode)
    finally:
        conf.set(key, before)
    return buf.getvalue()
