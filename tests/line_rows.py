"""Small tables of text lines for the tests."""

from __future__ import annotations


def lines_frame(spark, rows):
    """A text_lines table from (line_id, doc_key, line_no, text) tuples, with fixed other columns."""
    import datetime as dt

    from wordloom.streaming.lines import LINE_SCHEMA

    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    full = [
        (lid, doc.split("/")[0], doc, no, text, "en", base + dt.timedelta(minutes=lid), base + dt.timedelta(minutes=lid + 1))
        for lid, doc, no, text in rows
    ]
    return spark.createDataFrame(full, LINE_SCHEMA)
