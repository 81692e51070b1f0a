"""Expose messages and their derived results to Spark SQL by name.

Analysts who prefer SQL can query the same plans the DataFrame functions
build; each view is a lazy logical plan, so Catalyst optimises a SQL query
over them exactly as it would the DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from anemo.operators import summary


def register_views(messages: DataFrame, prefix: str = "") -> list[str]:
    """Register ``messages`` and its hourly summary and marker views as temp views.

    ``messages`` are typed archive records (with ``source_file`` when marker
    views are wanted).  Returns the view names.
    """
    views = {"messages": messages, "hourly_summary": summary.hourly_summary(messages)}
    if "source_file" in messages.columns:
        views["device_markers"] = summary.device_markers(messages)
        views["local_hour_markers"] = summary.local_hour_markers(messages)
        views["enqueue_hour_markers"] = summary.enqueue_hour_markers(messages)
    names = []
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
