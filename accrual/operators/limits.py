"""Request-rate limits of the service, reported from its access log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Route groups: path prefix, window length in seconds and request limit.
ROUTE_LIMITS = {
    "webhook": ("/api/webhook", 60, 200),
    "auth": ("/api/auth", 900, 20),
}


def _group(route: F.Column) -> F.Column:
    out = None
    for name, (prefix, _, _) in ROUTE_LIMITS.items():
        out = (F.when(route.startswith(prefix), F.lit(name)) if out is None
               else out.when(route.startswith(prefix), F.lit(name)))
    return out


def _by_group(group: F.Column, index: int) -> F.Column:
    out = None
    for name, spec in ROUTE_LIMITS.items():
        out = (F.when(group == name, F.lit(spec[index])) if out is None
               else out.when(group == name, F.lit(spec[index])))
    return out


def window_counts(log: DataFrame) -> DataFrame:
    """Requests per client, route group and tumbling window; exact repeats once.

    Windows are aligned to the UTC clock from midnight (epoch multiples of
    their length). One projection assigns group and window to every line, so
    the same plan serves batch and streaming input.
    """
    group = _group(F.col("route"))
    # Other routes have no limit; as a stream, their lines must not fill the state.
    lines = log.where(group.isNotNull()).dropDuplicates()
    seconds = _by_group(F.col("route_group"), 1)
    start = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / seconds) * seconds)
    tagged = lines.select("client", "ts", group.alias("route_group"))
    tagged = tagged.select("client", "route_group", start.alias("window_start"),
                           seconds.alias("_seconds"))
    return tagged.groupBy("client", "route_group", "window_start").agg(
        F.count(F.lit(1)).alias("request_count")).select(
        "client", "route_group", "window_start",
        F.timestamp_add("SECOND", _by_group(F.col("route_group"), 1), F.col("window_start"))
        .alias("window_end"),
        "request_count", _by_group(F.col("route_group"), 2).cast("int").alias("limit"))


def breaches(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("request_count") > F.col("limit")).select(
        "client", "route_group", "window_start", "window_end", "request_count", "limit")


def rate_limit_breaches(log: DataFrame) -> DataFrame:
    """Windows in which a client sent more requests than its group allows."""
    return breaches(window_counts(log))
