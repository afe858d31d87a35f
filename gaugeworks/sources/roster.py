"""The node roster: registered hosts, their roles and the node list a job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class UnknownHosts(ValueError):
    """Raised when a requested node list names hosts the roster does not hold."""


def role_hosts(roster: DataFrame, roles: list[str]) -> DataFrame:
    """(role, host) for every host whose roles list holds one of ``roles`` exactly."""
    exploded = roster.select("host", F.explode("roles").alias("role"))
    return exploded.where(F.col("role").isin(*roles)).select("role", "host").distinct()


def resolve_nodes(roster: DataFrame, requested: list[str]) -> DataFrame:
    """The roster rows of the requested hosts (all hosts for an empty list).

    A host absent from the roster fails the job; the error names every absent
    host. Only the requested names travel to the driver, never roster rows.
    """
    if not requested:
        return roster.select("host", "rack", "cluster")
    wanted = sorted(set(requested))
    found = {r.host for r in roster.where(F.col("host").isin(*wanted)).select("host")
             .distinct().collect()}
    absent = [h for h in wanted if h not in found]
    if absent:
        raise UnknownHosts(f"hosts not in the roster: {absent}")
    return roster.where(F.col("host").isin(*wanted)).select("host", "rack", "cluster")
