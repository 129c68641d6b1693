"""Browser family of a user-agent string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def browser_family(agent: Column) -> Column:
    """First matching rule: unknown, bot, cli, app, firefox, chrome, safari,
    other.  Browsers embed each other's tokens (Chrome sends 'Safari/'), so
    the order of the rules matters."""
    low = F.lower(agent)
    return (F.when(agent.isNull() | (agent == "-"), "unknown")
            .when(low.contains("bot") | low.contains("crawler"), "bot")
            .when(agent.startswith("curl/"), "cli")
            .when(agent.startswith("shopapp/"), "app")
            .when(agent.contains("Firefox/"), "firefox")
            .when(agent.contains("Chrome/"), "chrome")
            .when(agent.contains("Safari/"), "safari")
            .otherwise("other"))
