"""Query registry. Each query takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pinglake.analytics import queries as analytics
from pinglake.models import queries as models
from pinglake.plans import queries as plans
from pinglake.quality import queries as quality
from pinglake.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (plans, quality, analytics, models, streaming)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}
