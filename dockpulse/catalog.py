"""Every query by name. A query is a function of a session and a folder of tables that returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from dockpulse.plans.alerts import queries as alerts
from dockpulse.plans.history import queries as history
from dockpulse.plans.ingest import queries as ingest
from dockpulse.plans.kpis import queries as kpis
from dockpulse.plans.load import queries as load
from dockpulse.plans.models import queries as models
from dockpulse.plans.quality import queries as quality
from dockpulse.plans.rebalancing import queries as rebalancing
from dockpulse.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        ingest,
        load,
        kpis,
        alerts,
        quality,
        history,
        rebalancing,
        models,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
