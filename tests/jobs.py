"""Find a query's job function by name across the job modules."""

from obsflow.plans import reports, summaries, table_jobs
from obsflow.streaming import runners

MODULES = (summaries, reports, table_jobs, runners)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, f"run_{name}", None)
        if fn is not None:
            return fn
    raise KeyError(name)


def plans_of_overwrites(monkeypatch) -> list[str]:
    """A list that gets the plan of the rows of every following overwrite of a table's days."""
    from obsflow.sources import tables

    overwrite, plans = tables.overwrite_partitions, []

    def seen(spark, rows, *others):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        overwrite(spark, rows, *others)

    monkeypatch.setattr(tables, "overwrite_partitions", seen)
    return plans
