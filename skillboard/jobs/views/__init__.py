"""Temporary SQL views that always reflect a warehouse's current contents.

The views are defined in SQL over the table directories, which Spark resolves again for each query.
They therefore pick up loads from any process, and nothing is computed until they are queried.
"""

from pathlib import Path

from skillboard.jobs.warehouse import Warehouse
from skillboard.rules import SCORE_DIVISOR, RankingRun
from skillboard.schemas import HISTORY_COLUMNS

# Listed in dependency order. Each view is defined by the matching .sql file in this directory.
_VIEWS = ("rated_snapshots", "qualified_players", "current_month", "history", "hjum")


def register_views(warehouse: Warehouse, run: RankingRun) -> None:
    """Register `raw`, `curated`, `final` and the run's `current_month`, `history` and `hjum`."""
    tables = {
        "raw": warehouse.raw,
        "curated": warehouse.curated,
        "final": warehouse.final,
    }
    statements = {name: table.as_sql() for name, table in tables.items()}
    for name in _VIEWS:
        template = Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
        statements[name] = template.format_map(_view_parameters(run))
    for name, statement in statements.items():
        warehouse.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS\n{statement}")


def _view_parameters(run: RankingRun) -> dict[str, int | str]:
    """Return values to inline in the SQL templates, since views cannot store parameter markers."""

    def build_history_expr(measure: str, recency: int) -> str:
        total = f"coalesce(sum({measure}) FILTER (WHERE recency = {recency}), 0D)"
        return f"round({total}, 2)" if measure == "dps" else total

    score_terms = (
        f"{name} * {float(weight)!r}D" for name, weight in run.weights._asdict().items()
    )
    history_exprs = (
        f"{build_history_expr(*source)} AS {name}"
        for name, source in HISTORY_COLUMNS.items()
    )
    return {
        "month": run.month,
        "min_hours": int(run.min_hours),
        "first_history_month": min(run.history_months),
        "last_history_month": max(run.history_months),
        "score": f"({' + '.join(score_terms)}) / {SCORE_DIVISOR}",
        "history_cells": ", ".join(history_exprs),
    }
