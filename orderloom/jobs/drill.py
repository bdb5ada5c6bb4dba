"""Helpers for failure recovery drills, which run a job several times on the same tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, fields

from pyspark.sql import DataFrame

from orderloom.jobs.etl import EtlJob
from orderloom.jobs.tracking import Run
from orderloom.plans.accounting import RuleCount
from orderloom.sinks.scratch import temporary_table
from orderloom.sources.tables import Shop


@contextmanager
def transforming_once(job: EtlJob) -> Iterator[EtlJob]:
    """Yield a copy of ``job`` that caches the cleaned and joined order lines for each input shop.

    Every run still writes its own output, checks the quality gates and records its metrics. The input
    tables must not change while the context is active. The cached lines are deleted on exit.
    """
    with ExitStack() as stack:
        yield _CachingEtlJob(
            **{
                job_field.name: getattr(job, job_field.name)
                for job_field in fields(EtlJob)
            },
            tables=stack,
        )


@dataclass(frozen=True)
class _MaterializedLines:
    """The result of ``AuditedOrderLines.observed``, with the lines already materialized."""

    lines: DataFrame
    counts: Callable[[], list[RuleCount]]

    def observed(self) -> tuple[DataFrame, Callable[[], list[RuleCount]]]:
        return self.lines, self.counts


@dataclass(frozen=True, kw_only=True)
class _CachingEtlJob(EtlJob):
    tables: ExitStack
    stored: dict[tuple, _MaterializedLines] = field(default_factory=dict)

    def _plan(self, run: Run, shop: Shop) -> _MaterializedLines:
        cache_key = (shop, *self.statuses)
        if cache_key not in self.stored:
            lines, get_counts = super()._plan(run, shop).observed()
            self.stored[cache_key] = _MaterializedLines(
                self.tables.enter_context(temporary_table(lines, "lines")), get_counts
            )
        return self.stored[cache_key]
