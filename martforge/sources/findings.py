"""Data quality reports on rejected input, written in full as JSON Lines and summarized in the log."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame

from martforge.sources.scratch import shared_root

log = logging.getLogger(__name__)

MAX_LOGGED_FINDINGS = 50

_output: ContextVar[str | None] = ContextVar("findings_output", default=None)


@dataclass(frozen=True)
class Findings:
    """Descriptions of the ``first`` findings, and the ``folder`` containing the full report."""

    first: tuple[str, ...]
    folder: str

    def __str__(self) -> str:
        return f"{'; '.join(self.first)}; the whole list is in {self.folder}"


@contextmanager
def findings_beside(output: str | None) -> Iterator[None]:
    """Write findings reported within this context to ``<output>.findings``.

    By default they go to ``findings`` in the shared root folder, outside any application's scratch data.
    """
    token = _output.set(output and f"{output.rstrip('/')}.findings")
    try:
        yield
    finally:
        _output.reset(token)


def report_findings(findings: DataFrame, problem: str) -> Findings | None:
    """Write any findings to a persistent folder, and log warnings with the first rows and the folder path."""
    first_rows = findings.orderBy(*findings.columns).take(MAX_LOGGED_FINDINGS)
    if not first_rows:
        return None
    root = _output.get() or f"{shared_root(findings.sparkSession)}/findings"
    folder = f"{root}/{problem.replace(' ', '-')}-{uuid4().hex}"
    findings.write.json(folder)
    descriptions = tuple(
        ", ".join(f"{name}={value}" for name, value in row.asDict().items())
        for row in first_rows
    )
    for description in descriptions:
        log.warning("%s: %s", problem, description)
    log.warning("the whole list is in %s", folder)
    return Findings(descriptions, folder)
