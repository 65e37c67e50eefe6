"""Daily pipeline: load the feeds, then write the fraud report for each business date."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from enum import Enum

from cardwarden.fraud.report import write_report
from cardwarden.loading.feeds import Feed
from cardwarden.loading.strict import prepare_day
from cardwarden.storage.scratch import releasing_scratch
from cardwarden.storage.warehouse import Draft, Version, Warehouse

log = logging.getLogger(__name__)


class Milestone(Enum):
    LOAD_WRITTEN = "load written, but not yet published"
    LOAD_PUBLISHED = "load published"
    LOAD_REFUSED = "load refused"
    REPORT_PUBLISHED = "report published"


Listener = Callable[[date, Milestone], None]


@dataclass(frozen=True)
class DayResult:
    """The outcome of one business date and the resulting warehouse ``version``."""

    day: date
    refused: bool
    version: Version


def parse_dates(text: str | None = None) -> list[date]:
    """Parse comma-separated ``YYYYMMDD`` dates, preserving their order. Defaults to today."""
    if text is None:
        return [date.today()]
    return [_parse_date(part) for part in text.split(",")]


def log_milestone(day: date, milestone: Milestone) -> None:
    log.info("%s: %s", day, milestone.value)


def run_days(
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    days: Sequence[date],
    run_id: str | None = None,
    listener: Listener = log_milestone,
) -> list[DayResult]:
    """Run the load and report for each of ``days`` in order, stopping at the first rejected load.

    A load and its report are published separately, so a failed report does not roll back the
    load. Rerunning a date is safe: its files are skipped and its report is overwritten.

    With a ``run_id``, each step is published together with a checkpoint. Restarting with the
    same ID and dates resumes at the first incomplete step. Completed reports are not
    regenerated, which matters because later loads would have changed their inputs.
    """
    checkpoint_key = run_id and f"run {run_id} of {','.join(map(str, days))}"
    last_completed_step = (
        warehouse.current().position(checkpoint_key) if checkpoint_key else 0
    )

    def publish_step(draft: Draft, step: int) -> None:
        if checkpoint_key:
            draft.record_position(checkpoint_key, step)
        draft.publish()

    results = []
    for index, day in enumerate(days):
        load_step = 2 * index + 1
        report_step = 2 * index + 2
        if last_completed_step < load_step:
            with releasing_scratch(warehouse.spark):
                load = prepare_day(warehouse.draft(), feeds, day)
            if load.refused:
                load.publish()
                listener(day, Milestone.LOAD_REFUSED)
                return [*results, DayResult(day, refused=True, version=load.version)]
            listener(day, Milestone.LOAD_WRITTEN)
            publish_step(load.version, load_step)
            listener(day, Milestone.LOAD_PUBLISHED)
        if last_completed_step < report_step:
            draft = warehouse.draft()
            write_report(draft, day)
            publish_step(draft, report_step)
            listener(day, Milestone.REPORT_PUBLISHED)
        results.append(DayResult(day, refused=False, version=warehouse.current()))
    return results


def _parse_date(text: str) -> date:
    format_error = ValueError(f"{text!r} is not a date in the form YYYYMMDD")
    if not re.fullmatch("[0-9]{8}", text):
        raise format_error
    try:
        return date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError as error:
        raise format_error from error
