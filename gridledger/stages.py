"""Run long jobs as named stages, skipping completed stages on restart."""

import logging
from collections.abc import Callable, Mapping, Sequence
from uuid import uuid4

from gridledger.schemas import TableProvider
from gridledger.scratch import scratch_scope
from gridledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Stages in dependency order. Each job receives the warehouse, then its named input tables.
Stages = Mapping[str, tuple[Callable, Sequence[str]]]


def run_stages_atomically(
    warehouse: Warehouse, inputs: TableProvider, run_id: str, stages: Stages
) -> None:
    """Run stages on a draft of the warehouse and publish their results atomically.

    Restarting with the same ``run_id`` resumes the draft and skips its finished stages, unless
    another job has since changed the warehouse. After a run completes, the next starts from scratch.
    """
    draft = warehouse.draft(run_id)
    run_stages(draft, inputs, f"{run_id}-{warehouse.version}", stages)
    warehouse.adopt(draft)


def run_stages(
    warehouse: Warehouse, inputs: TableProvider, run_id: str, stages: Stages
) -> None:
    """Run the stages that are not yet marked as finished for ``run_id``.

    A stage's changes are committed together with its completion marker, so none is applied twice.
    """
    for stage, (job, input_names) in stages.items():
        if f"{run_id}/{stage}" in warehouse.finished_stages:
            log.info("Stage %s of run %s has already finished", stage, run_id)
            continue
        log.info("Starting stage %s of run %s", stage, run_id)
        tables = [inputs[name] for name in input_names]
        draft = warehouse.draft(uuid4().hex)
        with scratch_scope(warehouse.spark):
            job(draft, *tables)
        warehouse.adopt(draft, f"{run_id}/{stage}")
