"""Registry of the queries, batch jobs and streaming jobs that can be run by name."""

import inspect
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from gridledger.explore import incoming, stored
from gridledger.loads import (
    counties,
    history,
    inventory,
    lookups,
    production,
    retrial,
    screening,
    taxonomy,
)
from gridledger.loads import queries as loads
from gridledger.models import queries as models
from gridledger.plans import queries as plans
from gridledger.quality import constraints
from gridledger.quality import queries as quality
from gridledger.repairs import gross, locations, overlaps, spellings, units
from gridledger.repairs import queries as repairs
from gridledger.sources import queries as sources
from gridledger.streaming import generation, generators, responses
from gridledger.streaming import queries as streaming

# All public functions of these modules. Each is read-only and takes a session and a data directory.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        plans,
        quality,
        models,
        sources,
        loads,
        repairs,
        streaming,
        stored,
        incoming,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


class Job(NamedTuple):
    """A function that writes to a warehouse, and the input tables passed as its last arguments."""

    run: Callable
    inputs: Sequence[str] = ()


# Batch jobs take the warehouse, followed by their input tables.
JOBS = {
    "load-lookups": Job(lookups.load_lookups, ["facet_values"]),
    "merge-fuels": Job(lookups.merge_fuel_lists, ["facet_values"]),
    "load-counties": Job(counties.ensure_counties, ["generator_feed"]),
    "log-responses": Job(screening.log_responses, ["feed_responses"]),
    "load-generators": Job(
        inventory.load_generator_inventory, ["feed_responses", "facet_values"]
    ),
    "load-generator-feed": Job(
        inventory.load_generator_records, ["generator_feed", "facet_values"]
    ),
    "load-status-intervals": Job(history.load_status_intervals, ["generator_feed"]),
    "load-generator-history": Job(history.load_generator_history, ["generator_feed"]),
    "load-production": Job(
        production.load_production, ["feed_responses", "facet_values"]
    ),
    "load-production-feed": Job(
        production.load_production_records, ["production_feed"]
    ),
    "replay-quarantine": Job(retrial.replay_quarantine),
    "resume-production": Job(production.resume_production_load, ["production_feed"]),
    "revise-production": Job(
        production.apply_production_revisions, ["production_feed"]
    ),
    "load-taxonomy": Job(taxonomy.load_fuel_hierarchy, ["fuel_taxonomy"]),
    "counties-from-atlas": Job(
        locations.backfill_counties_from_atlas, ["plant_atlas", "facet_values"]
    ),
    "counties-from-feed": Job(
        locations.backfill_counties_from_feed, ["generator_feed"]
    ),
    "attach-coordinates": Job(locations.attach_coordinates, ["plant_atlas"]),
    "repair-locations": Job(
        locations.repair_plant_locations,
        ["plant_atlas", "generator_feed", "facet_values"],
    ),
    "unify-counties": Job(spellings.unify_county_spellings, ["generator_feed"]),
    "convert-units": Job(units.convert_units),
    "restate-gross": Job(gross.restate_gross_generation, ["production_feed"]),
    "merge-intervals": Job(overlaps.compact_status_intervals),
    "check": Job(constraints.record_violations, ["facet_values"]),
}

# Streaming jobs take the warehouse and a landing zone, followed by their input tables.
STREAMS = {
    "ingest": Job(responses.ingest_incremental, ["facet_values"]),
    "fetch-health": Job(responses.watch_fetch),
    "status-runs": Job(generators.maintain_status_runs),
    "fleet": Job(generators.maintain_fleet),
    "facts": Job(generation.maintain_facts),
    "monthly-totals": Job(generation.maintain_monthly_totals),
}
