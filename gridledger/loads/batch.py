"""Apply the prepared loads from one or both feeds in a single commit."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from gridledger.loads.counties import prepare_new_counties
from gridledger.schemas import TABLES
from gridledger.sources.changes import Change, Upsert
from gridledger.sources.warehouse import Warehouse


@dataclass(frozen=True)
class PreparedLoad:
    """A load ready to commit. Plant upserts are held separately because both feeds produce them."""

    plants: DataFrame
    changes: list[Change]


def commit_loads(warehouse: Warehouse, *loads: PreparedLoad) -> None:
    """Commit loads and their plants' counties. Earlier loads take priority for duplicate plants."""
    plants, *remaining = (TABLES["plants"].conform(load.plants) for load in loads)
    for next_plants in remaining:
        plants = plants.union(next_plants.join(plants, "plant_id", "anti"))
    warehouse.commit(
        Upsert("plants", plants),
        prepare_new_counties(warehouse, plants, "plant_id"),
        *(change for load in loads for change in load.changes),
    )
