"""Warehouse maintenance tasks, run manually or from a scheduler."""

from gridledger import files
from gridledger.schemas import TABLES
from gridledger.sources.changes import Replace
from gridledger.sources.warehouse import Warehouse


def compact(warehouse: Warehouse, table: str) -> None:
    """Rewrite a table to compact the small files left by repeated appends."""
    warehouse.commit(Replace(table, warehouse.stored(table).hint("rebalance")))


def find_unreferenced_folders(warehouse: Warehouse) -> list[str]:
    """Return the data folders that the current version no longer references.

    Jobs leave them in place for readers of earlier versions. They can be deleted once those readers
    have finished, provided no job is writing or waiting to be resumed.
    """
    unreferenced_paths = []
    for table in filter(
        TABLES.get, files.list_names(warehouse.spark, warehouse.root, "*")
    ):
        partitions_df = warehouse.stored(table).drop(*TABLES[table].kept.columns)
        path_template, table_path = (
            "/".join(f"{c}={{}}" for c in partitions_df.columns),
            f"{warehouse.root}/{table}",
        )
        referenced_folders = {
            path_template.format(*partition)
            for partition in partitions_df.distinct().collect()
        }
        all_folders = files.list_names(
            warehouse.spark, table_path, path_template.replace("{}", "*")
        )
        unreferenced_paths += [
            f"{table_path}/{folder}"
            for folder in all_folders
            if folder not in referenced_folders
        ]
    return unreferenced_paths
