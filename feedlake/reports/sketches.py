"""Approximate distinct character counts over any date range, from stored HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.events import is_valid_id
from feedlake.sources.files import Location
from feedlake.sources.partitioned import PartitionedTable
from feedlake.sources.tables import read_written

# 2^13 one-byte registers give a standard error of 1.1%.
SKETCH_LG_K = 13

SKETCH_SCHEMA = "world_id int, date date, sketch binary"


def store_character_sketches(archive: DataFrame, table: Location) -> None:
    """Store a sketch of the active characters per world for each date in `archive`."""
    sketches = (
        archive.filter(is_valid_id("character_id") & F.isnotnull("world_id"))
        .groupBy("world_id", "date")
        .agg(F.hll_sketch_agg("character_id", SKETCH_LG_K).alias("sketch"))
    )
    PartitionedTable(table, SKETCH_SCHEMA, ["date"]).replace(sketches)


def estimate_active_characters(table: Location) -> DataFrame:
    """Estimate distinct active characters per world and date using only the stored sketches.

    A null `world_id` or `date` marks the total across that dimension.
    """
    return (
        read_written(table, SKETCH_SCHEMA)
        .cube("world_id", "date")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_characters"))
    )
