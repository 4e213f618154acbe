"""Column expressions that several operators share."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.arrays import iter_blocks

# Texts are worked on in pieces of this size, whose arrays stay in the processor's cache.
BLOCK_BYTES = 2**18


def sanitize_text(column: Column | str = "text") -> Column:
    """The text, empty if it is null, with U+FFFD for any bytes that are not UTF-8."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def map_text_blocks(
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """A column computed from `text` by a function that gives one value for each text of a block."""

    def in_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, iter_blocks(batch, block_bytes))

    in_blocks.__name__ = function.__name__
    return F.arrow_udf(in_blocks, result_type)(sanitize_text())


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that none of the caller's columns has."""
    taken = {column.lower() for column in rows.columns}
    name = f"_{name}"
    while name in taken:
        name = f"_{name}"
    return name


def row_id() -> Column:
    """`row`, a number that tells even repeated rows apart. It is stable only once it is stored."""
    return F.monotonically_increasing_id().alias("row")


def with_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Compute a struct once and add its fields as columns."""
    name = unique_column_name(rows, "fields")
    packed = rows.withColumn(name, struct)
    fields = packed.schema[name].dataType.names
    return packed.withColumns({field: F.col(name)[field] for field in fields}).drop(
        name
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for use in `body`, where Spark might do so for every array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """The array 0 .. `count` - 1, which is empty unless `count` is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element of an array combined with all before it, such as its running sum.

    Appending to an array copies it, so this doubles its reach in a logarithmic number of passes.
    """

    def widen(so_far: Column, level: Column) -> Column:
        reach = F.pow(2, level).cast("int")
        return F.transform(
            so_far,
            lambda own, i: F.when(
                i >= reach, combine(so_far[i - reach], own)
            ).otherwise(own),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(index_range(F.ceil(F.log2(F.size(array) + 1))), array, widen)

    return let(values, scan)


def hash_fraction(*columns: Column | str) -> Column:
    """A repeatable pseudo-random number in [0, 1) that depends on the columns' values alone."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)
