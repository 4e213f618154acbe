"""Finding short benchmark items inside long documents, with built-in functions only.

What matters is containment, the share of an item's shingles that a document has; their Jaccard
similarity may be next to nothing. Items are therefore partitioned by size, and each partition has
its own MinHash parameters. An item's signature is its k smallest shingle hashes, where k is one
more than the partition's largest item may lack, so a document that contains it must have one of
them. A document's sketch grows with it: all its hashes up to the highest signature value in the
partitions that it is long enough to contain. Matches are verified on the shingles themselves.

Any k shingles give that guarantee, so those that several items share come last. A template such as
"which of the following is" then doesn't pair all its items with all documents that use the phrase.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.columns import index_range, let, unique_column_name, sanitize_text
from feedlake.operators.joins import broadcast_if_small
from feedlake.sources.files import Location
from feedlake.sources.scratch import materialize, create_scratch_folder

THRESHOLD = 0.8
WIDTH = 5

# Each partition takes items up to this many times as large as the one before.
_PARTITION_RATIO = 1.25


def _words() -> Column:
    return F.regexp_extract_all(
        F.lower(sanitize_text()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _shingle_at(words: Column, start: Column, width: int) -> Column:
    return F.concat_ws(" ", *(words[start + shift] for shift in range(width)))


def _shingle_starts(words: Column, width: int) -> Column:
    return index_range(F.size(words) - width + 1)


def _shingles(width: int) -> Column:
    def of(words: Column) -> Column:
        starts = _shingle_starts(words, width)
        return F.transform(starts, lambda start: _shingle_at(words, start, width))

    return F.array_distinct(let(_words(), of))


def _row_key(id_column: str) -> Column:
    """Tells rows apart even if their ids are null or repeated."""
    return F.xxhash64(id_column, "text")


def _item_shingles(benchmark: DataFrame, width: int) -> DataFrame:
    """A row for each `shingle` of each `item`, with the item's `item_id` and `n_shingles`."""
    return (
        benchmark.select("item_id", "text")
        .distinct()
        .select(
            "item_id",
            _row_key("item_id").alias("item"),
            _shingles(width).alias("shingles"),
        )
        .withColumn("n_shingles", F.size("shingles").cast("long"))
        .select("item", "item_id", "n_shingles", F.explode("shingles").alias("shingle"))
    )


def _build_signatures(items: DataFrame, threshold: float, work: Location) -> DataFrame:
    """A row for each `value` of each item's signature, with the `size_limit` of its partition."""
    hashes = items.select("item", "n_shingles", F.xxhash64("shingle").alias("value"))
    shared = (
        hashes.groupBy("value").agg(F.count("*").alias("n_items")).filter("n_items > 1")
    )
    shared = broadcast_if_small(materialize(shared, work / "shared"))
    size_limit = F.ceil(
        F.pow(_PARTITION_RATIO, F.ceil(F.log(_PARTITION_RATIO, "n_shingles")))
    )
    length = F.col("size_limit") - F.floor(threshold * F.col("size_limit")) + 1
    own_first = Window.partitionBy("item").orderBy(
        F.asc_nulls_first("n_items"), "value"
    )
    signatures = (
        hashes.join(shared, "value", "left")
        .withColumn("size_limit", F.greatest(size_limit, "n_shingles"))
        .withColumn("place", F.row_number().over(own_first))
        .filter(F.col("place") <= length)
    )
    return materialize(signatures.drop("n_items", "place"), work / "signatures")


def _max_sketch_hash(
    signatures: DataFrame, threshold: float, n_shingles: Column
) -> Column:
    """The highest hash that a document of some size needs in its sketch; null if it needs none."""
    partitions = signatures.groupBy("size_limit").agg(
        F.min("n_shingles"), F.max("value")
    )
    ceiling, highest = F.lit(None).cast("long"), None
    for _, smallest_item, top_hash in sorted(partitions.collect()):
        if highest is None or top_hash > highest:
            highest = top_hash
            ceiling = F.when(
                n_shingles / smallest_item >= threshold, highest
            ).otherwise(ceiling)
    return ceiling


def _find_candidate_pairs(
    docs: DataFrame, signatures: DataFrame, threshold: float, width: int
) -> DataFrame:
    """The pairs (`doc`, `item`) of row keys whose sketch and signature have a hash in common."""
    words = F.col("words")
    ceiling = _max_sketch_hash(signatures, threshold, F.size(words) - width + 1)
    sketches = (
        docs.select(_row_key("doc_id").alias("doc"), _words().alias("words"))
        .withColumn("ceiling", ceiling)
        .withColumn("start", F.explode(_shingle_starts(words, width)))
        .withColumn("hash", F.xxhash64(_shingle_at(words, F.col("start"), width)))
    )
    values = broadcast_if_small(signatures.select("item", "value"))
    in_sketch = F.when(F.col("hash") <= F.col("ceiling"), F.col("hash"))
    return (
        sketches.join(values, in_sketch == F.col("value"))
        .select("doc", "item")
        .distinct()
    )


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, threshold: float, width: int, work: Location
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and not above 1")
    items = materialize(_item_shingles(benchmark, width), work / "items")
    candidates = _find_candidate_pairs(
        docs, _build_signatures(items, threshold, work), threshold, width
    )
    candidates = materialize(candidates, work / "candidates")
    items = broadcast_if_small(items)
    return (
        docs.select("doc_id", "text", _row_key("doc_id").alias("doc"))
        .join(broadcast_if_small(candidates), "doc", "left_semi")
        .distinct()
        .select("doc_id", "doc", F.explode(_shingles(width)).alias("shingle"))
        .join(items, "shingle", "left_semi")
        .join(candidates.join(items, "item"), ["doc", "shingle"])
        .groupBy("doc_id", "doc", "item_id", "item", "n_shingles")
        .agg(F.count("*").alias("n_shared"))
        .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
        .filter(F.col("containment") >= threshold)
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    width: int = WIDTH,
) -> DataFrame:
    """Each `doc_id` with each `item_id` of whose shingles it has at least the share `threshold`.

    `benchmark` has `item_id` and `text`. The result also gives `n_shared` of the item's distinct
    `n_shingles`, and their ratio `containment`. Words are runs of letters and digits in lower case.
    A text with fewer than `width` words has no shingle and matches nothing, and repeated rows of
    either table count once.
    """
    with create_scratch_folder(docs.sparkSession, "leaks") as work:
        leaks = _compute_leaks(docs, benchmark, threshold, width, work)
        leaks = leaks.select(
            "doc_id", "item_id", "n_shared", "n_shingles", "containment"
        )
        return materialize(leaks)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    width: int = WIDTH,
) -> DataFrame:
    """The documents in which `find_leaks` finds no item, with all their columns."""
    leak = unique_column_name(docs, "leak")
    with create_scratch_folder(docs.sparkSession, "leaks") as work:
        leaks = materialize(
            _compute_leaks(docs, benchmark, threshold, width, work).select(
                "doc_id", "doc"
            )
        )
    leaks = broadcast_if_small(leaks).select(F.struct("*").alias(leak))
    same_id = F.col("doc_id").eqNullSafe(F.col(leak)["doc_id"])
    return docs.join(
        leaks, same_id & (_row_key("doc_id") == F.col(leak)["doc"]), "left_anti"
    )
