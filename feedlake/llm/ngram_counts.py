"""Count all word n-grams in a corpus into hash arrays for Kneser-Ney smoothing.

Each order takes one shuffle on the hash of the full n-gram, after map-side aggregation, so neither
frequent words nor frequent contexts cause partition skew. The task that writes a partition also
emits suffix continuation counts and context statistics for the next lower order. N-grams are
shuffled as compressed packets of word ids, which are much smaller than one Spark row per n-gram.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedlake.llm.arrays import (
    iter_blocks,
    distinct_keys,
    hash_rows,
    apply_in_chunks,
    mix64,
    run_starts,
    run_sums,
    sort_keys,
    start_offsets,
)
from feedlake.llm.columns import sanitize_text
from feedlake.llm.hash_arrays import (
    HashArrays,
    scale_to_partitions,
    get_partition_ids,
    write_partition,
)
from feedlake.llm.packets import pack_records, unpack_records
from feedlake.llm.words import hash_words
from feedlake.session import setting
from feedlake.sources.scratch import materialize, create_scratch_folder

UNKNOWN, START, END, _FIRST_WORD = range(4)

# Values per table entry: the n-gram's count, the total count of the n-grams that extend it, and the
# number of those extensions with count 1, 2, and 3 or more. The highest order stores only the first.
N_VALUES = 5

# A task holds one partition, or one text block with about as many tokens. Every block exchanges data
# with every partition, so both scale with the square root of a large corpus to avoid tiny packets.
MIN_TOKENS_PER_PARTITION = 1_000_000
_MIN_TOKENS_PER_PACKET = 500
_BYTES_PER_TOKEN = 4

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A message is either a packet for a partition or output file metadata, forwarded until collected.
_MESSAGE_SCHEMA = pa.schema(
    {
        "part": pa.int64(),
        "packet": pa.binary(),
        "order": pa.int32(),
        "file": pa.string(),
        "counts_of_counts": pa.list_(pa.int64()),
    }
)


def _split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return hash_words(pc.ascii_lower(texts))


@dataclass(frozen=True)
class Vocabulary:
    """Word ids and counts. `n_tokens` and `n_distinct` include the end-of-text token."""

    words: HashArrays
    n_texts: int
    n_tokens: int
    n_distinct: int

    def tokens(
        self, texts: pa.Array, order: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token ids, their corpus counts, and the number of tokens in each text.

        Each text is padded with `order` - 1 START tokens and one END token, which are included.
        """
        (ids, counts), indexes, lengths = self.indexed_tokens(texts, order)
        return ids.take(indexes), counts.take(indexes), lengths

    def indexed_tokens(self, texts: pa.Array, order: int) -> tuple[np.ndarray, ...]:
        """Return `tokens` dictionary-encoded: distinct tokens' ids and counts, indexes, lengths."""
        hashes, n_words = _split_words(texts)
        hashes, word_indexes = distinct_keys(hashes)
        entries, entry_indexes = self.words.look_up(hashes)
        entries = np.vstack(
            [entries.take(entry_indexes, axis=0), [START, 0], [END, self.n_texts]]
        )
        lengths = n_words + order
        ends = np.cumsum(lengths) - 1
        is_word = np.ones(lengths.sum(), bool)
        is_word[ends] = is_word[
            start_offsets(lengths)[:, None] + np.arange(order - 1)
        ] = False
        indexes = np.full(len(is_word), len(hashes))
        indexes[is_word], indexes[ends] = word_indexes, len(hashes) + 1
        return np.ascontiguousarray(entries.T), indexes, lengths


@dataclass(frozen=True)
class NgramCounts:
    """One count table and one `counts_of_counts` row per n-gram order, starting at 1.

    Each row holds the total count, then the number of n-grams with count 1, 2, 3, 4, and 5 or more.
    """

    vocabulary: Vocabulary
    tables: list[HashArrays]
    counts_of_counts: np.ndarray
    block_bytes: int


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        blocks = iter_blocks(
            batch["text"], 2 * MIN_TOKENS_PER_PARTITION * _BYTES_PER_TOKEN
        )
        block_counts = [
            np.unique(_split_words(block)[0], return_counts=True) for block in blocks
        ]
        hashes, counts = map(np.concatenate, zip(*block_counts, strict=True))
        hashes, sort_order = sort_keys(hashes)
        starts = run_starts(hashes)
        columns = hashes[starts], run_sums(counts[sort_order], starts)
        yield pa.record_batch(
            [column.view(np.int64) for column in columns], ["word", "n"]
        )


def _build_vocabulary(
    texts: DataFrame, folder: str, words_per_partition: int
) -> Vocabulary:
    counts = texts.mapInArrow(_count_words, "word long, n long").groupBy("word")
    with create_scratch_folder(texts.sparkSession, "words") as scratch_dir:
        counts = materialize(counts.agg(F.sum("n").alias("n")), scratch_dir)
        n_distinct, n_words = counts.selectExpr("count(*)", "nvl(sum(n), 0)").first()
        n_partitions = n_distinct // words_per_partition + 1

        def assign_partitions(words: pa.Array) -> pa.Array:
            return pa.array(
                get_partition_ids(words.to_numpy().view(np.uint64), n_partitions)
            )

        def write_words(words: pa.Table) -> pa.Table:
            # Assign small ids to frequent words so that packets compress well.
            words = words.sort_by([("n", "descending"), ("word", "ascending")])
            ids = (
                _FIRST_WORD
                + np.arange(len(words)) * n_partitions
                + words["part"][0].as_py()
            )
            values = np.stack([ids, words["n"].to_numpy()])
            file = write_partition(
                folder, words["word"].to_numpy().view(np.uint64), values
            )
            return pa.table({"part": words["part"][:1], "file": [file]})

        partitions = counts.withColumn(
            "part", F.arrow_udf(assign_partitions, "long")("word")
        ).groupBy("part")
        files = dict(
            partitions.applyInArrow(write_words, "part long, file string").collect()
        )
    n_texts = texts.count()
    words = HashArrays(files, n_partitions, width=2)
    return Vocabulary(words, n_texts, n_words + n_texts, n_distinct + (n_texts > 0))


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(
        np.uint32 if values.max(initial=0) < 2**32 else np.uint64, copy=False
    )


def _reorder_counts(counts: np.ndarray, sort_order: np.ndarray) -> np.ndarray:
    """Reorder counts, first downcasting to the smallest dtype for cache efficiency."""
    return counts.astype(np.min_scalar_type(counts.max()), copy=False).take(sort_order)


def _remainder(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute `values % divisor` using division, which NumPy vectorises better than `%`."""
    return values - values // divisor * divisor


def ngram_keys(ids: Sequence[np.ndarray], n_partitions: int) -> np.ndarray:
    """Compute n-gram table keys from one column of word ids per position.

    An n-gram's partition is its first id plus a hash of the rest, modulo the partition count. The
    receiver can therefore recover the first id's remainder, and packets store only the quotient.
    """

    def compute_keys(columns: list[np.ndarray]) -> np.ndarray:
        first_ids = columns[0].astype(np.uint64)
        suffix_hashes = hash_rows(columns[1:])
        partition_ids = _remainder(
            get_partition_ids(suffix_hashes, n_partitions).view(np.uint64) + first_ids,
            n_partitions,
        )
        return scale_to_partitions(
            partition_ids, mix64(suffix_hashes ^ first_ids), n_partitions
        )

    return apply_in_chunks(compute_keys, ids)


@dataclass(frozen=True)
class _Stage:
    """Aggregation stage for one order. Records are columnar: `order` word ids, then the values."""

    order: int
    n_values: int
    n_parts: int
    folder: str

    def count_packets(self, ids: np.ndarray) -> list[dict]:
        """Build packets with the occurrence count of each n-gram in `ids`."""
        keys, sort_order, starts = self._grouped(ids)
        values = np.zeros(
            (self.n_values, len(keys)), np.min_scalar_type(len(sort_order))
        )
        values[0] = np.diff(starts, append=len(sort_order))
        return self._packets(keys, ids.take(sort_order[starts], axis=1), values)

    def context_packets(self, ids: np.ndarray, counts: np.ndarray) -> list[dict]:
        """Build packets of per-context statistics from the count of each extension."""
        keys, sort_order, starts = self._grouped(ids)
        counts = _reorder_counts(counts, sort_order)
        columns = counts, counts == 1, counts == 2, counts > 2
        sums = [_downcast(run_sums(column, starts)) for column in columns]
        values = [np.zeros(len(keys), np.uint8), *sums]
        return self._packets(keys, ids.take(sort_order[starts], axis=1), values)

    def lower(self) -> "_Stage":
        return _Stage(self.order - 1, N_VALUES, self.n_parts, self.folder)

    def run(self, messages: DataFrame) -> DataFrame:
        partitions = messages.groupBy("part")
        return partitions.applyInArrow(
            lambda table: self._store(table), messages.schema
        )

    def _packets(
        self, keys: np.ndarray, ids: np.ndarray, values: Sequence[np.ndarray]
    ) -> list[dict]:
        ids[0] //= self.n_parts
        partition_ids = get_partition_ids(keys, self.n_parts)
        starts = run_starts(partition_ids)
        chunks = np.split(np.stack([*ids, *values]), starts[1:], axis=1)
        return [
            {"part": partition_id, "packet": pack_records(records)}
            for partition_id, records in zip(partition_ids[starts], chunks, strict=True)
        ]

    def _grouped(self, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the sorted distinct n-gram keys, the sort permutation, and run start offsets."""
        keys, sort_order = sort_keys(ngram_keys(ids, self.n_parts))
        starts = run_starts(keys)
        return keys.take(starts), sort_order, starts

    def _received(
        self, partition_id: int, packets: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Unpack a partition's packets into ids and values, restoring each n-gram's first id."""

        def restore_first_ids(columns: list[np.ndarray]) -> np.ndarray:
            suffix_partitions = get_partition_ids(hash_rows(columns[1:]), self.n_parts)
            remainders = _remainder(partition_id - suffix_partitions, self.n_parts)
            return columns[0] * self.n_parts + remainders.astype(columns[0].dtype)

        records = np.hstack(
            [unpack_records(packet, self.order + self.n_values) for packet in packets]
        )
        ids = records[: self.order]
        values = records[self.order :]
        ids[0] = apply_in_chunks(restore_first_ids, ids)
        return ids, values

    def _store(self, messages: pa.Table) -> pa.Table:
        """Write one partition and emit packets for the next lower order, plus all file metadata."""
        outgoing = messages.filter(pc.is_valid(messages["file"])).to_pylist()
        if packets := messages["packet"].drop_null().to_pylist():
            partition_id = messages["part"][0].as_py()
            ids, values = self._received(partition_id, packets)
            keys, sort_order, starts = self._grouped(ids)
            ids = ids.take(sort_order[starts], axis=1)
            sums = (
                run_sums(_reorder_counts(column, sort_order), starts)
                for column in values
            )
            values = np.stack([*map(_downcast, sums)])
            counts = values[0].astype(np.int64)
            metadata = {"part": partition_id, "order": self.order}
            metadata["file"] = write_partition(self.folder, keys, values)
            histogram = np.bincount(counts.clip(0, 5), minlength=6)
            metadata["counts_of_counts"] = [counts.sum(), *histogram[1:]]
            outgoing.append(metadata)
            if self.order > 1 and counts.any():
                ids = ids.compress(counts > 0, axis=1)
                counts = values[0][counts > 0]
                outgoing += self.lower().count_packets(ids[1:])
                outgoing += self.lower().context_packets(ids[:-1], counts)
        return pa.Table.from_pylist(outgoing, _MESSAGE_SCHEMA)


def count_ngrams(
    docs: DataFrame,
    order: int,
    folder: str,
    min_tokens_per_partition: int = MIN_TOKENS_PER_PARTITION,
) -> NgramCounts:
    """Count n-grams up to `order` and write them under `folder`, a URI writable by executors.

    The highest order has raw counts; lower ones have continuation counts (distinct preceding words).
    """
    texts = docs.select(sanitize_text().alias("text"))
    with setting(docs.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        vocabulary = _build_vocabulary(texts, folder, min_tokens_per_partition)
        balanced_size = isqrt(vocabulary.n_tokens * _MIN_TOKENS_PER_PACKET)
        tokens_per_partition = max(min_tokens_per_partition, balanced_size)
        block_bytes = tokens_per_partition * _BYTES_PER_TOKEN
        stages = [
            _Stage(order, 1, vocabulary.n_tokens // tokens_per_partition + 1, folder)
        ]
        while len(stages) < order:
            stages.append(stages[-1].lower())

        def count_highest_order(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in iter_blocks(batch["text"], block_bytes):
                    (word_ids, _), indexes, _ = vocabulary.indexed_tokens(block, order)
                    tokens = _downcast(word_ids).take(indexes)
                    is_ngram_end = tokens != START
                    ids = [
                        np.roll(tokens, lag)[is_ngram_end]
                        for lag in reversed(range(order))
                    ]
                    packets = stages[0].count_packets(np.stack(ids))
                    yield pa.RecordBatch.from_pylist(packets, _MESSAGE_SCHEMA)

        messages = texts.mapInArrow(
            count_highest_order, from_arrow_schema(_MESSAGE_SCHEMA)
        )
        for stage in stages:
            messages = stage.run(messages)
        metadata_rows = messages.collect()
    tables = []
    counts_of_counts = np.zeros((order, 6), np.int64)
    for stage in reversed(stages):
        files = {
            row.part: row.file for row in metadata_rows if row.order == stage.order
        }
        tables.append(HashArrays(files, stage.n_parts, stage.n_values))
    for row in metadata_rows:
        counts_of_counts[row.order - 1] += row.counts_of_counts
    return NgramCounts(vocabulary, tables, counts_of_counts, block_bytes)
