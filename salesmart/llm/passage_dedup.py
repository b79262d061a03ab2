"""Remove passages that an earlier document has already, wherever they start.

Equal strings of ``LENGTH`` bytes are found by sorting suffixes, on many machines:

1. The smallest hash of the byte runs within a string names it, so equal strings
   have equal names, and neighbouring strings mostly share one.  Names that
   occur once in all documents are dropped; they are counted as packed numbers.
2. The stretches of text behind the other names are shuffled by name.  Each task
   sorts the suffixes of its stretches and finds, for every string, the
   smallest ``doc_id`` that has it.  A name that very many documents share would
   fill one task.  Its strings are compared where they are cut first, and only
   the smallest ``doc_id`` of each goes on, under a name made of the whole string.
3. Documents meet their repeated stretches again and lose the bytes they cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.suffix_sort import sort_suffixes
from salesmart.llm.tables import read_table, texts_of, whole_keys

LENGTH, GRAM = 50, 16


def name_runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the strings of ``LENGTH`` bytes in ``text``, as runs: name, first start, and end of the starts."""
    if len(text) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    least = words[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ words[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    least ^= least >> np.uint64(32)
    least *= np.uint64(0xD6E8FEB86659FD93)
    covered, wanted = 1, LENGTH - GRAM + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[starts], starts, np.append(starts[1:], len(least))


def _packed(names: np.ndarray) -> bytes:
    """Five bytes of each name; names that agree in them are only compared for nothing."""
    return names.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    names = np.zeros((len(packed) // 5, 8), np.uint8)
    names[:, :5] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return names.view("<u8").ravel()


def _short(names: np.ndarray) -> np.ndarray:
    """What is left of names when they are packed."""
    return names & np.uint64((1 << 40) - 1)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of ``values`` are in ``known``, which is sorted."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values if len(known) else np.zeros(len(values), bool)


#: Of equal names in a team and batch, two are counted and then one in so many.
COUNTED = 16


def _repeated_names(documents: DataFrame, buckets: int, crowd: int) -> DataFrame:
    """Per team of documents (``team``) the packed names in it that occur twice or more in all documents.

    ``data`` has all of them, ``crowded`` those counted more than ``crowd`` times.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            found = [name_runs(text.as_py())[0] for text in batch["data"]]
            names = _short(np.concatenate([np.zeros(0, np.uint64), *found]))
            teams = np.repeat(batch["team"].to_numpy(), [len(some) for some in found])
            bucket = (names % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((names, teams, bucket))
            bucket, teams, names = bucket[order], teams[order], names[order]
            first = np.flatnonzero(np.append(True, (np.diff(names) != 0) | (np.diff(teams) != 0))[:len(names)])
            copy = np.arange(len(names)) - np.repeat(first, np.diff(np.append(first, len(names))))
            counted = (copy < 2) | (copy % COUNTED == 0)
            bucket, teams, names = bucket[counted], teams[counted], names[counted]
            at = np.flatnonzero(np.diff(bucket, prepend=-1))
            if len(at):
                yield pa.RecordBatch.from_arrays([
                    pa.array(bucket[at]),
                    pa.array([compress(part.astype("<i4").tobytes()) for part in np.split(teams, at[1:])]),
                    pa.array([_packed(part) for part in np.split(names, at[1:])])], names=["bucket", "teams", "data"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for table in whole_keys(batches, "bucket"):
            names = _unpacked(b"".join(table["data"].to_pylist()))
            teams = np.frombuffer(b"".join(map(unpack, table["teams"].to_pylist())), "<i4")
            _, inverse, counts = np.unique(names, return_inverse=True, return_counts=True)
            counts = counts[inverse]
            often = np.flatnonzero(counts > 1)
            often = often[np.argsort(teams[often], kind="stable")]
            at = np.flatnonzero(np.diff(teams[often], prepend=-1))
            if len(at):
                parts = np.split(often, at[1:])
                yield pa.RecordBatch.from_arrays([
                    pa.array(teams[often[at]], pa.int64()),
                    pa.array([_packed(names[part]) for part in parts]),
                    pa.array([_packed(np.unique(names[part[counts[part] > crowd]])) for part in parts])],
                    names=["team", "data", "crowded"])

    rows = documents.mapInArrow(collect, "bucket long, teams binary, data binary")
    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        repeated, "team long, data binary, crowded binary")


class _Parcels:
    """Stretches of text on their way to the buckets of their names, packed and compressed column by column."""

    COLUMNS = {"names": "<u8", "doc_ids": "<i8", "starts": "<i4", "sizes": "<i4", "text": "u1"}

    def __init__(self, buckets: int):
        self._buckets, self._parts, self._crowded, self.size = buckets, [], [], 0

    def add(self, doc_id: int, text: bytes, names: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Add the stretches of one document."""
        self._parts.append((doc_id, text, names, starts, ends + LENGTH - 1 - starts))
        self.size += int(self._parts[-1][4].sum())

    def add_crowded(self, doc_id: int, text: bytes, names: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Add stretches of one document whose names very many documents share."""
        self._crowded.append((doc_id, text, names, starts, ends + LENGTH - 1))
        self.size += int((ends + LENGTH - 1 - starts).sum())

    def add_covered(self, doc_id: int, start: int, end: int) -> None:
        """Add a range that a smaller ``doc_id`` is known to cover: no text, and its size below zero."""
        self._parts.append((doc_id, b"", np.array([doc_id], np.int64).view(np.uint64), np.array([start]), np.array([start - end])))
        self.size += LENGTH

    def _thin_out(self) -> None:
        """Compare the crowded stretches with each other; send on each string of the smallest ``doc_id`` that has it."""
        parts, self._crowded = self._crowded, []
        names, starts, ends = (np.concatenate([part[i] for part in parts]) for i in (2, 3, 4))
        part = np.repeat(np.arange(len(parts)), [len(some[2]) for some in parts])
        ids = np.array([some[0] for some in parts])[part]
        covered, left = [], []
        for some in _by_name(names):
            stretches = [parts[i][1][start:end] for i, start, end in zip(part[some].tolist(), starts[some].tolist(), ends[some].tolist())]
            row, within, taken = strings_taken(ids[some], stretches)
            row = some[row]
            at = starts[row] + within
            covered.append((part[row[taken]], *_unbroken(row[taken], at[taken])))
            left.append((part[row[~taken]], at[~taken]))
        owner, start, end = join_ranges(np.concatenate([of[first] for of, first, _, _ in covered]),
                                        *(np.concatenate([some[i] for some in covered]) for i in (2, 3)))
        for i, begin, stop in zip(owner.tolist(), start.tolist(), end.tolist()):
            self.add_covered(parts[i][0], begin, stop)
        owner, start = map(np.concatenate, zip(*left))
        order = np.lexsort((start, owner))
        owner, start = owner[order], start[order]
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        for i, some in zip(owner[first].tolist(), np.split(start, first[1:])):
            doc_id, text = parts[i][:2]
            names = whole_names(text, some)
            # A long row of one character is one string over and over: it stays in one piece.
            begins = np.append(True, (np.diff(names) != 0) | (np.diff(some) != 1))
            self.add(doc_id, text, names[begins], some[begins], some[np.append(begins[1:], True)] + 1)

    def send(self) -> pa.RecordBatch:
        """One row per bucket with everything added since the last time."""
        if self._crowded:
            self._thin_out()
        names, starts, sizes = (np.concatenate([part[i] for part in self._parts]) for i in (2, 3, 4))
        ids = np.repeat([part[0] for part in self._parts], [len(part[2]) for part in self._parts])
        pieces = [text[at:at + size] for _, text, _, begin, length in self._parts
                  for at, size in zip(begin.tolist(), length.tolist())]
        bucket = (names % np.uint64(self._buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        compress = zstandard.ZstdCompressor(level=3).compress
        rows = []
        for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            columns = names[part], ids[part], starts[part], sizes[part]
            packed = [compress(column.astype(kind).tobytes()) for column, kind in zip(columns, self.COLUMNS.values())]
            rows.append((int(bucket[part[0]]), *packed, compress(b"".join([pieces[i] for i in part.tolist()]))))
        self._parts, self.size = [], 0
        return pa.RecordBatch.from_arrays(
            [pa.array(column) for column in zip(*rows)], names=["bucket", *self.COLUMNS])

    @classmethod
    def open(cls, table: pa.Table) -> dict[str, np.ndarray]:
        """The columns of all rows, unpacked."""
        unpack = zstandard.ZstdDecompressor().decompress
        return {name: np.frombuffer(b"".join(map(unpack, table[name].to_pylist())), kind)
                for name, kind in cls.COLUMNS.items()}


#: Bytes of stretches that a task gathers before it sends them on.
PARCEL = 1 << 24


#: Stretches that are sorted together; those of one name always are.
SORTED_TOGETHER = 20_000


def _by_name(names: np.ndarray) -> Iterator[np.ndarray]:
    """The places of ``names`` in parts that can be sorted together."""
    order = np.argsort(names, kind="stable")
    bounds = np.append(np.flatnonzero(np.diff(names[order])) + 1, len(order))
    at = 0
    while at < len(order):
        end = bounds[min(np.searchsorted(bounds, at + SORTED_TOGETHER), len(bounds) - 1)]
        yield order[at:end]
        at = end


def whole_names(text: bytes, starts: np.ndarray) -> np.ndarray:
    """A name for each string of ``LENGTH`` bytes at ``starts``, made of all its bytes."""
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    names = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        names = (names ^ words[starts + offset]) * np.uint64(0x9E3779B97F4A7C15)
        names ^= names >> np.uint64(32)
    return names


def _stretches(documents: DataFrame, repeated: DataFrame, buckets: int) -> DataFrame:
    """The text behind every repeated name, in parcels by ``bucket``.

    Of equal texts that meet in one team only the first document takes part: it
    covers the others from end to end.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        none = np.zeros(0, np.uint64)
        team, parts, known, crowded, last = None, [], None, none, None
        parcels = _Parcels(buckets)
        for batch in batches:
            for of, doc_id, data, busy in zip(batch["team"].to_pylist(), batch["doc_id"].to_pylist(), batch["data"],
                                              batch["crowded"]):
                if of != team:
                    team, parts, known, last = of, [], None, None
                if doc_id is None:  # names of the team come before its documents
                    parts.append((_unpacked(data.as_py()), _unpacked(busy.as_py())))
                    continue
                if known is None:
                    known, crowded = (np.unique(np.concatenate(some)) for some in zip((none, none), *parts))
                text = unpack(data.as_py())
                if text == last and len(text) >= LENGTH:
                    parcels.add_covered(doc_id, 0, len(text))
                    continue
                last = text
                names, starts, ends = name_runs(text)
                short = _short(names)
                many = _among(short, crowded)
                few = _among(short, known) & ~many
                for some, add in ((few, parcels.add), (many, parcels.add_crowded)):
                    if some.any():
                        add(doc_id, text, names[some], starts[some], ends[some])
                if parcels.size >= PARCEL:
                    yield parcels.send()
        if parcels.size:
            yield parcels.send()

    rows = repeated.select("team", F.lit(None).cast("long").alias("digest"), F.lit(None).cast("long").alias("doc_id"),
                           "data", "crowded").unionByName(documents, allowMissingColumns=True)
    return (rows.repartition("team")
            .sortWithinPartitions(F.asc("team"), F.asc_nulls_first("digest"), F.asc_nulls_first("doc_id"))
            .mapInArrow(cut, "bucket long, " + ", ".join(f"{name} binary" for name in _Parcels.COLUMNS)))


def strings_taken(doc_ids: np.ndarray, stretches: list[bytes]) -> tuple[np.ndarray, ...]:
    """All strings of some stretches of text: their row, their place within it, and whether a smaller ``doc_id`` has them too."""
    numbers: dict[bytes, int] = {}
    of = np.array([numbers.setdefault(stretch, len(numbers)) for stretch in stretches])
    text = np.frombuffer(b"".join(numbers), np.uint8)
    sizes = np.array([len(stretch) for stretch in numbers])
    counts = sizes - LENGTH + 1
    first = np.cumsum(counts) - counts
    smallest = np.full(len(numbers), np.iinfo(np.int64).max)
    np.minimum.at(smallest, of, doc_ids)
    # All strings of the distinct stretches, sorted; equal ones share the smallest id.
    at = np.arange(counts.sum()) + np.repeat(np.cumsum(sizes) - sizes - first, counts)
    order, group = sort_suffixes(text, at, LENGTH)
    owners = np.repeat(smallest, counts)
    groups = np.flatnonzero(np.diff(group, prepend=-1))
    owners[order] = np.repeat(np.minimum.reduceat(owners[order], groups), np.diff(np.append(groups, len(group))))
    length = counts[of]
    row = np.repeat(np.arange(len(of)), length)
    within = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
    return row, within, owners[first[of][row] + within] < doc_ids[row]


def _unbroken(row: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strings that follow each other in a row, as ranges: the place of the first string, and the bytes from start to end."""
    begins = np.ones(len(row), bool)
    begins[1:] = (np.diff(row) != 0) | (np.diff(start) != 1)
    ends = np.append(begins[1:], True)[:len(row)]
    return np.flatnonzero(begins), start[begins], start[ends] + LENGTH


def _covered(parcels: DataFrame, homes: int) -> DataFrame:
    """The byte ranges to remove, packed by the home of their documents."""

    def ranges(columns: dict[str, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        names, ids, starts, sizes = (columns[name] for name in ("names", "doc_ids", "starts", "sizes"))
        copies = sizes < 0
        yield ids[copies], starts[copies], starts[copies] - sizes[copies]
        text, ends = columns["text"].tobytes(), np.cumsum(np.maximum(sizes, 0, dtype=np.int64))
        open_ = np.flatnonzero(~copies)
        for some in _by_name(names[open_]):
            some = open_[some]
            stretches = [text[e - size:e] for e, size in zip(ends[some].tolist(), sizes[some].tolist())]
            row, within, taken = strings_taken(ids[some], stretches)
            row = some[row[taken]]
            first, start, stop = _unbroken(row, starts[row] + within[taken])
            yield ids[row[first]], start, stop

    def send(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        """One row per home with the ranges of its documents, those that touch or overlap joined."""
        owner, start, end = join_ranges(*map(np.concatenate, zip(*found)))
        home = homes_of(owner, homes)
        order = np.argsort(home, kind="stable")
        at = np.flatnonzero(np.diff(home[order], prepend=-1))
        compress = zstandard.ZstdCompressor(level=3).compress
        columns = [[compress(part.astype(kind).tobytes()) for part in np.split(column[order], at[1:])] if len(at) else []
                   for column, kind in zip((owner, start, end), RANGES.values())]
        return pa.RecordBatch.from_arrays([pa.array(home[order[at]], pa.int64()), *(pa.array(c, pa.binary()) for c in columns)],
                                          names=["home", *RANGES])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for table in whole_keys(batches, "bucket"):
            for some in ranges(_Parcels.open(table)):
                found.append(some)
                size += 24 * len(some[0])
                if size >= PARCEL:
                    yield send(found)
                    found, size = [], 0
        if found:
            yield send(found)

    return (parcels.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(sort, "home long, " + ", ".join(f"{name} binary" for name in RANGES)))


#: Byte ranges on their way back to their documents, packed and compressed column by column.
RANGES = {"owners": "<i8", "starts": "<i4", "ends": "<i4"}


def join_ranges(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the ranges of each owner and join those that touch or overlap."""
    order = np.lexsort((start, owner))
    owner, start, end = owner[order], start[order].astype(np.int64), end[order].astype(np.int64)
    # Every owner gets a stretch of its own on one long line.
    line = np.cumsum(np.diff(owner, prepend=owner[:1]) != 0) << 32
    reach = np.maximum.accumulate(line + end)
    first = np.flatnonzero(np.append(True, line[1:] + start[1:] > reach[:-1])[:len(owner)])
    last = np.append(first[1:], len(owner))[:len(first)] - 1
    return owner[first], start[first], reach[last] - line[last]


def homes_of(doc_ids: np.ndarray, homes: int) -> np.ndarray:
    """The home of each document: its id, stirred by shifts, modulo ``homes``."""
    mixed = doc_ids.astype(np.int64).view(np.uint64)
    mixed = mixed ^ mixed << np.uint64(13)
    mixed = mixed ^ mixed >> np.uint64(7)
    return (mixed >> np.uint64(1)).astype(np.int64) % homes


def home_column(doc_id: Column, homes: int) -> Column:
    """The same as ``homes_of``, as a column."""
    mixed = doc_id.bitwiseXOR(F.shiftleft(doc_id, 13))
    mixed = mixed.bitwiseXOR(F.shiftrightunsigned(mixed, 7))
    return F.shiftrightunsigned(mixed, 1) % homes


def remove_repeated_passages(documents: DataFrame, crowd: int = 1_000) -> DataFrame:
    """Every document without the passages that a document with a smaller ``doc_id`` has too.

    Texts count as UTF-8 bytes.  A byte goes if it lies in a string of 50 bytes
    that also starts in an earlier document's input, removed there or not.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken runs of
    removed bytes) and ``kept`` (the bytes that stay, joined).  A NULL text counts
    as empty; repeats within one document stay; an empty table gives an empty
    result.  ``doc_id`` must be unique and not NULL; other columns but ``text`` are
    ignored.  Passages that more than about ``crowd`` documents share are thinned out
    before they are shuffled; the result is the same for every ``crowd``.
    """
    spark = documents.sparkSession
    teams = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Copies of one text are dealt to 16 digests, so that no task gets all of them.
    texts = texts_of(documents).withColumn("digest", F.xxhash64("text", F.pmod("doc_id", F.lit(16))))
    texts = texts.withColumn("team", F.pmod("digest", F.lit(teams)))

    @F.pandas_udf("binary")
    def pack(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            yield pd.Series([compress(text.encode()) for text in batch], dtype=object)

    plain = texts.select("team", F.encode("text", "UTF-8").alias("data"))
    packed = texts.select("team", "digest", "doc_id", pack("text").alias("data"))
    covered = _covered(_stretches(packed, _repeated_names(plain, teams, crowd), teams), teams)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        home, parcels, owner, start, end = None, [], *np.zeros((3, 0), np.int64)
        for batch in batches:
            out = []
            for of, doc_id, data, *packed in zip(batch["home"].to_pylist(), batch["doc_id"].to_pylist(), batch["data"],
                                                 *(batch[name] for name in RANGES)):
                if of != home:
                    home, parcels, owner, start, end = of, [], *np.zeros((3, 0), np.int64)
                if doc_id is None:  # a home's ranges come before its documents
                    parcels.append([np.frombuffer(unpack(column.as_py()), kind) for column, kind in zip(packed, RANGES.values())])
                    continue
                if parcels:
                    (owner, start, end), parcels = join_ranges(*map(np.concatenate, zip(*parcels))), []
                text = unpack(data.as_py())
                first, last = np.searchsorted(owner, [doc_id, doc_id + 1])
                edges = [0, *np.stack([start[first:last], end[first:last]], axis=1).ravel().tolist(), len(text)]
                kept = b"".join(text[edges[i]:edges[i + 1]] for i in range(0, len(edges), 2))
                out.append((doc_id, len(text), len(text) - len(kept), int(last - first), kept))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                    zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    rows = covered.withColumns({"doc_id": F.lit(None).cast("long"), "data": F.lit(None).cast("binary")}).unionByName(
        packed.select(home_column(F.col("doc_id"), teams).alias("home"), "doc_id", "data"), allowMissingColumns=True)
    return (rows.repartition("home").sortWithinPartitions(F.asc("home"), F.asc_nulls_first("doc_id"))
            .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document earlier documents have already, and a digest of what is left."""
    return (remove_repeated_passages(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
