"""Passages that repeat across documents, removed byte by byte from all but the first that holds them.

A string of PASSAGE_BYTES bytes is looked for wherever it starts. Its key is the least hash among
the shorter strings in it, so neighbouring starts mostly share a key and travel as one piece, and
equal strings always meet under their key. A first pass over the texts finds keys that occur in
several documents; a second one sends only pieces with such keys to be compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulpline.llm.batches import pieces
from pulpline.llm.hashing import BASE, BYTE_VALUES, INVERSE, mixed, powers
from pulpline.session import ship_code_with_tasks

PASSAGE_BYTES = 50
#: Length of the strings whose least hash is the key.
KEY_BYTES = 20
#: Starts of passages that are worked on at a time in a very long text.
BLOCK_STARTS = 1 << 20
#: Bytes of text for each part of the key space, and the fewest parts.
PART_BYTES = 2_000_000
FEWEST_PARTS = 64
#: Size of the map of repeated keys that every task gets. Where more keys repeat than it can tell
#: apart, more pieces are compared and the result stays the same.
MAP_BITS = 1 << 27

#: Keys that a task gathers before it passes them on.
KEYS_HELD = 1_000_000

LAST_ID = np.iinfo(np.int64).max


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the `length` bytes from each start."""
    values = BYTE_VALUES.take(data)
    values *= powers(BASE, len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    found = np.subtract(sums[length:], sums[:-length], out=values[: len(sums) - length])
    found *= powers(INVERSE, len(data) + 1)[: len(found)]
    return mixed(found)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of `width` values."""
    have = 1
    while 2 * have <= width:
        values, have = np.minimum(values[:-have], values[have:]), 2 * have
    return np.minimum(values[: len(values) - (width - have)], values[width - have :])


def keyed_pieces(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, first start and number of starts of each piece of a text: the runs of starts with the same key."""
    keys, firsts, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, len(data) - PASSAGE_BYTES + 1, BLOCK_STARTS):
        block = data[at : at + BLOCK_STARTS + PASSAGE_BYTES - 1]
        key = _least(gram_hashes(block, KEY_BYTES), PASSAGE_BYTES - KEY_BYTES + 1)
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        keys.append(mixed(key[first]))  # least hashes are small ones: mixed again, they spread evenly
        firsts.append(first + at)
        counts.append(np.diff(first, append=len(key)))
    return np.concatenate(keys), np.concatenate(firsts), np.concatenate(counts)


def _ids(column: pa.Array) -> np.ndarray:
    """Ids as numbers; documents without one come last."""
    return column.cast(pa.int64()).fill_null(LAST_ID).to_numpy()


def _texts(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(t or b"", np.uint8) for t in batch.column("data").to_pylist()]


def _at_most_two(keys: np.ndarray) -> np.ndarray:
    """Sorted keys without third and further copies."""
    keys = np.sort(keys)
    return keys[np.concatenate([np.ones(min(2, len(keys)), bool), keys[2:] != keys[:-2]])]


def _repeated_keys(docs: DataFrame, part_bits: int) -> np.ndarray:
    """A map of MAP_BITS bits with the places of all keys that occur in several documents."""

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.uint64)
        for batch in pieces(batches):
            new = []
            for data in _texts(batch):
                own = np.sort(keyed_pieces(data)[0])
                new.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own)
            held = _at_most_two(np.concatenate([held, *new]))
            if len(held) > KEYS_HELD:
                yield in_parts(held)
                held = held[:0]
        if len(held):
            yield in_parts(held)

    def in_parts(keys: np.ndarray) -> pa.RecordBatch:
        part = (keys >> np.uint64(64 - part_bits)).astype(np.int32)
        rest = ((keys << np.uint64(part_bits)) >> np.uint64(32)).astype(np.uint32)
        cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        blobs = [rest[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(rest)], strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(part[cuts]), pa.array(blobs, pa.binary())], names=["part", "keys"])

    own_bits = MAP_BITS >> part_bits

    def repeated(table: pa.Table) -> pa.Table:
        keys = np.sort(np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint32))
        again = keys[1:][keys[1:] == keys[:-1]]
        bits = np.zeros(own_bits, np.uint8)
        bits[(again.astype(np.uint64) * np.uint64(own_bits)) >> np.uint64(32)] = 1
        return pa.table({"part": table["part"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    found = docs.select("data").mapInArrow(keys_of, "part int, keys binary").groupBy("part").applyInArrow(repeated, "part int, bits binary")
    whole = np.zeros((1 << part_bits, own_bits // 8), np.uint8)
    for row in found.toLocalIterator():
        whole[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return whole.ravel()


def _runs(first: np.ndarray, repeated: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of repeated starts within a piece: its number, the first byte and the end of the last passage."""
    hit = np.flatnonzero(repeated)
    new = np.concatenate([[True], (np.diff(hit) != 1) | (np.diff(piece[hit]) != 0)]) if len(hit) else np.zeros(0, bool)
    last = np.concatenate([new[1:], [True]]) if len(hit) else new
    return piece[hit[new]], first[hit[new]], first[hit[last]] + PASSAGE_BYTES


def _positions(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each start on, as many as its count, and which start each belongs to."""
    number = np.repeat(np.arange(len(starts)), counts)
    return np.arange(len(number)) + np.repeat(starts - (np.cumsum(counts) - counts), counts), number


SHIPPED = "doc_id long, text_key int, start long, stop long, part int, piece binary"
RUNS = "doc_id long, text_key int, start long, stop long"


def _compared(table: pa.Table) -> pa.Table:
    """Runs of starts, in the pieces of one part, whose passage also starts in a document with a smaller id.

    Rows without a piece are runs that are settled already.
    """
    settled = table.filter(pc.is_null(table["piece"])).select(["doc_id", "text_key", "start", "stop"])
    table = table.filter(pc.is_valid(table["piece"]))
    if not len(table):
        return settled
    ids, keys, first = (table[c].to_numpy() for c in ("doc_id", "text_key", "start"))
    blobs = table["piece"].to_pylist()
    sizes = np.fromiter(map(len, blobs), np.int64, len(blobs))
    places, piece = _positions(np.cumsum(sizes) - sizes, sizes - PASSAGE_BYTES + 1)
    hashes = gram_hashes(np.frombuffer(b"".join(blobs), np.uint8), PASSAGE_BYTES)[places]
    order = np.argsort(hashes, kind="stable")
    in_order, owner = hashes[order], ids[piece[order]]
    groups = np.flatnonzero(np.concatenate([[True], in_order[1:] != in_order[:-1]]))
    smallest = np.repeat(np.minimum.reduceat(owner, groups), np.diff(groups, append=len(owner)))
    repeated = np.zeros(len(hashes), bool)
    repeated[order] = owner > smallest
    starts, _ = _positions(first, sizes - PASSAGE_BYTES + 1)
    number, start, stop = _runs(starts, repeated, piece)
    return pa.concat_tables([settled, pa.table({"doc_id": ids[number], "text_key": keys[number], "start": start, "stop": stop})])


def _shipped(docs: DataFrame, repeated_keys: np.ndarray, part_bits: int) -> DataFrame:
    """Pieces to compare, and runs that are settled at once, with NULL for the piece.

    Of equal pieces in a batch only the one with the smallest id travels: the others repeat it.
    """
    own_bits = MAP_BITS >> part_bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts, ids, text_keys = _texts(batch), _ids(batch.column("doc_id")), batch.column("text_key").to_numpy()
            found = [keyed_pieces(t) for t in texts]
            key, first, count = (np.concatenate([f[i] for f in found]) for i in range(3))
            number = np.repeat(np.arange(len(texts)), [len(f[0]) for f in found])
            part = key >> np.uint64(64 - part_bits)
            place = part * np.uint64(own_bits) + ((((key << np.uint64(part_bits)) >> np.uint64(32)) * np.uint64(own_bits)) >> np.uint64(32))
            wanted = np.flatnonzero((repeated_keys[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1)
            if not len(wanted):
                continue
            number, first, count, part = number[wanted], first[wanted], count[wanted], part[wanted].astype(np.int32)
            blobs = [texts[n][a : a + c + PASSAGE_BYTES - 1].tobytes() for n, a, c in zip(number.tolist(), first.tolist(), count.tolist(), strict=True)]
            smallest: dict[bytes, int] = {}
            for blob, own in zip(blobs, ids[number].tolist(), strict=True):
                if smallest.setdefault(blob, own) > own:
                    smallest[blob] = own
            sent = np.array([smallest[b] == own for b, own in zip(blobs, ids[number].tolist(), strict=True)])
            stop = first + count + PASSAGE_BYTES - 1
            # settled neighbours overlap and make one run
            rest = np.flatnonzero(~sent)
            new = np.concatenate([[True] * min(1, len(rest)), (np.diff(number[rest]) != 0) | (first[rest][1:] > stop[rest][:-1])]).astype(bool)
            stop[rest[new]] = stop[rest[np.concatenate([new[1:], [True] * min(1, len(rest))]).astype(bool)]]
            out = np.concatenate([np.flatnonzero(sent), rest[new]])
            stop[sent] = 0  # a piece that travels tells its own length
            columns = [pa.array(x[out]) for x in (ids[number], text_keys[number], first, stop, part)]
            held = pa.array([blobs[i] for i in np.flatnonzero(sent)] + [None] * int(new.sum()), pa.binary())
            yield pa.RecordBatch.from_arrays([*columns, held], names=["doc_id", "text_key", "start", "stop", "part", "piece"])

    return docs.select("doc_id", "text_key", "data").mapInArrow(run, SHIPPED)


def _merged(runs: list[tuple[int, int]]) -> list[list[int]]:
    """Overlapping or touching runs made one."""
    out: list[list[int]] = []
    for start, stop in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], stop)
        else:
            out.append([start, stop])
    return out


def _packed(rows: DataFrame) -> DataFrame:
    """`rows` with compressed texts in `data`, as they meet their runs in a shuffle."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor()
        for batch in pieces(batches):
            data = [compressor.compress(t or b"") for t in batch.column("data").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(data, pa.binary())], names=batch.schema.names)

    return rows.mapInArrow(pack, rows.schema)


def _text_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """A hash that tells texts with the same id apart; 0 if no id repeats, which is cheaper to send about."""
    again = docs.groupBy(F.col(f"`{id_col}`")).count().where("count > 1")
    return F.lit(0) if again.isEmpty() else F.hash(F.col(f"`{text_col}`"))


def repeated_runs(docs: DataFrame, text_key: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of bytes (`doc_id`, `text_key`, `start`, `stop`) that repeat a passage of a document with a smaller id."""
    ship_code_with_tasks()
    text = F.col(f"`{text_col}`")
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), text_key.alias("text_key"), text.cast("binary").alias("data"))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    part_bits = max(FEWEST_PARTS, int(size // PART_BYTES)).bit_length() - 1
    return _shipped(rows, _repeated_keys(rows, part_bits), part_bits).groupBy("part").applyInArrow(_compared, RUNS)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of `docs` its `doc_id`, `n_bytes`, `n_removed`, `n_spans`, `kept_sha256` and `kept`.

    A byte goes if a string of PASSAGE_BYTES bytes around it also starts in a document with a
    smaller id. Texts are compared as UTF-8 bytes as they came, not as they are after removals;
    `kept` is what remains, and may lack parts of a character.

    A NULL text counts as empty. A document without an id comes after all others. Rows with the
    same id don't repeat each other. An empty table stays empty.
    """
    text_key = _text_key(docs, id_col, text_col)
    runs = repeated_runs(docs, text_key, id_col, text_col).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "stop")).alias("runs"))
    text = F.col(f"`{text_col}`")
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), text_key.alias("key"), text.cast("binary").alias("data"))
    found = runs.select(F.col("doc_id").alias("run_id"), "text_key", "runs")
    joined = _packed(rows).join(found, (F.coalesce(F.col("doc_id").cast("long"), F.lit(int(LAST_ID))) == F.col("run_id")) & (F.col("key") == F.col("text_key")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor()
        for batch in pieces(batches):
            out = {n: [] for n in ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")}
            for data, own in zip(batch.column("data").to_pylist(), batch.column("runs").to_pylist(), strict=True):
                data = decompressor.decompress(data)
                spans = _merged([(r["start"], r["stop"]) for r in own or []])
                kept = b"".join(data[a:b] for a, b in zip([0, *[s[1] for s in spans]], [*[s[0] for s in spans], len(data)], strict=True))
                for n, v in zip(out, (len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept), strict=True):
                    out[n].append(v)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(v, pa.binary() if n == "kept" else None) for n, v in out.items()]], names=["doc_id", *out])

    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return joined.select("doc_id", "data", "runs").mapInArrow(cut, schema)
