"""Near-duplicates by SimHash, found with a Gray-order hierarchical index.

Every text gets a 64-bit fingerprint of its word shingles. Two texts are linked
when their fingerprints differ in at most ``max_bits`` bits, and a group is what
such links connect.

* Equal fingerprints count once, so a group of exact copies is one entry however
  many documents it holds.
* With ``max_bits`` differing bits spread over ``max_bits + 1`` blocks, at least one
  block is equal. Each fingerprint is dealt out once per block, keyed by the block's
  value, so linked fingerprints always meet and no other pairs need to.
* Within a key the fingerprints are sorted by Gray rank, which puts similar bit
  patterns side by side. Runs of neighbours become the nodes of a tree that keep
  the bits all their members share. A search adds up differences on the way down and
  drops a node, with all below it, once the sum exceeds the limit or once all
  its members already belong to the searching fingerprint's group.
* Each key yields at most one link for each fingerprint (to its local group), never
  all pairs. The links are then joined into groups across keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.components import connected_groups
from martkit.llm.text import batch_words, free_name, in_pieces
from martkit.session import new_work_dir

FAN_OUT = 8
#: Shingles hashed at a time, so that one long text needs little memory.
PIECE = 1 << 16
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprints_of(column: pa.Array, shingle_words: int) -> np.ndarray:
    """The fingerprint of each text of an Arrow column.

    A bit is 1 if it is set in over half of the shingles' hashes, repeats included.
    Fewer words than a shingle make one shingle; a text without words has fingerprint 0.
    """
    starts, flat = batch_words(column)
    n = np.diff(starts)
    out = np.zeros(len(n), np.uint64)
    if not len(flat):
        return out
    text = memoryview(pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), flat), " ")[0].as_buffer())
    ends = np.cumsum(pc.binary_length(flat).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    begins = np.concatenate([[0], ends[:-1]])
    digest, weights = xxhash.xxh64_intdigest, np.uint64(1) << np.arange(64, dtype=np.uint64)
    for i in np.flatnonzero(n):
        shingles, ones = max(1, n[i] - shingle_words + 1), np.zeros(64, np.int64)
        for at in range(0, shingles, PIECE):
            first = slice(starts[i] + at, starts[i] + min(at + PIECE, shingles))
            last = slice(first.start + min(shingle_words, n[i]) - 1, first.stop + min(shingle_words, n[i]) - 1)
            hashes = np.array([digest(text[a:b], 42) for a, b in zip(begins[first].tolist(), (ends[last] - 1).tolist())], "<u8")
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        out[i] = weights[2 * ones > shingles].sum(dtype=np.uint64)
    return out


def fingerprint(docs: DataFrame, key: str, text: str, shingle_words: int) -> DataFrame:
    """``(key, fp, text_hash)`` for every row: its fingerprint as a signed 64-bit number, and a hash of the exact text."""
    def run(batches):
        for batch in in_pieces(batches, text):
            fps = fingerprints_of(batch.column(text), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(fps), batch.column("text_hash")], [key, "fp", "text_hash"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text, F.xxhash64(text).alias("text_hash")).mapInArrow(run, f"`{key}` {kind}, fp bigint, text_hash bigint")


def gray_rank(x: np.ndarray) -> np.ndarray:
    """The position of each bit pattern in Gray order."""
    x = x.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        x ^= x >> np.uint64(shift)
    return x


def _build(fps: np.ndarray, runs: np.ndarray) -> list[dict]:
    """Levels of the tree from the leaves up; ``runs`` holds where each key's sorted members begin, and their end."""
    levels = [{"value": fps, "mask": np.full(len(fps), FULL), "first": None, "runs": runs}]
    while np.diff(runs).max(initial=1) > 1:
        sizes = -(-np.diff(runs) // FAN_OUT)
        upper = np.concatenate([[0], np.cumsum(sizes)])
        within = np.arange(upper[-1]) - np.repeat(upper[:-1], sizes)
        first = np.repeat(runs[:-1], sizes) + within * FAN_OUT
        low = levels[-1]
        shared = np.bitwise_and.reduceat(low["mask"], first)
        all_one = np.bitwise_and.reduceat(low["value"] | ~low["mask"], first)
        any_one = np.bitwise_or.reduceat(low["value"] & low["mask"], first)
        mask = shared & (all_one | ~any_one)
        levels.append({"value": all_one & mask, "mask": mask, "first": np.append(first, len(low["mask"])), "runs": upper})
        runs = upper
    return levels


def _roots(parent: np.ndarray) -> np.ndarray:
    while True:
        up = parent[parent]
        if np.array_equal(up, parent):
            return parent
        parent = up


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of each linked pair; a group is named by its smallest member."""
    while len(a):
        a, b = parent[a], parent[b]
        open_ = a != b
        a, b = a[open_], b[open_]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        parent = _roots(parent)
    return parent


def link_sorted(fps: np.ndarray, runs: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the index of its group's first member, linking only inside runs."""
    levels = _build(fps, runs)
    top = np.repeat(np.arange(len(runs) - 1), np.diff(runs))
    parent, done, step = np.arange(len(fps)), 0, 256
    while done < len(fps):
        query = np.arange(done, min(done + step, len(fps)))
        done, step = done + step, min(step * 2, 1 << 14)
        groups = [parent]  # of each level's nodes: the one group all members belong to, or -1
        for level in levels[1:]:
            low, high = (f.reduceat(groups[-1], level["first"][:-1]) for f in (np.minimum, np.maximum))
            groups.append(np.where(low == high, low, -1))
        node, seen = top[query], np.zeros(len(query), np.uint8)
        known = np.zeros(len(query), np.uint64)
        for k in range(len(levels) - 1, -1, -1):
            level = levels[k]
            fresh = level["mask"][node] & ~known
            seen = seen + np.bitwise_count((fps[query] ^ level["value"][node]) & fresh)
            stay = (seen <= max_bits) & (groups[k][node] != parent[query])
            query, node, seen = query[stay], node[stay], seen[stay]
            known = level["mask"][node]
            if k:
                first, last = level["first"][node], level["first"][node + 1]
                size = last - first
                at = np.repeat(first - np.concatenate([[0], np.cumsum(size)[:-1]]), size) if len(size) else first
                query, seen, known = np.repeat(query, size), np.repeat(seen, size), np.repeat(known, size)
                node = at + np.arange(len(query))
        parent = _unite(parent, query, node)
    return parent


def _links(max_bits: int, most_rows: int = 1 << 17):
    """Arrow function: rows ``(block, part, fp)`` sorted by key in, links ``(a, b)`` out."""
    def solve(block, part, fp):
        fps = fp.view(np.uint64)
        order = np.lexsort((gray_rank(fps), part, block))
        block, part, fps = block[order], part[order], fps[order]
        edge = np.flatnonzero((block[1:] != block[:-1]) | (part[1:] != part[:-1])) + 1
        runs = np.concatenate([[0], edge, [len(fps)]])
        paired = np.repeat(np.diff(runs) > 1, np.diff(runs))
        sizes = np.diff(runs)[np.diff(runs) > 1]
        fps = fps[paired]
        if not len(fps):
            return None
        root = link_sorted(fps, np.concatenate([[0], np.cumsum(sizes)]), max_bits)
        linked = np.flatnonzero(root != np.arange(len(fps)))
        return pa.RecordBatch.from_arrays([pa.array(fps[linked].view(np.int64)), pa.array(fps[root[linked]].view(np.int64))],
                                          ["a", "b"])

    def run(batches):
        kept, rows = [], 0
        for batch in batches:
            kept.append([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)])
            rows += batch.num_rows
            if rows >= most_rows:
                block, part, fp = (np.concatenate(x) for x in zip(*kept))
                last = (block == block[-1]) & (part == part[-1])  # this key may go on in the next batch
                kept, rows = [[block[last], part[last], fp[last]]], 0
                if not last.all() and (out := solve(block[~last], part[~last], fp[~last])):
                    yield out
        if kept and (out := solve(*(np.concatenate(x) for x in zip(*kept)))):
            yield out

    return run


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``(a, b)``: links that connect all fingerprints within ``max_bits`` of each other (column ``fp``, distinct)."""
    blocks, width = max_bits + 1, 64 // (max_bits + 1)
    parts = F.array(*[F.struct(F.lit(i).alias("block"),
                               F.shiftrightunsigned("fp", width * i).bitwiseAND((1 << width) - 1).alias("part"))
                      for i in range(blocks)])
    dealt = distinct.select(F.explode(parts).alias("k"), "fp").select("k.block", "k.part", "fp")
    return (dealt.repartition("block", "part").sortWithinPartitions("block", "part")
            .mapInArrow(_links(max_bits), "a bigint, b bigint"))


def _grouped(docs: DataFrame, key: str, text: str, shingle_words: int, max_bits: int, order: Column) -> tuple[DataFrame, DataFrame]:
    """The stored fingerprints of all rows, and ``(fp, root, least)``: each one's group and its rows' smallest ``order``."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "simhash")
    fingerprint(docs, key, text, shingle_words).write.parquet(f"{folder}/fingerprints")
    marked = spark.read.parquet(f"{folder}/fingerprints")
    distinct = marked.groupBy("fp").agg(F.min(order).alias("least"))
    linked_fingerprints(distinct.select("fp"), max_bits).distinct().write.parquet(f"{folder}/links")
    groups = connected_groups(spark.read.parquet(f"{folder}/links"), f"{folder}/groups")
    # only linked fingerprints are looked up: all others are groups of their own
    return marked, distinct.join(groups, distinct["fp"] == groups["node"], "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """``(key, fp, component_id)`` for every row: its fingerprint and the smallest key its links reach.

    NULL and blank texts have fingerprint 0 and are linked like any other. Repeated rows
    give repeated results. A group whose keys are all NULL has a NULL ``component_id``.
    The fingerprints and the links are stored under ``spark.checkpoint.dir``, so a lost
    executor costs no second pass over the texts. Memory of a task is bounded by the
    number of different fingerprints that share a block of ``64 / (max_bits + 1)`` bits.
    """
    marked, rooted = _grouped(docs, key, text, shingle_words, max_bits, F.col(key))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(least, "root").select("fp", "component_id")
    return marked.join(named, "fp").select(key, "fp", "component_id")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                     max_bits: int = 3) -> DataFrame:
    """One row of each near-duplicate group, with all its columns: the one with the smallest key.

    Only texts decide what is a copy. Rows without a key, or with a key that others have
    too, stay if their text is the first of its group. A missing key comes after all others.
    """
    order = F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("key"), F.col("text_hash"))
    _, rooted = _grouped(docs, key, text, shingle_words, max_bits, order)
    chosen = rooted.groupBy("root").agg(F.min("least").alias("least")).select(F.col("least.key").alias("kept_key"), F.col("least.text_hash").alias("kept_hash"))
    own = free_name(docs, "own_hash")
    hashed = docs.withColumn(own, F.xxhash64(text))
    kept = hashed.join(chosen, hashed[key].eqNullSafe(chosen["kept_key"]) & (hashed[own] == chosen["kept_hash"]), "left_semi")
    # equal texts under one key are left; they are thinned out before the shuffle
    return kept.dropDuplicates([key, own]).drop(own)
