"""Benchmark passages in documents, found through a random-walk embedding of edit distance.

Comparing every window of every document with every benchmark item by edit distance
is out of reach. The CGK embedding turns edit distance into Hamming distance: a walk
reads a text from a start position; at each step it notes the character under it and
then moves on or stays, as a random bit for that step and character says. Two texts
that differ by few edits soon walk in step again, so most of their notes agree.

* A walk starts at every word of every document and of every item, and at every character
  of scripts that are written without blanks, such as Chinese or Thai. Each of several
  hash tables has walks of its own and compares a random sample of their notes (bit
  sampling), so a few words that survive the edits are enough to meet.
* How many tables an item needs is measured, not assumed: made-up copies with as many
  edits as still count are looked up until ``recall`` of them are found. Short items
  that too few words survive in are also searched from every character.
* A meeting names a place. One machine word of bits per place compares 64 bytes around
  it, and where these are near enough, the exact edit distance of the whole item decides.
* Items of fewer than ``min_chars`` characters are found by exact search between word boundaries.
* Letter case and kinds of white space are ignored.

Items are broadcast to tasks in blocks of ``items_per_block``, so what is sent stays
bounded however many items there are.
"""

from __future__ import annotations

import random
import warnings
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.text import in_pieces, keep_rows

STEPS = 24
SAMPLED = 12
MOST_TABLES = 32
#: Bytes that are compared around a meeting, and how far apart such pieces of an item begin.
PIECE, PIECE_STEP = 64, 32
#: Edited copies looked up to measure how many tables items of one length need.
COPIES = 400
_random = np.random.default_rng(7)
#: For each table the random code of each byte, and which steps it samples.
CODES = _random.integers(0, 1 << 64, (MOST_TABLES, 256), dtype=np.uint64)
SAMPLES = [sorted(_random.choice(STEPS, SAMPLED, replace=False).tolist()) for _ in range(MOST_TABLES)]
MIX = np.uint64(0x9E3779B97F4A7C15)
UNMIX = np.uint64(pow(int(MIX), -1, 1 << 64))
BITS = 20
#: Code points of scripts written without blanks between words: first one, first one after.
UNSPACED = [(0x0E00, 0x10A0), (0x1780, 0x1800), (0x1950, 0x1A00), (0x1A20, 0x1AB0), (0x1B00, 0x1B80), (0x2E80, 0xA4D0), (0xA980, 0xAA00),
            (0xAA60, 0xAAE0), (0xF900, 0xFB00), (0xFF66, 0xFFA0), (0x1B000, 0x1B170), (0x20000, 0x40000)]


def walk_hashes(code: np.ndarray, starts: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the table's sampled notes of the walk from each start, and where the walk ended.

    ``code`` holds the table's code of each byte, with at least ``STEPS`` codes after the last start.
    """
    at, hashes, note = starts.copy(), np.zeros(len(starts), np.uint64), np.empty(len(starts), np.uint64)
    for step in range(SAMPLES[table][-1] + 1):
        code.take(at, out=note, mode="clip")
        if step in SAMPLES[table]:
            hashes ^= note
            hashes *= MIX
        note >>= np.uint64(step)
        note &= np.uint64(1)
        at += note.view(np.int64)
    return hashes, at


def _codes(data: np.ndarray, table: int) -> np.ndarray:
    return CODES[table][np.concatenate([data, np.zeros(STEPS + 1, np.uint8)])]


def _plain(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in lower case with blanks for white space, and where each begins."""
    lower = pc.utf8_lower(pc.fill_null(text, "")).cast(pa.large_binary())
    ends = np.frombuffer(lower.buffers()[1], np.int64)[lower.offset:lower.offset + len(lower) + 1]
    data = np.frombuffer(lower.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    return np.where((data >= 9) & (data <= 13), np.uint8(32), data), ends - ends[0]


def _unspaced(data: np.ndarray) -> np.ndarray:
    """Where characters of scripts written without blanks begin."""
    at = np.flatnonzero(data >= 0xE0)
    if not len(at):
        return at
    a, b, c, d = (data.take(at + i, mode="clip").astype(np.int64) & 63 for i in range(4))
    point = np.where(data[at] < 0xF0, (a & 15) << 12 | b << 6 | c, (a & 7) << 18 | b << 12 | c << 6 | d)
    return at[np.searchsorted(np.ravel(UNSPACED), point, "right") % 2 == 1]


def _starts(data: np.ndarray, begins: np.ndarray, every: bool) -> np.ndarray:
    """Where walks start: at each word and unspaced character, or at ``every`` character that is not a blank."""
    word = data != 32
    if every:
        return np.flatnonzero(word & (data & 0xC0 != 0x80))
    after = np.ones(len(data), bool)
    after[1:] = ~word[:-1]
    after[begins[begins < len(data)]] = True
    after[_unspaced(data)] = True
    return np.flatnonzero(word & after)


def _own_walks(data: np.ndarray, begins: np.ndarray, every: bool, table: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and hash of the walks that end inside the text they started in."""
    starts = _starts(data, begins, every)
    text = np.searchsorted(begins, starts, "right") - 1
    hashes, end = walk_hashes(_codes(data, table), starts, table)
    own = end < begins[text + 1]
    return text[own], starts[own], hashes[own]


def _edited(text: str, edits: int, rng: random.Random) -> str:
    chars = list(text)
    for at in sorted(rng.sample(range(len(chars)), edits), reverse=True):
        chars[at:at + 1] = rng.choice([[], [rng.choice(text)], [chars[at], rng.choice(text)]])
    return "".join(chars)


def tables_needed(texts: list[str], max_edits: float, recall: float) -> tuple[int, bool]:
    """How many tables find ``recall`` of the texts' copies with ``max_edits`` edits a character.

    Also whether walks must start at every character for that, not only at words. A warning
    tells if all tables together find fewer.
    """
    rng = random.Random(7)
    chosen = [texts[i % len(texts)] for i in range(COPIES)]
    sides = [_plain(pa.array(x)) for x in (chosen, [_edited(t, int(len(t) * max_edits), rng) for t in chosen])]
    for every in (False, True):
        found = np.zeros(COPIES, bool)
        for table in range(MOST_TABLES):
            (a, _, x), (b, _, y) = (_own_walks(*side, every, table) for side in sides)
            met = set(zip(a.tolist(), x.tolist())) & set(zip(b.tolist(), y.tolist()))
            found[[i for i, _ in met]] = True
            if found.mean() >= recall:
                return table + 1, every
    warnings.warn(f"Items of {min(map(len, texts))} to {max(map(len, texts))} characters are found in {found.mean():.1%} of cases with "
                  f"{max_edits:.0%} edits, not {recall:.1%}.", stacklevel=2)
    return MOST_TABLES, True


def edits_to_best_passage(item: str, text: str, most: int) -> tuple[int, int]:
    """The fewest edits between the item and any passage of the text, and where that passage ends.

    Bit-parallel dynamic programming: one step per character of the text.
    """
    m, where = len(item), {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    up, down, score, best, end = full, 0, m, m, 0
    for j, c in enumerate(text):
        eq = where.get(c, 0)
        x = eq | down
        level = ((((eq & up) + up) ^ up) | eq | down) & full
        plus, minus = (down | ~(level | up)) & full, up & level
        score += bool(plus & top) - bool(minus & top)
        if score < best:
            best, end = score, j + 1
            if not best:
                break
        plus, minus = (plus << 1) & full, (minus << 1) & full
        up, down = (minus | ~(x | plus)) & full, plus & x
    return best, end


@lru_cache(maxsize=1 << 16)
def _in_word(before: str, after: str) -> bool:
    """Whether two neighbouring characters belong to one word."""
    return before.isalnum() and after.isalnum() and not any(len(_unspaced(np.frombuffer(c.encode(), np.uint8))) for c in (before, after))


def edits_to_best_words(item: str, text: str, opens: bool, closes: bool) -> int:
    """The fewest edits between the item and a passage of the text that starts and ends between words.

    ``opens`` and ``closes`` tell whether the text's own ends are such places.
    """
    edge = [opens, *(not _in_word(a, b) for a, b in zip(text, text[1:])), closes] if text else [True]
    row = [0 if edge[0] else len(item) + 1]
    for free in edge[1:]:
        row.append(0 if free else row[-1] + 1)
    for c in item:
        last, row = row, [row[0] + 1]
        for j, other in enumerate(text, 1):
            row.append(min(last[j - 1] + (c != other), last[j] + 1, row[-1] + 1))
    return min((edits for edits, free in zip(row, edge) if free), default=len(item))


class _ShortIndex:
    """Short items, found where they stand between word boundaries, unchanged or with up to ``max_edits`` edits a character.

    An item with at most ``k`` edits, cut into ``k + 1`` parts, has one part unchanged. Parts are looked up by
    length and hash, and the text around each is compared with the whole item, so none is missed.
    """

    def __init__(self, texts: list[str], chosen: np.ndarray, max_edits: float):
        self.by_size: dict[int, dict[int, list[tuple[int, bytes]]]] = {}
        self.parts: dict[int, dict[int, list[tuple[int, int]]]] = {}
        self.texts, self.most = texts, {i: int(len(texts[i]) * max_edits) for i in chosen.tolist()}
        for i, most in self.most.items():
            if own := texts[i].encode():
                sums = self._sums(np.frombuffer(own, np.uint8))[0]
                self.by_size.setdefault(len(own), {}).setdefault(int(sums[-1]), []).append((i, own))
            cuts = [len(texts[i]) * n // (most + 1) for n in range(most + 2)] if most else []
            for a, b in zip(cuts, cuts[1:]):
                part = texts[i][a:b].encode()
                key = int(self._sums(np.frombuffer(part, np.uint8))[0][-1])
                self.parts.setdefault(len(part), {}).setdefault(key, []).append((i, len(texts[i][:a].encode())))

    def edited(self, data: np.ndarray, begins: np.ndarray) -> dict[tuple[int, int], int]:
        """``(text number, item number)`` and the fewest edits for every short item that a text contains edited."""
        out: dict[tuple[int, int], int] = {}
        if not self.parts or not len(data):
            return out
        (sums, back), tried = self._sums(data), set()
        for size, parts in self.parts.items():
            at = np.arange(max(0, len(data) - size + 1))
            hashes = (sums[at + size] - sums[at]) * back[at]
            for place in np.flatnonzero(np.isin(hashes, np.array([*parts], np.uint64))).tolist():
                doc = int(np.searchsorted(begins, place, "right")) - 1
                for item, offset in parts[int(hashes[place])]:
                    slack = 4 * self.most[item] + 4  # bytes: an edit may add a character of four
                    a = max(int(begins[doc]), place - offset - slack)
                    b = min(int(begins[doc + 1]), place - offset + len(self.texts[item].encode()) + slack)
                    if (item, a, b) in tried or out.get((doc, item)) == 0:
                        continue
                    tried.add((item, a, b))
                    text = data[a:b].tobytes().decode(errors="ignore")
                    edits = edits_to_best_words(self.texts[item], text, a == begins[doc], b == begins[doc + 1])
                    if edits <= self.most[item]:
                        out[doc, item] = min(edits, out.get((doc, item), edits))
        return out

    @staticmethod
    def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sums of byte codes times powers up to each place, and the inverse powers: any stretch's hash follows from two sums."""
        powers, back = (np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(data), x, np.uint64)])) for x in (MIX, UNMIX))
        return np.concatenate([[np.uint64(0)], np.cumsum(CODES[0][data] * powers[:-1], dtype=np.uint64)]), back

    def found(self, data: np.ndarray, begins: np.ndarray) -> set[tuple[int, int]]:
        """``(text number, item number)`` for every short item that a text contains."""
        out: set[tuple[int, int]] = set()
        if not self.by_size or not len(data):
            return out
        sums, back = self._sums(data)
        letter = np.zeros(len(data) + 1, bool)
        letter[:-1] = (data >= 97) & (data <= 122) | (data >= 48) & (data <= 57)
        free = np.ones(len(data) + 1, bool)  # not between two ASCII letters or digits
        free[1:-1] = ~(letter[1:-1] & letter[:-2])
        free[begins] = True
        for size, items in self.by_size.items():
            at = np.flatnonzero(free[:-size] & free[size:]) if size <= len(data) else np.zeros(0, np.int64)
            hashes = (sums[at + size] - sums[at]) * back[at]
            for i in np.flatnonzero(np.isin(hashes, np.array([*items], np.uint64))).tolist():
                a, b = int(at[i]), int(at[i]) + size
                doc = int(np.searchsorted(begins, a, "right")) - 1
                if b > begins[doc + 1]:
                    continue
                before = data[max(begins[doc], a - 4):a].tobytes().decode(errors="ignore")[-1:]
                after = data[b:min(begins[doc + 1], b + 4)].tobytes().decode(errors="ignore")[:1]
                for item, own in items[int(hashes[i])]:
                    text = own.decode()
                    if (doc, item) not in out and data[a:b].tobytes() == own and not _in_word(before, text[0]) and not _in_word(text[-1], after):
                        out.add((doc, item))
        return out


class ItemIndex:
    """The walk hashes of a block of items, for lookups from tasks."""

    def __init__(self, items: list[tuple], max_edits: float, recall: float = 0.98, min_chars: int = 24):
        self.keys = [k for k, _ in items]
        self.max_edits = max_edits
        data, begins = _plain(pa.array([t.strip() for _, t in items], pa.string()))
        self.texts = [data[a:b].tobytes().decode() for a, b in zip(begins[:-1], begins[1:])]
        self.sizes = np.diff(begins)
        self._cut_pieces(data, begins)
        chars = np.array([len(t) for t in self.texts])
        self.short = _ShortIndex(self.texts, np.flatnonzero(chars < min_chars), max_edits)
        # items whose lengths have equally many binary digits share a number of tables, measured on the shortest
        digits, needs = np.frexp(chars)[1], {}
        for d in np.unique(digits[chars >= min_chars]).tolist():
            alike = sorted((self.texts[i] for i in np.flatnonzero((digits == d) & (chars >= min_chars))), key=len)
            needs[d] = tables_needed(alike[:max(20, len(alike) // 10)], max_edits, recall)
        self.tables = {}
        for every in (False, True):
            for t in range(max((n for n, e in needs.values() if e == every), default=0)):
                uses = np.isin(digits, [d for d, (n, e) in needs.items() if e == every and n > t]) & (chars >= min_chars)
                item, starts, hashes = _own_walks(data, begins, every, t)
                own = uses[item]
                item, starts, hashes = item[own], starts[own], hashes[own]
                order = np.argsort(hashes, kind="stable")
                marked = np.zeros(1 << BITS, bool)
                marked[hashes >> np.uint64(64 - BITS)] = True
                self.tables[every, t] = hashes[order], item[order], (starts - begins[item])[order], marked

    def _cut_pieces(self, data: np.ndarray, begins: np.ndarray):
        """For each piece of each item and each kind of byte, the places of that byte as bits.

        Bytes count as equal if their last five bits are: that can only bring texts nearer.
        """
        per_item = np.maximum(0, -(-(self.sizes - PIECE) // PIECE_STEP)) + 1
        self.first_piece = np.cumsum(per_item) - per_item
        item = np.repeat(np.arange(len(self.sizes)), per_item)
        nth = np.arange(len(item)) - self.first_piece[item]
        self.piece_at = np.maximum(0, np.minimum(nth * PIECE_STEP, self.sizes[item] - PIECE))
        self.piece_size = np.minimum(PIECE, self.sizes[item])
        width = self.sizes[item] / np.maximum(1, [len(self.texts[i]) for i in item])
        # three standard deviations above what random edits at the highest rate leave in a piece
        rate = self.max_edits
        self.piece_edits = np.ceil(self.piece_size * rate + 3 * np.sqrt(self.piece_size * width * rate * (1 - rate))).astype(np.int64)
        self.places = np.zeros((len(item), 32), np.uint64)
        padded = np.concatenate([data, np.zeros(PIECE, np.uint8)])
        for i in range(PIECE):
            rows = np.flatnonzero(self.piece_size > i)
            self.places[rows, padded[begins[item[rows]] + self.piece_at[rows] + i] & 31] |= np.uint64(1 << i)

    def _near(self, kinds: np.ndarray, where: np.ndarray, item: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """Whether the item's piece around ``offset`` is near the text around ``where``: edit distance, one bit for each byte."""
        last = np.append(self.first_piece[1:], len(self.piece_at))[item] - 1
        piece = np.minimum(self.first_piece[item] + offset // PIECE_STEP, last)
        most, size, one = self.piece_edits[piece], self.piece_size[piece], np.uint64(1)
        at = where - offset + self.piece_at[piece] - most
        row, top = piece * 32, (size - 1).astype(np.uint64)
        places, up, down = self.places.ravel(), np.full(len(where), 0xFFFFFFFFFFFFFFFF, np.uint64), np.zeros(len(where), np.uint64)
        score, best = size.copy(), size.copy()
        for _ in range(int((size + 2 * most).max(initial=0))):
            eq = places.take(row + kinds.take(at, mode="clip"), mode="clip")
            x = eq | down
            level = (((eq & up) + up) ^ up) | x
            plus, minus = down | ~(level | up), up & level
            score += ((plus >> top) & one).view(np.int64)
            score -= ((minus >> top) & one).view(np.int64)
            np.minimum(best, score, out=best)
            plus <<= one
            minus <<= one
            up, down = minus | ~(x | plus), plus & x
            at += 1
        return best <= most

    def candidates(self, data: np.ndarray, begins: np.ndarray, block: int = 1 << 15):
        """Distinct ``(text number, item number, where the item would begin)`` named by any table."""
        found, kinds = [np.zeros((3, 0), np.int64)], (data & 31).astype(np.int64)
        starts = {every: _starts(data, begins, every) for every in {e for e, _ in self.tables}}
        for (every, t), (keys, items, offsets, marked) in self.tables.items():
            code = _codes(data, t)
            for i in range(0, len(starts[every]), block):
                at = starts[every][i:i + block]
                hashes, _ = walk_hashes(code, at, t)
                near = np.flatnonzero(marked[hashes >> np.uint64(64 - BITS)])
                first, last = (np.searchsorted(keys, hashes[near], side) for side in ("left", "right"))
                total = np.cumsum(last - first)
                for a in range(0, int(total[-1]) if len(total) else 0, block):
                    nth = np.arange(a, min(a + block, total[-1]))
                    start = np.searchsorted(total, nth, "right")
                    entry = last[start] - total[start] + nth
                    where, item, offset = at[near[start]], items[entry], offsets[entry]
                    close = self._near(kinds, where, item, offset)
                    found.append(np.stack([np.searchsorted(begins, where[close], "right") - 1, item[close], (where - offset)[close]]))
        return np.unique(np.concatenate(found, axis=1), axis=1).T

    def matches(self, column: pa.Array) -> list[tuple[int, int, int, int]]:
        """``(text number, item number, edits, length of the item)`` for every item that a text contains."""
        data, begins = _plain(column)
        best: dict[tuple[int, int], int] = {}
        tried: dict[tuple[int, int], int] = {}
        for doc, item, start in self.candidates(data, begins).tolist():
            text, slack = self.texts[item], int(self.sizes[item] * self.max_edits) + 1
            # starts that differ by less than the slack see the same passage
            if best.get((doc, item)) == 0 or tried.get((doc, item), -slack) + slack // 2 > start:
                continue
            tried[doc, item] = start
            a, b = max(begins[doc], start - slack), min(begins[doc + 1], start + self.sizes[item] + 2 * slack)
            most = int(len(text) * self.max_edits)
            edits, _ = edits_to_best_passage(text, data[a:b].tobytes().decode(errors="ignore"), most)
            if edits <= most:
                best[doc, item] = min(edits, best.get((doc, item), edits))
        best |= self.short.edited(data, begins)
        best |= {pair: 0 for pair in self.short.found(data, begins)}
        return [(*k, v, len(self.texts[k[1]])) for k, v in sorted(best.items())]


def _indexes(items: DataFrame, key: str, text: str, max_edits: float, items_per_block: int, min_chars: int,
             recall: float) -> list[ItemIndex]:
    """One index for each block of items; blocks are dealt by the hash of the key."""
    usable = items.select(key, text).where(F.col(text).rlike(r"\S"))
    blocks = -(-usable.count() // items_per_block)
    number = F.pmod(F.xxhash64(key, text), F.lit(max(1, blocks)))
    parts = (usable.where(number == i).orderBy(key, text).collect() for i in range(blocks))
    return [ItemIndex([tuple(r) for r in part], max_edits, recall, min_chars) for part in parts if part]


def benchmark_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                       item_text: str = "text", max_edits: float = 0.2, items_per_block: int = 20_000,
                       min_chars: int = 24, recall: float = 0.98) -> DataFrame:
    """``(key, item_key, edits, item_chars)`` for each document and each benchmark item that it contains.

    An item is contained if some passage of the document is within ``max_edits`` edits per
    character of it; ``recall`` is the share of items with that many random edits that the
    search must find, those with fewer edits are found more often. Items shorter than
    ``min_chars`` are all found, but only where they stand between word boundaries. NULL and
    blank items are skipped. NULL and empty documents contain nothing; repeated documents and items
    repeat their results. Without items the result is empty.
    """
    kinds = {k: d.schema[k].dataType.simpleString() for d, k in ((docs, key), (items, item_key))}
    schema = f"`{key}` {kinds[key]}, `{item_key}` {kinds[item_key]}, edits int, item_chars int"

    def search(index):
        names = pa.array(index.keys)

        def run(batches):
            for batch in in_pieces(batches, text, 2 << 20):
                if found := index.matches(batch.column(text)):
                    doc, item, edits, size = (pa.array(x) for x in zip(*found))
                    yield pa.RecordBatch.from_arrays([batch.column(key).take(doc), names.take(item), edits.cast(pa.int32()),
                                                      size.cast(pa.int32())], [key, item_key, "edits", "item_chars"])
        return docs.select(key, text).mapInArrow(run, schema)

    found = [search(x) for x in _indexes(items, item_key, item_text, max_edits, items_per_block, min_chars, recall)]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)


def without_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text",
                     max_edits: float = 0.2, items_per_block: int = 20_000, min_chars: int = 24, recall: float = 0.98) -> DataFrame:
    """The documents that contain none of the items, with all their columns and without a shuffle."""
    def clean(index):
        def mask(batch):
            out = np.ones(batch.num_rows, bool)
            out[[doc for doc, *_ in index.matches(batch.column(text))]] = False
            return out
        return mask

    for index in _indexes(items, item_key, item_text, max_edits, items_per_block, min_chars, recall):
        docs = keep_rows(docs, clean(index), text)
    return docs
