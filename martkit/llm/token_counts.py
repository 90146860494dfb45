"""Token counts of fields and sections, from one encoding of the whole document.

Encoding each section on its own counts tokens that the model never sees, because
tokens may span a boundary. Here a document's fields are joined and encoded once; every
token keeps its character span, and spans are matched with sections by their sorted
boundaries. A token that crosses boundaries goes to the section that holds most of its
characters, to the earlier one if they hold as many.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from martkit.llm.text import column_texts, in_pieces

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Runs of white space this long are encoded without the pattern, which would exhaust the stack.
LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


class Encoder:
    """A byte-level BPE tokenizer that travels to tasks as its ranks and is built there once."""

    built: dict[int, tuple[tiktoken.Encoding, tiktoken.Encoding, np.ndarray]] = {}

    def __init__(self, lines: Iterable[str], pattern: str = PATTERN):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}
        self.pattern, self.id = pattern, hash((pattern, len(self.ranks), *sorted(self.ranks)[::997]))

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Where each token begins and ends, in characters; tokens that share a character overlap."""
        if self.id not in self.built:
            sizes = np.zeros(max(self.ranks.values(), default=0) + 1, np.int64)
            sizes[list(self.ranks.values())] = [len(t) for t in self.ranks]
            self.built[self.id] = *(tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={})
                                    for pattern in (self.pattern, r"[\s\S]+")), sizes
        encoding, unsplit, sizes = self.built[self.id]
        tokens, done = [], 0
        for run in LONG_BLANK.finditer(text):
            end = run.end() - (run.end() < len(text))  # a run leaves its last character to the word after it
            tokens += encoding.encode_ordinary(text[done:run.start()]) + unsplit.encode_ordinary(text[run.start():end])
            done = end
        ends = np.cumsum(sizes[tokens + encoding.encode_ordinary(text[done:])])
        data = np.frombuffer(text.encode(), np.uint8)
        if len(data) == len(text):
            return np.concatenate([[0], ends[:-1]])[:len(ends)], ends
        char = np.cumsum((data & 0xC0) != 0x80) - 1
        return char[np.concatenate([[0], ends[:-1]])[:len(ends)]], char[ends - 1] + 1


def share_out(begins: np.ndarray, ends: np.ndarray, sections: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and how many of them also reach into another one.

    ``sections`` holds where the sections begin, in order, and where the last one ends.
    """
    last_section = len(sections) - 2
    first = np.clip(np.searchsorted(sections, begins, "right") - 1, 0, last_section)
    last = np.clip(np.searchsorted(sections, ends - 1, "right") - 1, 0, last_section)
    owner, crossing = first.copy(), np.flatnonzero(first != last)
    most = np.zeros(len(crossing), np.int64)
    for step in range(int((last - first).max(initial=0)) + 1 if len(crossing) else 0):
        at = np.minimum(first[crossing] + step, last[crossing])
        held = np.minimum(ends[crossing], sections[at + 1]) - np.maximum(begins[crossing], sections[at])
        better = held > most
        owner[crossing[better]], most[better] = at[better], held[better]
    return np.bincount(owner, minlength=last_section + 1), np.bincount(owner[crossing], minlength=last_section + 1)


def section_tokens(docs: DataFrame, encoder: Encoder, key: str = "doc_id", fields: tuple[str, ...] = ("text",)) -> DataFrame:
    """``(key, field, section, n_chars, n_tokens, n_shared)`` for each line of each field of every row.

    Fields are joined by a line end. A section is a line with its line end; its number counts from
    0 in its field. ``n_shared`` are the tokens among ``n_tokens`` that reach into another section. A NULL or
    empty field is one section without tokens of its own. Over the sections of a document, ``n_tokens`` adds up
    to the tokens of the whole. Repeated rows repeat their results.
    """
    def run(batches):
        for batch in in_pieces(batches, fields[0], 2 << 20):
            out = []
            for i, texts in enumerate(zip(*(column_texts(batch, f) for f in fields))):
                sizes = [np.array([len(x) + 1 for x in text.split("\n")]) for text in texts]
                lines = np.concatenate(sizes)
                lines[-1] -= 1  # the last line has no line end
                sections = np.concatenate([[0], np.cumsum(lines)])
                tokens, shared = share_out(*encoder.spans("\n".join(texts)), sections)
                field = np.repeat(np.arange(len(fields)), [len(x) for x in sizes])
                number = np.concatenate([np.arange(len(x)) for x in sizes])
                out.append(np.stack([np.full(len(lines), i), field, number, lines, tokens, shared]))
            row, field, number, chars, tokens, shared = np.concatenate(out, axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(pa.array(row)), pa.array(fields).take(pa.array(field)), pa.array(number.astype(np.int32)),
                 pa.array(chars), pa.array(tokens), pa.array(shared)], [key, "field", "section", "n_chars", "n_tokens", "n_shared"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, *fields).mapInArrow(
        run, f"`{key}` {kind}, field string, section int, n_chars bigint, n_tokens bigint, n_shared bigint")
