"""Token counts that survive edits.

A text is cut into leaves between a non-blank and a blank character, where a
pre-token always ends, so the leaves' token counts add up to the text's.  A
segment tree over the leaves holds characters and tokens of every subtree.  An
edit re-encodes only the leaves it touches, with the neighbouring leaf where it
reaches a border, and updates the sums on their paths to the root.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from kiln.llm.tokens import default_ranks, encoder

#: Least characters in a leaf; a longer run without a blank stays whole.
LEAF_CHARS = 256
_LEAF = re.compile(r"(?s).{%d,}?\S(?=[ \n])|.+" % (LEAF_CHARS - 1))

#: (start, end, new text) in characters of the text before any edit.
Edit = tuple[int, int, str]

#: Personal data that scrubbing replaces: a character that it always holds, its pattern and the text put in its place.
#: The patterns begin with a plain character class, which regular expressions search fastest.
PERSONAL_DATA = [
    ("@", re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+"), "<email>"),
    (".", re.compile(r"[0-9](?<![0-9.][0-9])[0-9]{0,2}(?:\.[0-9]{1,3}){3}(?![0-9])"), "<address>"),
    ("(", re.compile(r"\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}"), "<phone>"),
]


class TokenTree:
    """A text with the token counts of its parts, kept up to date over edits."""

    def __init__(self, text: str, count: Callable[[str], int]):
        self._count = count
        #: Characters encoded again because of edits.
        self.encoded_again = 0
        leaves = _LEAF.findall(text)
        self._build(leaves, [count(leaf) for leaf in leaves])

    def _build(self, leaves: list[str], tokens: list[int]) -> None:
        self._leaves = leaves
        self._base = 1 << max(len(leaves) - 1, 0).bit_length()
        room = [0] * (self._base - len(leaves))
        self._chars = [0] * self._base + [len(leaf) for leaf in leaves] + room
        self._tokens = [0] * self._base + tokens + room
        for node in range(self._base - 1, 0, -1):
            self._sum(node)

    @property
    def tokens(self) -> int:
        return self._tokens[1]

    @property
    def text(self) -> str:
        return "".join(self._leaves)

    def _sum(self, node: int) -> None:
        self._chars[node] = self._chars[2 * node] + self._chars[2 * node + 1]
        self._tokens[node] = self._tokens[2 * node] + self._tokens[2 * node + 1]

    def _leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and the characters before it."""
        node, before = 1, 0
        while node < self._base:
            node *= 2
            if char >= before + self._chars[node]:
                before += self._chars[node]
                node += 1
        return min(node - self._base, len(self._leaves) - 1), before

    def replace(self, start: int, end: int, new: str) -> None:
        """Replace the characters from ``start`` to ``end`` by ``new``."""
        if not self._chars[1]:
            leaves = _LEAF.findall(new)
            self._build(leaves, [self._count(leaf) for leaf in leaves])
            self.encoded_again += len(new)
            return
        # One kept character on either side keeps the outer borders valid.
        first, before = self._leaf_at(max(start - 1, 0))
        last, _ = self._leaf_at(min(end, self._chars[1] - 1))
        old = "".join(self._leaves[first : last + 1])
        parts = _LEAF.findall(old[: start - before] + new + old[end - before :])
        room = last - first + 1
        if len(parts) > room:  # a leaf has grown enough to be parted: sums are built anew, other leaves are not encoded
            known = self._tokens[self._base : self._base + len(self._leaves)]
            self.encoded_again += sum(map(len, parts))
            self._build(
                self._leaves[:first] + parts + self._leaves[last + 1 :],
                known[:first] + [self._count(part) for part in parts] + known[last + 1 :],
            )
            return
        parts += [""] * (room - len(parts))
        changed = set()
        for k, part in enumerate(parts, first):
            self._leaves[k] = part
            self._chars[self._base + k] = len(part)
            self._tokens[self._base + k] = self._count(part) if part else 0
            self.encoded_again += len(part)
            changed.add((self._base + k) // 2)
        while changed and max(changed):
            for node in changed:
                self._sum(node)
            changed = {node // 2 for node in changed} - {0}

    def apply(self, edits: Iterable[Edit]) -> None:
        """Apply edits that do not overlap; their positions refer to the text before all of them."""
        for start, end, new in sorted(edits, reverse=True):
            self.replace(start, end, new)


def personal_data_edits(text: str) -> list[Edit]:
    """Replacements of e-mail addresses, network addresses and telephone numbers; earlier kinds win overlaps."""
    edits: list[Edit] = []
    for sign, pattern, new in PERSONAL_DATA:
        for found in pattern.finditer(text) if sign in text else ():
            if all(found.end() <= a or found.start() >= b for a, b, _ in edits):
                edits.append((*found.span(), new))
    return edits


def recount_tokens(
    docs: DataFrame, edits: Callable[[str], list[Edit]] = personal_data_edits, ranks_path: str | None = None
) -> DataFrame:
    """Token counts of all ``docs`` (``doc_id``, ``text``) before and after ``edits``.

    Returns ``doc_id``, ``n_tokens``, ``n_edits``, ``n_tokens_after``,
    ``n_chars`` and ``chars_encoded_again``.  Null and empty texts have 0 tokens;
    repeated rows are counted each.
    """
    ranks = ranks_path or default_ranks()

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks).encode_ordinary
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py() or ""
                tree = TokenTree(text, lambda part: len(encode(part)))
                before, found = tree.tokens, edits(text)
                tree.apply(found)
                rows.append((before, len(found), tree.tokens, len(text), tree.encoded_again))
            columns = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns)],
                names=["doc_id", "n_tokens", "n_edits", "n_tokens_after", "n_chars", "chars_encoded_again"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        recount,
        "doc_id long, n_tokens long, n_edits long, n_tokens_after long, n_chars long, chars_encoded_again long",
    )
