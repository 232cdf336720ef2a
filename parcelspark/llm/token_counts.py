"""Token counts that follow edits without encoding the whole text again."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.bpe import Encoder, shared_encoder

EDITS = "array<struct<start:int,end:int,replacement:string>>"
#: The leaves of a text's tree: how many characters and tokens each segment has.
SEGMENTS = "struct<chars:array<int>,tokens:array<int>>"

#: Characters of a segment at least, but for the last one of a text.
SEGMENT = 200


def segments(text: str) -> list[str]:
    """Cuts ``text`` before spaces that follow another character than white space, which no token crosses."""
    found, start = [], 0
    while (at := text.find(" ", start + SEGMENT)) > 0:
        while at > 0 and text[at - 1].isspace():
            at = text.find(" ", at + 1)
        if at < 0:
            break
        found.append(text[start:at])
        start = at
    return [*found, text[start:]]


class CountTree:
    """The segments of a text under a tree of sums: characters and tokens of each half, down to single segments.

    An edit joins the segments it touches into one leaf, so the tree keeps its shape.  With ``known``, the characters
    and tokens of each segment, nothing is encoded; it is passed over if it has another length than ``text``.
    """

    def __init__(self, text: str, encoder: Encoder, known: tuple[np.ndarray, np.ndarray] | None = None):
        self.encoder = encoder
        self.encoded = 0  # characters encoded again because of edits
        if known and len(known[0]) == len(known[1]) > 0 and known[0].sum() == len(text):
            ends = np.cumsum(known[0])
            self.leaves = [text[end - size : end] for end, size in zip(ends.tolist(), known[0].tolist())]
            tokens = known[1]
        else:
            self.leaves = segments(text)
            tokens = (len(encoder.encode(segment)) // 4 for segment in self.leaves)
        self.width = 1 << (len(self.leaves) - 1).bit_length()
        self.chars = self._sums(map(len, self.leaves))
        self.tokens = self._sums(tokens)

    def _sums(self, of_leaves: Iterable[int]) -> np.ndarray:
        width = self.width
        sums = np.zeros(2 * width, dtype=np.int64)
        sums[width : width + len(self.leaves)] = np.fromiter(of_leaves, np.int64, len(self.leaves))
        while width > 1:
            sums[width // 2 : width] = sums[width : 2 * width : 2] + sums[width + 1 : 2 * width : 2]
            width //= 2
        return sums

    @property
    def total(self) -> int:
        return int(self.tokens[1])

    def known(self) -> tuple[np.ndarray, np.ndarray]:
        """The characters and tokens of each segment, to build the tree from again; segments without text are left out."""
        leaves = slice(self.width, self.width + len(self.leaves))
        filled = self.chars[leaves] > 0
        return self.chars[leaves][filled].astype(np.int32), self.tokens[leaves][filled].astype(np.int32)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds the character at ``position`` of a text that isn't empty, and where it starts."""
        i, start = 1, 0
        while i < self.width:
            i *= 2
            if position >= start + self.chars[i]:
                start += int(self.chars[i])
                i += 1
        return i - self.width, start

    def _put(self, leaf: int, text: str) -> None:
        self.leaves[leaf] = text
        more_chars = len(text) - self.chars[leaf + self.width]
        more_tokens = len(self.encoder.encode(text)) // 4 - self.tokens[leaf + self.width]
        i = leaf + self.width
        while i:
            self.chars[i] += more_chars
            self.tokens[i] += more_tokens
            i //= 2

    def edit(self, start: int, end: int, replacement: str) -> None:
        """Replace the characters from ``start`` to ``end``, which are clipped to the text.

        Whether tokens may cross a place depends on the characters beside it.  So beside the segments in the
        edit, only that of the character before it and that of the character after it are encoded again.
        """
        size = int(self.chars[1])
        start = min(max(start, 0), size)
        end = min(max(end, start), size)
        first, at = self._leaf_at(max(0, start - 1)) if size else (0, 0)
        last, _ = self._leaf_at(min(end, size - 1)) if size else (0, 0)
        old = "".join(self.leaves[first : last + 1])
        new = old[: start - at] + replacement + old[end - at :]
        for leaf in range(first + 1, last + 1):
            if self.leaves[leaf]:
                self._put(leaf, "")
        self._put(first, new)
        self.encoded += len(new)


def count_tokens(
    docs: DataFrame, vocabulary: bytes, text: str = "text", edits: str = "edits", segments: str | None = None
) -> DataFrame:
    """``docs`` with the token counts of each text before and after its edits, and what a next round of edits needs.

    Adds ``n_tokens``, ``n_tokens_edited``, ``n_chars_encoded`` (again, because of the edits), ``edited`` (the text after
    them) and ``segments`` (the tree of that text).  Count again with ``text="edited"`` and ``segments="segments"``, and only the places of the
    new edits are encoded.  A null tree, or one of a text with another length, is built anew.

    ``edits`` is an array of (start, end, replacement) in code points of the text as it was.  They apply from the
    last to the first, so that none moves another; one that overlaps a later one is left out, as is one with a
    null position, and a null replacement removes.  Null texts count as empty, null edits as none.  Columns that
    already have these names are replaced.
    """

    def counts(texts: pd.Series, changes: pd.Series, chars: pd.Series, tokens: pd.Series) -> pd.DataFrame:
        encoder, rows = shared_encoder(vocabulary), []
        for data, edits_of_text, *known in zip(texts, changes, chars, tokens):
            usable = all(part is not None and part.dtype.kind == "i" for part in known)  # floats stand for nulls
            tree = CountTree((data or b"").decode("utf-8", "replace"), encoder, tuple(known) if usable else None)
            before, limit = tree.total, None
            wanted = [e for e in (edits_of_text if edits_of_text is not None else []) if e is not None]
            wanted = [e for e in wanted if not pd.isna(e["start"]) and not pd.isna(e["end"])]
            for e in sorted(wanted, key=lambda e: (e["start"], e["end"]), reverse=True):
                if limit is None or e["end"] <= limit:
                    tree.edit(int(e["start"]), int(e["end"]), e["replacement"] or "")
                    limit = e["start"]
            rows.append((before, tree.total, tree.encoded, "".join(tree.leaves), *tree.known()))
        return pd.DataFrame(rows, columns=["n_tokens", "n_tokens_edited", "n_chars_encoded", "edited", "chars", "tokens"])

    known = F.col(segments).cast(SEGMENTS) if segments else F.lit(None).cast(SEGMENTS)
    udf = F.pandas_udf(
        counts, "n_tokens:long,n_tokens_edited:long,n_chars_encoded:long,edited:string,chars:array<int>,tokens:array<int>"
    )
    values = udf(F.col(text).cast("binary"), F.col(edits).cast(EDITS), known.chars, known.tokens)
    name = "_".join(["counts", *docs.columns])  # longer than any other name
    found = F.col(f"`{name.replace('`', '``')}`")
    added = {c: found[c] for c in ("n_tokens", "n_tokens_edited", "n_chars_encoded", "edited")}
    added["segments"] = F.struct(found.chars.alias("chars"), found.tokens.alias("tokens"))
    return docs.withColumn(name, values).withColumns(added).drop(name)
