"""Token counts by greedy longest match, in time linear in the text."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfold.llm.common import Memo


class PieceCounter:
    """Trie over the pieces whose failure links jump to where matching goes on.

    When no edge fits the next byte, greedy matching has fixed some pieces
    already. Each node stores how many (``popped``) and the node of the bytes that
    are left over (``fail``), so counting never looks at a byte twice and never
    builds a piece. Pieces that begin a word start with a space.
    """

    def __init__(self, pieces: Iterable[bytes]):
        edges: dict[int, int] = {}
        whole, parent = [False], [(0, 0)]
        for piece in pieces:
            node = 0
            for byte in piece:
                if (step := node << 8 | byte) not in edges:
                    edges[step] = len(whole)
                    whole.append(False)
                    parent.append((node, byte))
                node = edges[step]
            whole[node] = node != 0
        children: dict[int, list[int]] = {}
        for node, (above, _) in enumerate(parent[1:], 1):
            children.setdefault(above, []).append(node)
        self.edges, self.fail, self.popped = edges, [-1] * len(whole), [0] * len(whole)
        queue = deque(children.get(0, []))
        while queue:
            node = queue.popleft()
            queue.extend(children.get(node, []))
            if whole[node]:
                self.fail[node], self.popped[node] = 0, 1
                continue
            above, byte = parent[node]
            rest, popped = self.fail[above], self.popped[above]
            while rest >= 0 and rest << 8 | byte not in edges:
                popped += self.popped[rest]
                rest = self.fail[rest]
            if rest >= 0:
                self.fail[node], self.popped[node] = edges[rest << 8 | byte], popped

    def count(self, word: bytes) -> int:
        """Pieces of a word; 1, an unknown token, if the vocabulary cannot spell it."""
        edges, fail, popped = self.edges, self.fail, self.popped
        node = total = 0
        for byte in b" " + word:
            while (step := edges.get(node << 8 | byte)) is None:
                total += popped[node]
                node = fail[node]
                if node < 0:
                    return 1
            node = step
        while node:
            total += popped[node]
            node = fail[node]
            if node < 0:
                return 1
        return total


@cache
def _memo(pieces: tuple[bytes, ...]) -> Memo:
    counter = PieceCounter(pieces)
    return Memo(lambda words: map(counter.count, words))


def count_pieces(docs: DataFrame, pieces: Iterable[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the words and greedy word pieces of every whole text.

    Returns one row per input row: ``id_col``, n_words and n_pieces. Words are
    separated by ASCII white space; null and blank texts have none. Other columns
    are ignored; an empty table gives an empty result. ``pieces`` is one
    tokenizer's vocabulary, whose size does not depend on the data.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(pieces))

    @F.pandas_udf("n_words long, n_pieces long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        memo = _memo(vocabulary.value)
        for texts in batches:
            counts = [memo.values_of(x.encode("utf-8", "surrogatepass").split()) for x in texts]
            yield pd.DataFrame({"n_words": [len(x) for x in counts], "n_pieces": [sum(x) for x in counts]})

    counted = docs.select(F.col(id_col), count(F.coalesce(F.col(text_col), F.lit(""))).alias("counts"))
    return counted.select(id_col, "counts.n_words", "counts.n_pieces")
