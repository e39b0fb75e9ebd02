"""Token counts by greedy longest match, in one pass over each word's bytes.

The vocabulary is a trie. A node that spells no token has a failure link: the node reached after
the longest token at its start is cut off and the rest is read again from the root. Each link
knows how many tokens it cuts off, so a word's count is a sum over links and no piece is built.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidewell.llm.byte_bpe import read_ranks, vocabulary
from tidewell.llm.spaced_words import REMEMBERED, stretches
from tidewell.llm.storage import documents


class LongestMatch:
    """Counts the longest-match tokens of byte strings."""

    def __init__(self, tokens: list[bytes]) -> None:
        """``tokens`` must hold every single byte, so that every string can be matched."""
        self.children: list[dict[int, int]] = [{}]
        ends = set()
        for token in filter(None, tokens):
            node = 0
            for byte in token:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                node = self.children[node][byte]
            ends.add(node)
        if len(self.children[0]) < 256 or not ends.issuperset(self.children[0].values()):
            raise ValueError("the vocabulary lacks single bytes")
        self.fail, self.popped = [0] * len(self.children), [0] * len(self.children)
        level = [0]
        while level:
            below = []
            for parent in level:
                for byte, node in self.children[parent].items():
                    below.append(node)
                    if node in ends:
                        self.popped[node] = 1
                        continue
                    link, count = self.fail[parent], self.popped[parent]
                    while byte not in self.children[link]:
                        link, count = self.fail[link], count + self.popped[link]
                    self.fail[node], self.popped[node] = self.children[link][byte], count
            level = below
        self._known: dict[str, int] = {}

    def count(self, word: bytes) -> int:
        """The number of tokens when the longest one is taken again and again."""
        children, fail, popped, node, total = self.children, self.fail, self.popped, 0, 0
        for byte in word:
            while (child := children[node].get(byte)) is None:
                total += popped[node]
                node = fail[node]
            node = child
        while node:
            total += popped[node]
            node = fail[node]
        return total

    def count_text(self, text: str) -> tuple[int, int]:
        """Words between white space, and their tokens; a word is matched with a space before it."""
        words = tokens = 0
        for stretch in stretches(text):
            found = stretch.split()
            known = self._known
            new = set(found).difference(known)
            for word in new:
                known[word] = self.count(b" " + word.encode())
            words += len(found)
            tokens += sum(map(known.__getitem__, found))
            if len(known) > REMEMBERED:
                for word in new:
                    del known[word]
        return words, tokens


@functools.lru_cache(1)
def _matcher(data: bytes) -> LongestMatch:
    return LongestMatch(list(read_ranks(data)))


def count_tokens(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Count the longest-match tokens of every ``text``: ``doc_id, n_words, n_tokens``.

    A null text, an empty one or one of white space counts zero words and tokens. An empty table
    gives no rows; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _matcher(shared.value)
        for batch in batches:
            counts = [matcher.count_text(t or "") for t in batch.column("text").to_pylist()]
            words, tokens = zip(*counts) if counts else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, n_tokens long"
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Longest-match token counts of all documents."""
    return count_tokens(documents(spark, sf_dir), vocabulary())
