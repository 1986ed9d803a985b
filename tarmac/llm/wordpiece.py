"""Token counts by greedy longest match, in time linear in the text.

Greedy word pieces take the longest vocabulary entry at each position of a word. Trying
entries one by one reads letters again and again. Here the vocabulary is a trie in which
every node also has a failure link: where to go on when the next byte doesn't fit, and
how many tokens are settled by going there. Each byte is then read once, and only counts
are added up; no piece is ever built.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tarmac.llm.common import REMEMBERED_BYTES, WORD_BYTES, byte_level_vocabulary, slices, text_or_empty


class LongestMatchCounter:
    """Counts greedy longest-match tokens of a word with a trie and failure links.

    ``step`` maps ``node * 256 + byte`` to the next node. From node ``n``, ``link[n]`` is
    the node for what is left of its string once ``settled[n]`` tokens are taken off the
    front; -1 says that greedy matching can't go on from there. The root is 0.
    """

    def __init__(self, vocabulary: list[bytes]):
        self.step: dict[int, int] = {}
        entry = [False]
        for word in vocabulary:
            node = 0
            for byte in word:
                edge = node * 256 + byte
                if edge not in self.step:
                    self.step[edge] = len(entry)
                    entry.append(False)
                node = self.step[edge]
            entry[node] = node > 0
        self.link, self.settled = [-1] * len(entry), [0] * len(entry)
        below: dict[int, list[tuple[int, int]]] = {}
        for edge, node in self.step.items():
            below.setdefault(edge // 256, []).append((edge % 256, node))
        level = [0]
        while level:
            following = []
            for parent in level:
                for byte, node in below.get(parent, ()):
                    following.append(node)
                    if entry[node]:
                        self.link[node], self.settled[node] = 0, 1
                    elif parent:
                        # What remains after the parent's tokens has to take this byte.
                        self.link[node], self.settled[node] = self._follow(
                            self.link[parent], self.settled[parent], byte
                        )
            level = following

    def _follow(self, node: int, tokens: int, byte: int) -> tuple[int, int]:
        while node >= 0:
            if (after := self.step.get(node * 256 + byte)) is not None:
                return after, tokens
            tokens += self.settled[node]
            node = self.link[node]
        return -1, 0

    def count(self, word: bytes) -> int:
        """Tokens of ``word``; 1, an unknown token, if greedy matching gets stuck."""
        node = tokens = 0
        for byte in word:
            node, tokens = self._follow(node, tokens, byte)
            if node < 0:
                return 1
        while node > 0:
            tokens += self.settled[node]
            node = self.link[node]
        return tokens if node == 0 else 1


def token_counts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Words and greedy longest-match tokens of every text: ``doc_id, n_words, n_tokens``.

    A word is white-space separated and is matched with a space before it, as entries for
    word starts are written. Empty and NULL texts have no tokens. One row per row of
    ``docs``, whatever their ids; other columns are ignored.
    """
    counter = LongestMatchCounter(list(byte_level_vocabulary(tokenizer_json)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        held = 0
        for batch in slices(batches):
            words, tokens = [], []
            for text in batch.column(1).to_pylist():
                split = text.encode().split()
                if held > REMEMBERED_BYTES:
                    known, held = {}, 0
                for word in set(split).difference(known):
                    known[word] = counter.count(b" " + word)
                    held += len(word) + WORD_BYTES
                words.append(len(split))
                tokens.append(sum(map(known.__getitem__, split)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        count, "doc_id long, n_words long, n_tokens long"
    )
