"""Token counts of documents under a unigram tokenizer.

A unigram tokenizer splits a word into the pieces whose scores add up to the most. Many words start
alike, and the best split of a prefix doesn't depend on what follows. So the distinct words are gone
through as a trie, depth first: scores are computed once for each shared prefix and kept on a stack
along the current path. What stays is the token count at the end of each word.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

# Put before each word, as the vocabulary does.
WORD_START = "▁"


def unigram_scores(model_file: str) -> dict[str, float]:
    """Log-probabilities of a vocabulary's pieces, up to a constant. The file ranks pieces but has no
    probabilities, so these follow Zipf's law: the inverse of the rank."""
    model = SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return {piece: -math.log(rank) for rank, piece in enumerate(pieces, 1)}


class WordCounts:
    """Tokens of each word under `scores`. A character that no piece covers counts as its UTF-8 bytes.
    Of equally good splits the one with fewest tokens counts."""

    def __init__(self, scores: dict[str, float], most_words: int = 400_000):
        self.scores, self.most_words = scores, most_words
        self.byte = -math.log(len(scores)) - 10
        lengths: dict[str, set[int]] = {}
        for piece in scores:
            lengths.setdefault(piece[-1], set()).add(len(piece))
        self.lengths = {end: sorted(found) for end, found in lengths.items()}
        self.known: dict[bytes, int] = {}

    def add(self, words: Iterable[bytes]) -> None:
        scores, lengths = self.scores, self.lengths
        path, best = "", [(0.0, 0)]  # score and minus the tokens of each prefix of the path
        for word in sorted(words):
            text = WORD_START + word.decode()
            shared = len(os.path.commonprefix((path, text)))
            del best[shared + 1:]
            for end in range(shared + 1, len(text) + 1):
                last = text[end - 1]
                size = len(last.encode())
                before = best[end - 1]
                top = (before[0] + size * self.byte, before[1] - size)
                for length in lengths.get(last, ()):
                    if length > end:
                        break
                    score = scores.get(text[end - length:end])
                    if score is not None:
                        before = best[end - length]
                        top = max(top, (before[0] + score, before[1] - 1))
                best.append(top)
            path = text
            self.known[word] = -best[-1][1]

    def count(self, texts: list[str | None]) -> list[int]:
        split = [(text or "").encode().split() for text in texts]
        if len(self.known) > self.most_words:  # start anew, which bounds the memory
            self.known.clear()
        self.add(set().union(*split) - self.known.keys())
        return [sum(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def _word_counts(model_file: str) -> WordCounts:
    return WordCounts(unigram_scores(model_file))


def _count(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    table = _word_counts(model_file)
    for batch in batches:
        texts = batch.column("text").to_pylist()
        counts = [n for i in range(0, len(texts), 500) for n in table.count(texts[i:i + 500])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Tokens of each whole text: one row per row of `docs` with doc_id and n_tokens.

    Words lie between ASCII white space, which makes no tokens itself. NULL and empty texts have 0.
    Repeated rows are counted alike; an empty table gives no rows; other columns are ignored.
    """
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(partial(_count, model_file=model_file), "doc_id long, n_tokens long"))
