"""Token counts of a unigram tokenizer, without building the tokens.

A text is cut at spaces into words. In each word an Aho-Corasick automaton
finds all vocabulary pieces, and one pass from left to right keeps, for every
position, the best score of a segmentation that ends there and its number of
pieces. Ties go as in the `tokenizers` library: the piece that starts first
wins unless a later one scores strictly higher.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from prosaic.sources.tables import read_table

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
#: Words whose counts a task remembers; beyond that it forgets them all and goes on.
REMEMBERED_WORDS = 300_000


def zipf_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """The pieces of a sentencepiece model with log-probabilities by Zipf's law.

    Merge-based models rank their pieces but hold no probabilities; the piece
    of rank r gets log(1 / r) less the log of the normalising sum. Piece 0 is
    the unknown piece. Control and byte pieces keep their places.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    n = model.get_piece_size()
    whole = math.log(sum(1 / r for r in range(1, n + 1)))
    return [(model.id_to_piece(i), -math.log(i + 1) - whole) for i in range(n)]


class PieceCounter:
    """Counts the pieces of the best segmentation under a unigram vocabulary with byte fallback."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        import ahocorasick

        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Pieces of one word; a character that no piece covers counts as its UTF-8 bytes."""
        n = len(word)
        best, count = [0.0] * (n + 1), [0] * (n + 1)
        matches = self.pieces.iter(word)
        end, found = next(matches, (n, None))
        for i in range(n):
            top, pieces, single = None, 0, False
            while end == i:  # longest piece first, so the earliest start
                length, score = found
                at = i + 1 - length
                score += best[at]
                single |= length == 1
                if top is None or score > top:
                    top, pieces = score, count[at] + 1
                end, found = next(matches, (n, None))
            if not single:
                score = self.unknown + best[i]
                if top is None or score > top:
                    top, pieces = score, count[i] + len(word[i].encode())
            best[i + 1], count[i + 1] = top, pieces
        return count[n]

    def text(self, text: str) -> int:
        """Pieces of a text: each word with the space before it; the start counts as one."""
        words = text.replace(SPACE, " ").split(" ")
        if len(words) > 1 and not words[0]:
            words = words[1:]
        elif not text:
            return 0
        known, total = self.known, 0
        for word in words:
            n = known.get(word)
            if n is None:
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                n = known[word] = self.word(SPACE + word)
            total += n
        return total


def _counted(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    counter = PieceCounter(vocabulary.value)
    for batch in batches:
        texts = batch.column("text")
        counts = [counter.text(x.as_py()) if x.is_valid else 0 for x in texts]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64())],
                                         names=["doc_id", "n_tokens"])


def token_counts(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """``(doc_id, n_tokens)`` for every row of ``docs``; a null or empty text has 0 tokens.

    ``vocabulary`` lists pieces and log-probabilities.
    It is broadcast; its size is that of a tokenizer, whatever the corpus.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return docs.select("doc_id", "text").mapInArrow(partial(_counted, vocabulary=shared), "doc_id long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every document; the vocabulary file defaults to piece_bpe_32k.model in TOKENIZER_DIR."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(read_table(spark, folder, "documents"), zipf_vocabulary(model_file))
