"""Token counts of whole texts under a unigram tokenizer, without making the tokens.

The tokenizer picks the split of a word into vocabulary pieces with the largest sum of
scores. An Aho-Corasick automaton finds all pieces in one pass, and a table over the
positions carries the best sum and how many pieces it has. Ties are settled as the
tokenizer does: the piece that begins first wins. A character that no piece covers
alone costs UNKNOWN_PENALTY below the lowest score and gives one token per UTF-8 byte.

A space becomes part of the word that follows, so words are independent, and each
distinct word of a task is split once.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from feedkit.llm.tables import short_batches
from feedkit.llm.words import Lexicon, Splitter, pieces, text_bytes

UNKNOWN_PENALTY = 10.0
WORD_START = "▁"
BETWEEN = "\0"  # between words while they are counted; in no piece
BLANK = np.arange(256) == 32
MAX_WORDS = 2_000_000


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model, in the order of their ids."""
    model = SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class PieceCounter:
    def __init__(self, scored: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in scored:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece, _ in scored if len(piece) == 1}
        self.unknown = min(score for _, score in scored) - UNKNOWN_PENALTY

    def count(self, words: list[str]) -> list[int]:
        """The number of tokens of each word, which follows a space or begins the text."""
        text = BETWEEN.join(WORD_START + w.replace(BETWEEN, "\1") for w in words) + BETWEEN
        best, count = [float("-inf")] * (len(text) + 1), [0] * (len(text) + 1)
        best[0] = 0.0
        done, out = 1, []

        def settle(first: int, end: int) -> None:
            """No more pieces end at these positions."""
            for at in range(first, end):
                letter = text[at - 1]
                if letter == BETWEEN:
                    out.append(count[at - 1])
                    best[at], count[at] = 0.0, 0
                elif letter not in self.single and best[at - 1] + self.unknown > best[at]:
                    best[at], count[at] = best[at - 1] + self.unknown, count[at - 1] + len(letter.encode())

        for last, (length, score) in self.automaton.iter(text):  # longest first at each position
            end = last + 1
            if end != done:
                settle(done, end)
                done = end
            total = best[end - length] + score
            if total > best[end]:
                best[end], count[end] = total, count[end - length] + 1
        settle(done, len(text) + 1)
        return out


@short_batches
def count_tokens(docs: DataFrame, scored: list[tuple[str, float]]) -> DataFrame:
    """(doc_id, n_tokens) per row of ``docs`` (doc_id, text); null and empty texts have
    none. ``scored`` is the vocabulary, a few MB at most, and is broadcast."""
    spark: SparkSession = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(scored)
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("n_tokens", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, splitter = PieceCounter(vocabulary.value), Splitter(lower=False, space=BLANK)
        blank = counter.count([""])[0]
        lexicon, counts = Lexicon(), np.empty(0, dtype=np.int64)
        for piece in pieces(batches):
            if len(counts) > MAX_WORDS:
                lexicon, counts = Lexicon(), counts[:0]
            words = splitter.split(piece.column("text"))
            number, new = lexicon.look_up(words)
            counts = np.concatenate((counts, np.array(counter.count(new) if new else [], dtype=np.int64)))
            before = np.concatenate(([0], np.cumsum(counts[number])))[words.first]
            data, offsets = text_bytes(piece.column("text"))
            spaces = np.diff(np.concatenate(([0], np.cumsum(data == 32)))[offsets])
            filled = np.diff(offsets) > 0
            starts = np.zeros(len(filled), dtype=np.int64)  # a text without a leading space gets one
            starts[filled] = data[offsets[:-1][filled]] != 32
            alone = spaces + starts - np.diff(words.first)  # spaces that no word follows
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(np.diff(before) + blank * alone)], names=schema.names)

    # The tokenizer writes a space as WORD_START, so that character in a text is one too.
    return docs.select("doc_id", F.translate("text", WORD_START, " ").alias("text")).mapInArrow(run, schema)
