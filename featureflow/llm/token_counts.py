"""Count the pieces a unigram tokenizer makes of each text, without its ids.

An Aho-Corasick automaton over the vocabulary enumerates every piece that ends
at each character; dynamic programming carries the best score and the number
of pieces to that point. Ties are settled as unigram tokenizers do: a path is
replaced only by a strictly better one, and pieces that start earlier are seen
first. Characters outside the vocabulary cost one byte piece per byte.

Texts are cut at ASCII white space and every word begins with the word mark,
which no piece holds elsewhere, so each distinct word is solved once per task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from featureflow.llm.common import documents, tokenizer_path

MARK = "▁"
#: How far below the worst piece an unknown character scores.
UNKNOWN_PENALTY = 10.0
#: Offset of ranks in the Zipf-Mandelbrot law, as usual for words.
OFFSET = 2.7
#: Words remembered per task before the memory is started afresh.
REMEMBERED = 500_000


def vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces of a tokenizer file and their log probabilities, without control
    and byte pieces and without pieces that hold the word mark after another
    character.

    Files of merge rules only rank their pieces, by how early each was merged.
    How often a piece of a rank occurs then follows from the Zipf-Mandelbrot
    law, p ~ 1 / (rank + 2.7). Files of unigram models have probabilities.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    found = [(model.id_to_piece(i), model.get_score(i)) for i in ids
             if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
             and MARK not in model.id_to_piece(i)[1:]]
    if any(score % 1 for _, score in found):
        return found
    ranked = [piece for piece, _ in sorted(found, key=lambda x: -x[1])]
    total = math.log(sum(1 / (rank + OFFSET) for rank in range(1, len(ranked) + 1)))
    return [(piece, -math.log(rank + OFFSET) - total) for rank, piece in enumerate(ranked, 1)]


class PieceCounts(dict):
    """Pieces per word, worked out when a word is first asked for."""

    def __init__(self, pieces: list[tuple[str, float]]):
        super().__init__()
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        self.singles = {piece for piece, _ in pieces if len(piece) == 1}
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        if pieces:
            self.automaton.make_automaton()

    def __missing__(self, word: str) -> int:
        text = MARK + word
        n = len(text)
        best, count = [0.0] * (n + 1), [-1] * (n + 1)
        count[0], at = 0, 0
        matches = self.automaton.iter(text) if len(self.automaton) else ()

        def close(upto: int) -> None:
            """Offer the unknown character to every position before ``upto``."""
            nonlocal at
            while at < upto:
                char = text[at]
                if char not in self.singles:
                    score = best[at] + self.unknown
                    if count[at + 1] < 0 or score > best[at + 1]:
                        best[at + 1], count[at + 1] = score, count[at] + len(char.encode("utf-8", "surrogatepass"))
                at += 1

        for last, (length, piece_score) in matches:
            end = last + 1
            if at < last:
                close(last)
            start = end - length
            score = best[start] + piece_score
            if count[end] < 0 or score > best[end]:
                best[end], count[end] = score, count[start] + 1
        close(n)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = count[n]
        return count[n]


def count_pieces(docs: DataFrame, pieces: list[tuple[str, float]], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``<key>, n_words, n_tokens`` per row of ``docs``; null and empty texts
    have 0 of both. Repeated rows are counted each. ``pieces`` is one
    vocabulary (some ten thousand entries) and travels with the task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = PieceCounts(pieces)
        for batch in batches:
            n_words, n_tokens = [], []
            for value in batch.column(1):
                # Splitting bytes cuts at ASCII white space only.
                words = (value.as_py() or "").encode().split()
                n_words.append(len(words))
                n_tokens.append(sum(map(known.__getitem__, map(bytes.decode, words))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                names=[key, "n_words", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(count, f"`{key}` {kind}, n_words bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Pieces of every document under the 32k subword vocabulary."""
    return count_pieces(documents(spark, data_dir), vocabulary(tokenizer_path("piece_bpe_32k.model", tokenizers)))
