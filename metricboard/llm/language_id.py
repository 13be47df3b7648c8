"""Language of texts by unigram models over the pieces of a fixed public vocabulary.

In each language, every piece has a probability. A word can be cut into pieces in
many ways, and its probability in a language is the sum over all of them; a forward
algorithm adds it up from left to right. The words of a text are independent, so
the text's score in a language is the product of its words' probabilities.

Piece probabilities are learned by expectation maximization: each pass shares the
training words out over all their cuts and counts the pieces.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F

from metricboard.llm.tables import limit_batches, read_table
from metricboard.llm.training_rows import in_fold
from metricboard.session import materialize

PIECES_FILE = "piece_bpe_32k.model"
#: Training documents of each language, about; all its documents count for how common it is.
SAMPLE_DOCUMENTS = 1000
PASSES = 3
#: Pieces of all languages together that are added to those counted in one, so that none has probability 0.
SMOOTHING = 200.0
UNKNOWN = "und"

#: Longer words are cut after so many characters. This also keeps probabilities above the least double.
PART_CHARACTERS = 24
#: Words whose scores a task remembers; the memory is emptied when it is full.
REMEMBERED_WORDS = 400_000
#: About how many numbers the forward table of one block of words holds.
BLOCK_NUMBERS = 4_000_000

#: Number of the piece that stands for any single character that is none; the others follow.
_ODD_CHARACTER = 0
_DRAWS = 1_000_003
_words = regex.compile(r"\p{L}[\p{L}\p{M}]*").findall


def read_pieces(path: str) -> list[str]:
    """Pieces of a vocabulary file, without its control, byte and unused ones."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(k) for k in range(len(model))
            if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))]


def default_pieces_path() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)


def parts(word: str) -> list[str]:
    """A word with the mark of its start, in parts of bounded length."""
    marked = "▁" + word
    return [marked[k : k + PART_CHARACTERS] for k in range(0, len(marked), PART_CHARACTERS)]


class Cuts:
    """All pieces in a list of texts, which are laid end to end with one place between them.

    `steps` holds (start, stop, pieces) for pieces that end equally far into their
    text and are equally long, so each text has one of them at most.
    """

    def __init__(self, texts: list[str], finder: ahocorasick.Automaton) -> None:
        joined = "\n".join([*texts, ""])
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.stops = np.cumsum(lengths + 1) - 1
        self.starts = self.stops - lengths
        found = np.fromiter(finder.iter(joined), [("last", np.int64), ("piece", np.int64)])
        piece, length = found["piece"] // PART_CHARACTERS, found["piece"] % PART_CHARACTERS + 1
        odd = np.ones(len(joined), bool)
        odd[found["last"][length == 1]] = odd[self.stops] = False
        odd = np.flatnonzero(odd)
        stop = np.concatenate([found["last"], odd]) + 1
        length = np.concatenate([length, np.ones(len(odd), np.int64)])
        piece = np.concatenate([piece, np.full(len(odd), _ODD_CHARACTER)])
        step = (stop - np.repeat(self.starts, lengths + 1)[stop - 1]) * PART_CHARACTERS + length
        order = np.argsort(step, kind="stable")
        bounds = np.flatnonzero(np.diff(step[order])) + 1
        self.steps = [(stop[k] - length[k], stop[k], piece[k]) for k in np.split(order, bounds)]

    def forward(self, weight: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        """Summed probability of all ways from the start of a text to each place; `weight` takes (pieces, places)."""
        reached = np.zeros((self.stops[-1] + 1, *weight(np.zeros(1, np.int64), self.starts[:1]).shape[1:]))
        reached[self.starts] = 1
        for start, stop, piece in self.steps:
            reached[stop] += reached[start] * weight(piece, start)
        return reached


@dataclass
class LanguageModel:
    """`probability[piece, language]`, and the share of documents in each language. Piece 0 is any other character."""

    languages: list[str]
    shares: np.ndarray
    pieces: list[str]
    probability: np.ndarray

    def finder(self) -> ahocorasick.Automaton:
        """Finds all pieces in a text, with their number and length as one value."""
        finder = ahocorasick.Automaton()
        for number, piece in enumerate(self.pieces, 1):
            if len(piece) <= PART_CHARACTERS:
                finder.add_word(piece, number * PART_CHARACTERS + len(piece) - 1)
        finder.make_automaton()
        return finder

    def word_scores(self, words: list[str], finder: ahocorasick.Automaton) -> np.ndarray:
        """Log probability of each word in each language."""
        scores = np.zeros((len(words), len(self.languages)))
        size = max(1, BLOCK_NUMBERS // PART_CHARACTERS // len(self.languages))
        owned = [(k, part) for k, word in enumerate(words) for part in parts(word)]
        for first in range(0, len(owned), size):
            owners, texts = zip(*owned[first : first + size], strict=True)
            cuts = Cuts(texts, finder)
            np.add.at(scores, list(owners), np.log(cuts.forward(lambda piece, _: self.probability[piece])[cuts.stops]))
        return scores


def _counted_words(languages: list[str]):
    """(language, text, n) of the word parts in each batch."""
    number = {name: k for k, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for word, n in Counter(_words((text.as_py() or "").lower())).items():
                    for part in parts(word):
                        seen[number[language], part] += n
            keys = list(seen)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in keys], pa.int32()), pa.array([t for _, t in keys], pa.string()),
                 pa.array(list(seen.values()), pa.int64())], ["language", "part", "n"])
    return count


def _expected_pieces(model):
    """Expected number of uses of each piece in each language, for the words of a task."""
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: LanguageModel = model.value
        used, finder = np.zeros(known.probability.size), known.finder()
        for batch in batches:
            if not batch.num_rows:
                continue
            language, texts, n = batch.column(0).to_numpy(), batch.column(1).to_pylist(), batch.column(2).to_numpy()
            cuts = Cuts(texts, finder)
            spoken = np.repeat(language, cuts.stops - cuts.starts + 1)
            weight = lambda piece, place: known.probability[piece, spoken[place]]
            reached = cuts.forward(weight)
            rest = np.zeros_like(reached)  # summed probability of all ways from a place to the end
            rest[cuts.stops] = n / reached[cuts.stops]
            for start, stop, piece in reversed(cuts.steps):
                ahead = weight(piece, start) * rest[stop]
                rest[start] += ahead
                np.add.at(used, piece * len(known.languages) + spoken[start], reached[start] * ahead)
        at = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(used[at], pa.float64())], ["at", "used"])
    return expect


def _smoothed(used: np.ndarray) -> np.ndarray:
    """Probabilities from counts; a piece that a language lacks gets a share of what all languages make of it."""
    together = used.sum(1, keepdims=True) + 0.1
    out = used + SMOOTHING * together / together.sum()
    return out / out.sum(0)


def fit_languages(documents: DataFrame, pieces_path: str, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", sample_documents: int = SAMPLE_DOCUMENTS, passes: int = PASSES) -> LanguageModel:
    """Learn from documents with a language.

    About `sample_documents` ids of each language, picked by a hash, give the
    piece probabilities. Rows without a language teach nothing. With no labelled
    row at all, the model knows no language. The model holds one number for each
    piece and language, whatever the size of the table.
    """
    known = documents.where(F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    counts = sorted(known.groupBy("lang").count().collect())
    languages, shares = [r["lang"] for r in counts], np.array([r["count"] for r in counts], float)
    pieces = read_pieces(pieces_path)
    model = LanguageModel(languages, shares / max(shares.sum(), 1), pieces, np.empty((len(pieces) + 1, len(languages))))
    if not languages:
        return model
    taken = documents.sparkSession.createDataFrame(
        [(r["lang"], sample_documents / r["count"]) for r in counts], "lang string, taken double")
    drawn = F.pmod(F.xxhash64("id"), F.lit(_DRAWS)) / _DRAWS < F.col("taken")
    sample = limit_batches(known.join(F.broadcast(taken), "lang").where(drawn).select("lang", "text"))
    words = materialize(sample.mapInArrow(_counted_words(languages), "language int, part string, n long")
                        .groupBy("language", "part").agg(F.sum("n").alias("n")))
    model.probability = _smoothed(np.zeros_like(model.probability))
    for _ in range(passes):
        shared = documents.sparkSession.sparkContext.broadcast(model)
        used = np.zeros(model.probability.size)
        for row in words.mapInArrow(_expected_pieces(shared), "at long, used double").groupBy("at").agg(F.sum("used")).collect():
            used[row[0]] = row[1]
        model.probability = _smoothed(used.reshape(model.probability.shape))
        shared.unpersist()
    return model


def identify_languages(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(`id_col`, lang_pred, score): the likeliest language of each text and its probability.

    One row for each input row. A null text, a text without a letter, and every
    text if the model knows no language, gives `und` with score 0. Equally likely
    languages go to the first by name. Other columns of the input aren't read.
    """
    source = limit_batches(documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: LanguageModel = shared.value
        finder, places = known.finder(), {}
        table = np.empty((0, len(known.languages)))
        for batch in batches:
            texts = [_words((t.as_py() or "").lower()) if known.languages else [] for t in batch.column("text")]
            if len(places) > REMEMBERED_WORDS:
                places, table = {}, table[:0]
            new = list({word: None for words in texts for word in words if word not in places})
            places.update(zip(new, range(len(places), len(places) + len(new)), strict=True))
            table = np.concatenate([table, known.word_scores(new, finder)]) if new else table
            names, scores = [], []
            for words in texts:
                if not words:
                    names.append(UNKNOWN), scores.append(0.0)
                    continue
                total = np.log(known.shares) + table[np.fromiter(map(places.__getitem__, words), np.int64, len(words))].sum(0)
                best = int(total.argmax())
                names.append(known.languages[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(identify, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest is `held_out`."""
    documents, held_out = read_table(spark, location, "documents"), in_fold("doc_id", 4, 2)
    model = fit_languages(documents.where(~held_out), default_pieces_path())
    return identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
