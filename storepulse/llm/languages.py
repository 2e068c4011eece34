"""The language of texts, from unigram models of word pieces.

Each language gives every piece of one fixed vocabulary a probability. A word
can be cut into pieces in many ways; its probability is the sum over all of
them, which a forward pass along its letters finds. Pieces never cross words,
so a text's probability is the product of its words'. The models are learned
by expectation maximisation on the words of all training texts: the expected
number of times that a piece is used, over all ways to cut each word, gives its
next probability.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.tables import saved, with_package

WORD = re.compile(r"[^\W\d_]+")
START = "▁"  # how the vocabulary marks the start of a word
MAX_LETTERS = 63  # longer words are cut there, so that no probability leaves the range of doubles
LETTER_SCALE = 2.0**12  # each letter's probability is raised by it for the same reason
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
BLOCK_LETTERS = 1 << 17  # letters of words that are cut at once
ROUNDS = 3
SMOOTHING = 0.1
HELD_WORDS = 1 << 19  # words counted or scored before a task starts afresh with them


class Pieces:
    """A vocabulary of word pieces, known by hashes; the number after the last stands for letters without a piece."""

    def __init__(self, names: list[str]):
        wanted = sorted(name for name in set(names) if WORD.fullmatch(name.removeprefix(START) or "a") and name == name.lower())
        self.longest = max(map(len, wanted), default=1)
        self.unknown, self.none = len(wanted), len(wanted) + 1
        hashes = np.zeros(len(wanted), np.uint64)
        for places, letters in _by_length(wanted):
            for i in range(letters.shape[1]):
                hashes[places] = hashes[places] * HASH_FACTOR + letters[:, i]
        self.index = pd.Index(hashes)

    def lattices(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Words of one length, a bounded number at a time: their places in ``words``, and the piece that each span is.

        Element (word, e, s) is the number of the piece that ends after letter
        e and has s + 1 letters; the mark of a word's start is its letter 0.
        """
        for places, letters in _by_length([START + word for word in words]):
            length = letters.shape[1]
            numbers = np.full((len(places), length, min(length, self.longest)), self.none, np.int32)
            hashes = np.zeros(letters.shape, np.uint64)
            for size in range(1, numbers.shape[2] + 1):
                hashes = hashes[:, : length - size + 1] * HASH_FACTOR + letters[:, size - 1 :]
                found = self.index.get_indexer(hashes.ravel()).reshape(hashes.shape)
                numbers[:, size - 1 :, size - 1] = np.where(found < 0, self.unknown if size == 1 else self.none, found)
            yield places, numbers


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words of one length, a bounded number at a time, and the code points of their letters."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(sizes):
        every = np.flatnonzero(sizes == length)
        for places in np.array_split(every, 1 + len(every) * length // BLOCK_LETTERS):
            yield places, np.array([words[i] for i in places], f"U{length}").view(np.uint32).reshape(-1, length).astype(np.uint64)


class LanguageModels(NamedTuple):
    """Languages, the log probability of each, and the probability of each piece by language."""

    names: list[str]
    prior: np.ndarray
    pieces: np.ndarray


def vocabulary(model: bytes) -> list[str]:
    """The pieces of a SentencePiece model, from its file's content."""
    import sentencepiece

    read = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [read.id_to_piece(i) for i in range(read.vocab_size()) if not (read.is_byte(i) or read.is_control(i) or read.is_unknown(i))]


def words_of(text: str | None) -> list[str]:
    """Runs of letters of a whole text in lower case, cut after every ``MAX_LETTERS``."""
    words = WORD.findall((text or "").lower())
    if max(map(len, words), default=0) > MAX_LETTERS:
        words = [word[i : i + MAX_LETTERS] for word in words for i in range(0, len(word), MAX_LETTERS)]
    return words


def _ways(chances: np.ndarray) -> np.ndarray:
    """Summed probabilities of all ways to cut the first letters of each word, for every number of them.

    ``chances`` holds each span's piece probability, laid out like the numbers
    of :meth:`Pieces.lattices`.
    """
    n, length, longest = chances.shape[:3]
    sums = np.zeros((n, length + 1, *chances.shape[3:]))
    sums[:, 0] = 1
    for end in range(1, length + 1):
        sizes = min(end, longest)
        sums[:, end] = (sums[:, end - sizes : end][:, ::-1] * chances[:, end - 1, :sizes]).sum(axis=1)
    return sums


def _letter_scale(numbers: np.ndarray) -> np.ndarray:
    return LETTER_SCALE ** np.arange(1, numbers.shape[2] + 1)


def word_scores(words: list[str], vocabulary: Pieces, pieces: np.ndarray) -> np.ndarray:
    """The log probability of each word (rows) in each language, summed over all ways to cut it."""
    scores = np.zeros((len(words), pieces.shape[1]))
    for places, numbers in vocabulary.lattices(words):
        for i in range(pieces.shape[1]):
            total = _ways(pieces[:, i][numbers] * _letter_scale(numbers))[:, -1]
            scores[places, i] = np.log(total) - numbers.shape[1] * np.log(LETTER_SCALE)
    return scores


def expected_pieces(words: list[str], times: np.ndarray, vocabulary: Pieces, pieces: np.ndarray) -> np.ndarray:
    """How often each piece is expected in ``words``, each found ``times`` times, given one language's probabilities."""
    counts = np.zeros(len(pieces))
    for places, numbers in vocabulary.lattices(words):
        length, longest = numbers.shape[1:]
        end, size = np.indices((length, longest)) + 1
        inside = size <= end
        end, size = end[inside], size[inside]
        chances = pieces[numbers] * _letter_scale(numbers)
        turned = np.zeros_like(chances)  # the same spans, read from the word's end
        turned[:, length - end + size - 1, size - 1] = chances[:, end - 1, size - 1]
        before, after = _ways(chances), _ways(turned)
        share = before[:, end - size] * chances[:, end - 1, size - 1] * after[:, length - end] / before[:, -1:]
        counts += np.bincount(numbers[:, end - 1, size - 1].ravel(), (share * times[places, None]).ravel(), len(counts))
    return counts


def language_models(texts: DataFrame, names: list[str]) -> LanguageModels:
    """Models of every language of ``texts`` (text, lang), over the pieces in ``names``.

    All words of all texts count; rows without a language are left out, and
    texts without letters add to their language's share only. What reaches the
    driver is a row for each language and piece.
    """
    vocabulary = Pieces(names)
    texts = texts.select("text", "lang").where("lang IS NOT NULL")
    shares = texts.groupBy("lang").agg(F.count("*").alias("n")).orderBy("lang").toArrow()
    languages, share = shares["lang"].to_pylist(), shares["n"].to_numpy().astype(float)
    pieces = np.ones((vocabulary.none + 1, len(languages)))
    pieces[-1] = 0
    words = saved(_word_counts(texts), "language-words")
    for _ in range(ROUNDS):
        pieces = pieces / pieces.sum(axis=0) if len(languages) else pieces
        found = _expected(words, languages, vocabulary, pieces).toArrow()
        pieces = np.full(pieces.shape, SMOOTHING)
        pieces[found["piece"].to_numpy(), found["language"].to_numpy()] += found["n"].to_numpy()
        pieces[-1] = 0
    return LanguageModels(languages, np.log(share / share.sum()) if len(share) else share, pieces / pieces.sum(axis=0))


def _word_counts(texts: DataFrame) -> DataFrame:
    """(lang, word, n): how often each word occurs in the texts of each language."""

    def count(batches):
        held: defaultdict[str, Counter[str]] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                held[lang].update(words_of(text))
                if len(held[lang]) > HELD_WORDS:
                    yield rows(lang, held.pop(lang))
        for lang, words in held.items():
            yield rows(lang, words)

    def rows(lang, words):
        return pa.RecordBatch.from_pydict({"lang": [lang] * len(words), "word": list(words), "n": list(words.values())})

    return with_package(texts).mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _expected(words: DataFrame, languages: list[str], vocabulary: Pieces, pieces: np.ndarray) -> DataFrame:
    """(language, piece, n): expected piece counts; each task adds up its own words first."""
    shared = words.sparkSession.sparkContext.broadcast((languages, vocabulary, pieces))

    def expect(batches):
        languages, vocabulary, pieces = shared.value
        counts = np.zeros(pieces.shape)
        for batch in batches:
            langs, every, times = np.array(batch["lang"].to_pylist(), object), batch["word"].to_pylist(), batch["n"].to_numpy()
            for i, name in enumerate(languages):
                chosen = np.flatnonzero(langs == name)
                if len(chosen):
                    counts[:, i] += expected_pieces([every[j] for j in chosen], times[chosen], vocabulary, pieces[:, i])
        piece, language = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"language": language, "piece": piece, "n": counts[piece, language]})

    found = with_package(words).mapInArrow(expect, "language long, piece long, n double")
    return found.groupBy("language", "piece").agg(F.sum("n").alias("n"))


def text_languages(docs: DataFrame, models: LanguageModels, names: list[str]) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text).

    ``lang_pred`` is the likeliest language and ``score`` its probability
    among all; ties go to the name that comes first. Texts that are null or
    hold no letter, and all texts if no language is known, are ``und`` with
    score 0. Repeated rows are kept, other columns aren't read.
    """
    shared = docs.sparkSession.sparkContext.broadcast((models, Pieces(names)))

    def label(batches):
        models, vocabulary = shared.value
        numbers: dict[str, int] = {}
        known = np.zeros((0, len(models.names)))
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                texts = [words_of(text) for text in part["text"].to_pylist()]
                if len(numbers) > HELD_WORDS:
                    numbers, known = {}, known[:0]
                new = list({word: None for words in texts for word in words if word not in numbers})
                numbers.update(zip(new, range(len(numbers), len(numbers) + len(new))))
                known = np.concatenate([known, word_scores(new, vocabulary, models.pieces)])
                total = np.array([known[[numbers[w] for w in words]].sum(axis=0) for words in texts]) + models.prior
                judged = np.array([bool(words) and bool(models.names) for words in texts])
                best, score = ["und"] * len(texts), np.zeros(len(texts))
                if judged.any():
                    top = total.argmax(axis=1)
                    score = np.where(judged, 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1), 0)
                    best = [models.names[i] if ok else "und" for i, ok in zip(top, judged)]
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "lang_pred": best, "score": score})

    return with_package(docs.select("doc_id", "text")).mapInArrow(label, "doc_id long, lang_pred string, score double")
