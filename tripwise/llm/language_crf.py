"""Language of every word in a text, by a linear-chain conditional random field.

A word's features are its letter trigrams, its first and last letters, and its entry
in a lexicon of words seen in training.  Learned transitions tie neighbouring words
together, so a short or ambiguous word follows its surroundings, while a longer
foreign passage is labelled as such.  Forward-backward gives each word's
probabilities; their sum over the letters of a text gives the text's language.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.bytetext import slices, span_hashes, word_spans

#: The label of a text without letters.
UNDETERMINED = "und"
#: Labelled texts used for training, for each language.
TEXTS_PER_LANGUAGE = 200
#: Words taken from each of them, give or take a passage, from anywhere in the text.
WORDS_PER_TEXT = 150
#: Passages of this many words at most alternate in the training sequences.
LONGEST_PASSAGE = 30
#: Hashed trigram and affix features have two to this power rows of weights.
HASH_BITS = 17
#: A word seen this often in training is in the lexicon.
LEXICON_COUNT = 3
ROUNDS = 40


@dataclass
class LanguageModel:
    languages: list[str]
    lexicon: np.ndarray
    weights: np.ndarray  # hashed features, then the lexicon's words, then a row of zeros
    transitions: np.ndarray
    first: np.ndarray


@dataclass
class Words:
    """Features of the words of some texts: rows of weights, and where each word's trigrams and each text's words begin."""

    trigrams: np.ndarray
    trigram_at: np.ndarray
    affixes: np.ndarray
    hashes: np.ndarray
    letters: np.ndarray
    at: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _bucket(a: np.ndarray, b: np.ndarray, c: np.ndarray, kind: int) -> np.ndarray:
    mixed = a * np.uint32(0x9E3779B1) ^ b * np.uint32(0x85EBCA77) ^ c * np.uint32(0xC2B2AE3D) ^ np.uint32(kind * 0x27D4EB2F)
    return ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - HASH_BITS)


def read_words(texts: list[str | None]) -> Words:
    lowered = [(t or "").lower() for t in texts]
    code = np.frombuffer(f"\n{'\n'.join(lowered)}\n\n\n".encode("utf-32-le"), dtype=np.uint32)
    letter = _letters()[code]
    code = np.where(letter, code, np.uint32(0))
    rows = np.cumsum([1, *(len(t) + 1 for t in lowered)])
    starts, ends, at = word_spans(letter, rows)
    sizes, inside = ends - starts, np.flatnonzero(letter)
    second, third = np.where(sizes > 1, code[starts + 1], 0), np.where(sizes > 2, code[starts + 2], 0)
    before, two_before = np.where(sizes > 1, code[ends - 2], 0), np.where(sizes > 2, code[ends - 3], 0)
    return Words(
        trigrams=_bucket(code[inside - 1], code[inside], code[inside + 1], 0),
        trigram_at=np.cumsum(sizes) - sizes,
        affixes=np.stack([_bucket(code[starts], second.astype(np.uint32), third.astype(np.uint32), 1), _bucket(code[ends - 1], before.astype(np.uint32), two_before.astype(np.uint32), 2)], axis=1),
        hashes=span_hashes(code, starts, ends),
        letters=sizes,
        at=at,
    )


def _lexicon_rows(words: Words, lexicon: np.ndarray) -> np.ndarray:
    """The weight row of each word's lexicon entry, or the row of zeros."""
    if not len(lexicon):
        return np.full(len(words.hashes), 1 << HASH_BITS)
    place = np.minimum(np.searchsorted(lexicon, words.hashes), len(lexicon) - 1)
    return np.where(lexicon[place] == words.hashes, place, len(lexicon)) + (1 << HASH_BITS)


def _scores(words: Words, entries: np.ndarray, weights: np.ndarray) -> np.ndarray:
    if not len(words.hashes):
        return np.zeros((0, weights.shape[1]), dtype=weights.dtype)
    return np.add.reduceat(weights[words.trigrams], words.trigram_at, axis=0) + weights[words.affixes].sum(axis=1) + weights[entries]


def forward_backward(scores: np.ndarray, begins: np.ndarray, transitions: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages, each scaled to sum to one, for chains laid end to end.

    ``begins`` flags the first word of every chain.  The words are cut into blocks of
    equal length; blocks advance together, first to find what each does to the
    messages that enter it, then with the right messages.  The result is exact.
    """
    n, k = scores.shape
    size = max(1, int(n**0.5 / 2))
    count = -(-n // size)
    local = np.ones((count * size, k))
    local[:n] = np.exp(scores - scores.max(axis=1, keepdims=True))
    new = np.ones(count * size, dtype=bool)
    new[:n] = begins
    local, new = local.reshape(count, size, k).transpose(1, 0, 2).copy(), new.reshape(count, size).T.copy()

    effect = np.broadcast_to(np.eye(k), (count, k, k))
    for t in range(size):
        effect = np.where(new[t][:, None, None], effect.sum(axis=2, keepdims=True) * first, effect @ transitions) * local[t][:, None, :]
        effect = effect / effect.sum(axis=(1, 2), keepdims=True)
    entering, leaving = np.empty((count, k)), np.empty((count, k))
    message = first
    for b in range(count):
        entering[b] = message
        message = message @ effect[b]
        message = message / message.sum()
    message = np.full(k, 1 / k)
    for b in range(count - 1, -1, -1):
        leaving[b] = message
        message = effect[b] @ message
        message = message / message.sum()

    forward, backward = np.empty_like(local), np.empty_like(local)
    message = entering
    for t in range(size):
        message = np.where(new[t][:, None], first, message @ transitions) * local[t]
        forward[t] = message = message / message.sum(axis=1, keepdims=True)
    message = leaving
    for t in range(size - 1, -1, -1):
        backward[t] = message
        ahead = message * local[t]
        message = np.where(new[t][:, None], 1 / k, ahead @ transitions.T)
        message = message / message.sum(axis=1, keepdims=True)
    unfold = lambda x: x.transpose(1, 0, 2).reshape(-1, k)[:n]
    return unfold(forward), unfold(backward)


def _begins(words: Words) -> np.ndarray:
    flags = np.zeros(len(words.hashes) + 1, dtype=bool)
    flags[words.at] = True
    return flags[:-1]


def word_languages(texts: list[str | None], model: LanguageModel) -> tuple[np.ndarray, Words]:
    """Each word's probability of being in each language."""
    words = read_words(texts)
    scores = _scores(words, _lexicon_rows(words, model.lexicon), model.weights)
    if not len(scores):
        return scores, words
    forward, backward = forward_backward(scores, _begins(words), model.transitions, model.first)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True), words


def _sampled(words: int):
    """A column function that draws about ``words`` words of a text, as passages from random places; a number seeds the draw."""
    def cut(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        out = []
        for text, seed in zip(texts, seeds.to_pylist()):
            draw, parts, passages, taken = np.random.default_rng(seed & (2**64 - 1)), text.as_py().split(), [], 0
            while parts and taken < min(words, len(parts)):
                size = int(draw.integers(1, LONGEST_PASSAGE + 1))
                at = int(draw.integers(0, max(1, len(parts) - size + 1)))
                passages.append(" ".join(parts[at : at + size]))
                taken += size
            out.append(passages)
        return pa.array(out, type=pa.list_(pa.string()))

    return F.arrow_udf(cut, "array<string>")


def fit(passages: list[tuple[str, str]], seed: int = 42) -> LanguageModel:
    """Learn from (passage, language) pairs, by gradient ascent on the sequences' likelihood.

    Passages are strung together across languages, so that the transitions see code-switching.
    """
    draw = np.random.default_rng(seed)
    languages = sorted({language for _, language in passages})
    if not languages:
        return LanguageModel([], *[np.zeros(0)] * 4)
    passages = [(passages[i][0], languages.index(passages[i][1])) for i in draw.permutation(len(passages))]
    words = read_words([p for p, _ in passages])
    labels = np.repeat([label for _, label in passages], np.diff(words.at))
    begins = np.zeros(len(labels), dtype=bool)
    begins[words.at[: len(passages) : 8][words.at[: len(passages) : 8] < len(labels)]] = True

    known, counts = np.unique(words.hashes, return_counts=True)
    lexicon = known[counts >= LEXICON_COUNT]
    entries = _lexicon_rows(words, lexicon)
    k, n = len(languages), len(labels)
    weights = np.zeros(((1 << HASH_BITS) + len(lexicon) + 1, k))
    links, start = np.log(np.full((k, k), 1 / k) + np.eye(k)), np.zeros(k)
    squares = [np.full_like(x, 1e-6) for x in (weights, links, start)]
    truth = np.eye(k)[labels]
    rows = np.concatenate([words.trigrams, words.affixes[:, 0], words.affixes[:, 1], entries]).astype(np.int64)
    owner = np.concatenate([np.repeat(np.arange(n), words.letters), np.arange(n), np.arange(n), np.arange(n)])
    for step in range(ROUNDS if n else 0):
        transitions, first = _normal(links), _normal(start)
        scores = _scores(words, entries, weights)
        forward, backward = forward_backward(scores, begins, transitions, first)
        both = forward * backward
        missing = truth - both / both.sum(axis=1, keepdims=True)
        ahead = np.exp(scores - scores.max(axis=1, keepdims=True)) * backward
        within = np.flatnonzero(~begins[1:]) + 1
        pairs = forward[within - 1, :, None] * transitions * ahead[within, None, :]
        moves = (truth[within - 1].T @ truth[within]) - (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        gradients = [
            np.stack([np.bincount(rows, missing[owner, c], minlength=len(weights)) for c in range(k)], axis=1) - 0.05 * weights,
            moves, missing[begins].sum(axis=0),
        ]
        gradients[0][-1] = 0
        for value, square, gradient in zip((weights, links, start), squares, gradients):
            square += gradient**2
            value += 0.3 * gradient / np.sqrt(square)
    return LanguageModel(languages, lexicon, weights.astype(np.float32), _normal(links), _normal(start))


def _normal(logs: np.ndarray) -> np.ndarray:
    shares = np.exp(logs - logs.max(axis=-1, keepdims=True))
    return shares / shares.sum(axis=-1, keepdims=True)


def train(
    labelled: DataFrame, text: str = "text", language: str = "lang", order: str = "doc_id", texts: int = TEXTS_PER_LANGUAGE, words: int = WORDS_PER_TEXT,
) -> LanguageModel:
    """Fit a model on about ``words`` words from each of at most ``texts`` texts of each language, picked by a hash with column ``order``.

    Rows without text or language are ignored, repeated rows count once.  Only hashes are
    ranked and only the drawn passages leave the executors, so long texts never meet in one
    task; the model's size does not depend on the data.
    """
    usable = labelled.select(F.col(text).alias("t"), F.col(language).alias("l"), F.xxhash64(order, text).alias("h")).where("t IS NOT NULL AND l IS NOT NULL")
    turn = F.dense_rank().over(Window.partitionBy("l").orderBy("h"))
    last = usable.select("l", "h", turn.alias("n")).where(F.col("n") <= texts).groupBy("l").agg(F.max("h").alias("last"))
    # one row for each language, as many as the model itself has
    sample = usable.join(F.broadcast(last), "l").where("h <= last").select("l", "h", _sampled(words)("t", "h").alias("p")).dropDuplicates(["l", "h"])
    return fit([(passage, row["l"]) for row in sorted(sample.collect(), key=lambda row: (row["l"], row["h"])) for passage in row["p"]])


def predict(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with a struct ``into``: ``lang_pred``, and ``score``, the share of letters in words of that language.

    The whole text counts.  A null text or one without letters is ``und`` with score 0,
    and so is every text if the model has seen no language.
    """
    def languages(column: pa.Array) -> pa.Array:
        found = [(lang, score) for rows in slices(pa.record_batch({"t": column}), "t") for lang, score in _text_languages(rows.column(0).to_pylist(), model)]
        return pa.array([{"lang_pred": lang, "score": score} for lang, score in found], type=pa.struct({"lang_pred": pa.string(), "score": pa.float64()}))

    return docs.withColumn(into, F.arrow_udf(languages, "struct<lang_pred:string,score:double>")(F.col(text)))


def _text_languages(texts: list[str | None], model: LanguageModel) -> list[tuple[str, float]]:
    if not model.languages:
        return [(UNDETERMINED, 0.0)] * len(texts)
    chances, words = word_languages(texts, model)
    totals = np.zeros((len(chances) + 1, len(model.languages)))
    np.cumsum(chances * words.letters[:, None], axis=0, out=totals[1:])
    by_text = totals[words.at[1:]] - totals[words.at[:-1]]
    letters = by_text.sum(axis=1)
    best = by_text.argmax(axis=1)
    return [(model.languages[b], min(1.0, float(row[b] / total))) if total > 0.5 else (UNDETERMINED, 0.0) for b, row, total in zip(best, by_text, letters)]
