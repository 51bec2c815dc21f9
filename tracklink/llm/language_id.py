"""Language identification with averaged hashed subword embeddings.

A text is the average of the embeddings of its letter 3- and 4-grams (hashed
into a fixed table), followed by a linear softmax.  The model is trained by
stochastic gradient descent on a bounded sample of labelled snippets and its
confidence is calibrated with a temperature on snippets it was not trained on.
A text is rejected when its best language is hardly likelier than a guess.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklink.llm.words import text_slices

UNKNOWN = "und"
BITS = 14
BUCKETS = 1 << BITS
DIMENSIONS = 16
_GRAMS = (3, 4)
SLICE_BYTES = 1 << 17

_LETTERS = np.full(256, 32, dtype=np.uint32)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def _gram_buckets(data: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Per gram length, the bucket of the gram starting at each byte.

    Grams that would run over the end of a text get the extra bucket ``BUCKETS``.
    """
    letters = _LETTERS[data]
    found = []
    for size in _GRAMS:
        grams = np.zeros(len(letters), dtype=np.uint32)
        for k in range(size):
            grams[: len(letters) - k] |= letters[k:] << np.uint32(8 * k)
        buckets = ((grams * np.uint32(0x9E3779B1) + np.uint32(size)) >> np.uint32(32 - BITS)).astype(np.int32)
        for k in range(1, size):
            buckets[np.maximum(ends - k, 0)] = BUCKETS
        found.append(buckets)
    return found


@dataclass
class LanguageModel:
    """What a prediction needs; a few hundred kilobytes, sent with the tasks."""

    languages: list[str]
    table: np.ndarray
    weights: np.ndarray | None
    bias: np.ndarray
    temperature: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Calibrated probabilities of each language for every text of a slice (texts are not empty)."""
        lengths = np.diff(offsets)
        total = np.zeros((len(lengths), self.table.shape[1]))
        for buckets in _gram_buckets(data, offsets[1:]):
            total += np.add.reduceat(self.table[buckets], offsets[:-1], axis=0, dtype=np.float64)
        mean = total / np.maximum(1, sum(np.maximum(0, lengths - size + 1) for size in _GRAMS))[:, None]
        logits = (mean if self.weights is None else mean @ self.weights) + self.bias
        return _softmax(logits / self.temperature)


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def _frequencies(texts: list[bytes]) -> np.ndarray:
    """Dense gram frequencies of a few texts, one row each."""
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets)) * (BUCKETS + 1)
    counts = sum(
        np.bincount(row + buckets, minlength=len(texts) * (BUCKETS + 1)) for buckets in _gram_buckets(data, offsets[1:])
    ).reshape(len(texts), -1)[:, :BUCKETS].astype(np.float32)
    return counts / np.maximum(1, counts.sum(axis=1, keepdims=True))


def fit(texts: list[str], languages: list[str], epochs: int = 8, batch: int = 32, rate: float = 8.0) -> LanguageModel:
    """Train on labelled texts; every fifth one is held back to calibrate the confidence."""
    names = sorted(set(languages))
    encoded = [f" {t} ".encode() for t in texts]
    target = np.array([names.index(name) for name in languages])
    random = np.random.default_rng(0)
    order = random.permutation(len(encoded))
    held, train = order[::5], np.delete(order, np.s_[::5])
    embeddings = random.normal(0, 0.5, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, len(names)), dtype=np.float32)
    bias = np.zeros(len(names), dtype=np.float32)
    steps, step = epochs * -(-len(train) // batch), 0
    for _ in range(epochs):
        random.shuffle(train)
        for at in range(0, len(train), batch):
            rows = train[at : at + batch]
            speed = rate * (1 - step / steps) / len(rows)
            step += 1
            features = _frequencies([encoded[k] for k in rows])
            hidden = features @ embeddings
            error = _softmax(hidden @ weights + bias)
            error[np.arange(len(rows)), target[rows]] -= 1
            back = features.T @ (error @ weights.T)
            weights -= speed * (hidden.T @ error)
            bias -= 0.1 * speed * error.sum(axis=0)
            embeddings -= 10 * speed * back
    logits = np.concatenate(
        [np.zeros((0, len(names)))]
        + [_frequencies([encoded[k] for k in held[at : at + 64]]) @ embeddings @ weights + bias for at in range(0, len(held), 64)]
    )
    temperature = min(
        np.geomspace(0.05, 20, 60),
        key=lambda t: -np.log(_softmax(logits / t)[np.arange(len(held)), target[held]] + 1e-12).sum(),
    ) if len(held) else 1.0
    folded = len(names) <= DIMENSIONS  # then the softmax weights fit into the gram table itself
    table = embeddings @ weights if folded else embeddings
    return LanguageModel(
        names, np.vstack([table, np.zeros((1, table.shape[1]), np.float32)]), None if folded else weights, bias, float(temperature)
    )


def training_sample(labelled: DataFrame, rows_per_language: int = 1500, snippet_chars: int = 1000) -> tuple[list[str], list[str]]:
    """At most about ``rows_per_language`` snippets of each language, picked by a hash of ``doc_id``.

    A snippet starts at a hashed place of its text, so long texts are not
    judged by their beginnings and the driver receives a bounded amount.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return [], []
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) / float(1 << 20)
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, rows_per_language / n))])
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - snippet_chars, F.lit(1))).cast("int") + 1
    rows = (
        usable.where(draw < share[F.col("lang")])
        .select("doc_id", F.col("text").substr(start, F.lit(snippet_chars)).alias("text"), "lang")
        .toPandas().sort_values(["doc_id", "text"])
    )
    return rows["text"].tolist(), rows["lang"].tolist()


def train(labelled: DataFrame, rows_per_language: int = 1500, snippet_chars: int = 1000) -> LanguageModel | None:
    """Fit a model on a bounded sample of rows with ``doc_id``, ``text`` and ``lang``; None without any."""
    texts, languages = training_sample(labelled, rows_per_language, snippet_chars)
    return fit(texts, languages) if texts else None


def language(text: Column, model: LanguageModel | None, over_chance: float = 1.1) -> Column:
    """``lang_pred``, ``score`` (0 to 1) and ``rejected`` of a text, as a struct.

    Whole texts are read, however long, and nothing else goes to Python.  A
    null text, one without a letter and every text when there is no model get
    ``und`` with score 0.  ``rejected`` marks those and every prediction whose
    calibrated score is below ``over_chance`` times that of a guess among the
    learned languages, so a readable text in two languages stays.
    """
    languages = model.languages if model is not None else []
    floor = over_chance / len(languages) if len(languages) > 1 else 0.0

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(padded: pa.Array) -> pa.Array:
        known = np.asarray(padded.is_valid())
        best, score = np.full(len(padded), len(languages)), np.zeros(len(padded))
        if model is not None and known.any():
            scores = np.concatenate([model.scores(piece.data, piece.offsets) for piece in text_slices(padded.drop_null(), SLICE_BYTES)])
            best[known], score[known] = scores.argmax(axis=1), scores.max(axis=1)
        names = pa.array([*languages, UNKNOWN]).take(pa.array(best))
        return pa.StructArray.from_arrays(
            [names, pa.array(score), pa.array(~known | (score < floor))], ["lang_pred", "score", "rejected"]
        )

    return predict(F.when(text.rlike(r"\p{L}"), F.concat(F.lit(" "), text, F.lit(" "))))


def identify_language(documents: DataFrame, model: LanguageModel | None, over_chance: float = 1.1) -> DataFrame:
    """Documents with the fields of ``language`` for their ``text``.

    Columns of these names in the input are replaced; all others pass through.
    """
    kept = documents.drop("lang_pred", "score", "rejected")
    columns = [F.col(f"`{name}`") for name in kept.columns]
    return kept.select(*columns, language(F.col("text"), model, over_chance).alias("_language")).select(*columns, "_language.*")
