"""Language identification by character language models.

Each language has an interpolated Kneser-Ney model of the characters in words,
with marks for a word's start and end. The language with the lowest
cross-entropy per character over the whole text is chosen, and the score is its
calibrated probability. ``accepted`` is false where the text fits even the best
language worse than nearly all of that language's own texts.

Words are counted per language over all training documents in Spark, and every
n-gram seen stays in the model, so models grow with the corpus's letter
combinations. All languages share one sorted array of n-gram hashes per order with
a log probability per language beside it, searched by bisection. A word's score
does not depend on its neighbours, so each task scores a word once and documents
add up their words.

Defined results for odd input: a text that is null or has no letter is ``und``
with score 0, not accepted; documents with a null language or identifier are not
learned from; without any training text all results are ``und``; an empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hypotheca.sources.tables import read_table

ORDER = 4
DISCOUNT = 0.75
START, END = "\x02", "\x03"
LETTERS = re.compile(r"[^\W\d_]+")
LEFT_OUT_OF = 4  # the scale of scores and the acceptance limits come from one document in so many,
CALIBRATION_ROWS = 4_000  # at most this many, judged by models that have not seen them
ACCEPTED_SHARE = 0.995
UNKNOWN = "und"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[str]:
    """Runs of letters. Number signs such as one half pass for word characters, but are none."""
    words = LETTERS.findall(text)
    if all(map(str.isalpha, words)):
        return words
    return "".join(c if c.isalpha() else " " for c in " ".join(words)).split()


def held_out(doc_id: Column) -> Column:
    """Documents that are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def ngram_counts(training: DataFrame, left_out: Column | None = None) -> pd.DataFrame:
    """``lang``, ``gram`` and ``n`` of the character n-grams of order ``ORDER``, and how
    many are ``seen`` outside the documents for which ``left_out`` holds."""
    out = F.lit(False) if left_out is None else left_out
    words = (training.select("lang", out.alias("out"), F.explode(F.split(F.lower("text"), r"[^\p{L}]+", -1)).alias("word"))
             .where("word != ''").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("count"), F.count_if(~F.col("out")).alias("seen")))
    padded = F.concat(F.lit(START * (ORDER - 1)), F.col("word"), F.lit(END))
    places = F.sequence(F.lit(1), F.length("word") + 1)
    return (words.select("lang", "count", "seen", padded.alias("padded"), F.explode(places).alias("at"))
            .groupBy("lang", F.expr(f"substring(padded, at, {ORDER})").alias("gram")).agg(F.sum("count").alias("n"), F.sum("seen").alias("seen"))
            .toPandas())


def hashes(chars: np.ndarray) -> np.ndarray:
    """One hash per row of character codes."""
    out = np.full(len(chars), chars.shape[1], np.uint64)
    for column in chars.T:
        out = (out ^ column.astype(np.uint64)) * MULTIPLIER
        out ^= out >> np.uint64(29)
    return out


@dataclass
class Models:
    """Sorted hash arrays. ``grams[k]``: n-grams of order k + 1 and their log
    probabilities; ``contexts[k]``: contexts of k characters and the logarithm of
    the share they leave to the lower order. One column per language."""

    langs: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    contexts: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    floor: float = -12.0
    scale: float = 1.0
    limits: np.ndarray | None = None

    @staticmethod
    def _find(table: tuple[np.ndarray, np.ndarray], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(table[0], wanted), len(table[0]) - 1)
        return table[0][at] == wanted, at

    def log_probabilities(self, chars: np.ndarray) -> np.ndarray:
        """Of each row's last character after the others, per language."""
        out = np.zeros((len(chars), len(self.langs)))
        rows = np.arange(len(chars))
        for order in range(chars.shape[1], 0, -1):
            if order <= len(self.grams) and len(rows):
                table = self.grams[order - 1]
                found, at = self._find(table, hashes(chars[rows, -order:]))
                out[rows[found]] += table[1][at[found]]
                rows = rows[~found]
                context = self.contexts[order - 1]
                known, at = self._find(context, hashes(chars[rows, -order:-1]))
                out[rows[known]] += context[1][at[known]]
        out[rows] += self.floor
        return out

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Summed log probabilities per language, then the number of characters."""
        lengths = np.array([len(w) + 1 for w in words])
        text = "".join(START * (ORDER - 1) + w + END for w in words)
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = np.cumsum(lengths) - lengths
        first = np.repeat(starts + (ORDER - 1) * np.arange(len(words)), lengths)
        place = first + np.arange(lengths.sum()) - np.repeat(starts, lengths)
        scores = self.log_probabilities(codes[place[:, None] + np.arange(ORDER)])
        return np.column_stack([np.add.reduceat(scores, starts), lengths])


def _by_hash(grams: list[str], values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(grams).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(grams), width)
    keys = hashes(codes)
    order = np.argsort(keys)
    return keys[order], values[order]


def train(counts: pd.DataFrame) -> Models:
    """Interpolated Kneser-Ney models from n-gram counts: below the highest order an
    n-gram counts once per character that it follows."""
    models = Models(sorted(counts["lang"].unique()))
    if counts.empty:
        return models
    tables = [counts.pivot_table(index="gram", columns="lang", values="n", aggfunc="sum", fill_value=0.0)[models.langs]]
    for _ in range(ORDER - 1):
        seen = (tables[0] > 0).astype(float)
        tables.insert(0, seen.groupby(seen.index.str[1:]).sum())
    lower = pd.DataFrame(np.full((1, len(models.langs)), 1 / (len(tables[0]) + 1)), index=[""], columns=models.langs)
    for order, table in enumerate(tables, 1):
        context = table.index.str[:-1]
        total = table.groupby(context).sum()
        left = (DISCOUNT * (table > 0).groupby(context).sum() / total).where(total > 0, 1.0)
        shorter = lower.loc[table.index.str[1:] if order > 1 else [""] * len(table)].to_numpy()
        own = (table - DISCOUNT).clip(lower=0).to_numpy() / total.loc[context].clip(lower=1e-9).to_numpy()
        probability = pd.DataFrame(own + left.loc[context].to_numpy() * shorter, index=table.index, columns=models.langs)
        models.grams.append(_by_hash(list(table.index), np.log(probability.to_numpy()), order))
        models.contexts.append(_by_hash(list(left.index), np.log(left.to_numpy()), order - 1))
        lower = probability
    models.floor = float(np.log(1 / (len(tables[0]) + 1)))
    return models


class Scorer:
    """Cross-entropies of whole texts, with the scores of words seen so far."""

    def __init__(self, models: Models):
        self.models = models
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.table = np.zeros((1 << 12, len(self.models.langs) + 1))

    def __call__(self, text: str | None) -> np.ndarray | None:
        """Mean negative log probability per character and language; None without letters."""
        words = words_of((text or "").lower())
        if not words:
            return None
        if len(self.places) > 300_000:
            self._forget()
        new = [w for w in dict.fromkeys(words) if w not in self.places]
        if new:
            end = len(self.places) + len(new)
            if end > len(self.table):
                self.table = np.concatenate([self.table, np.zeros((max(end, len(self.table)), self.table.shape[1]))])
            self.table[len(self.places):end] = self.models.word_scores(new)
            self.places.update(zip(new, range(len(self.places), end)))
        used = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        total = self.table[used].sum(axis=0)
        return -total[:-1] / total[-1]


def calibrate(models: Models, entropy: np.ndarray, truth: np.ndarray) -> None:
    """Set the scale that makes scores probabilities, and each language's limit, from the
    cross-entropies of documents and the places of their languages."""
    models.limits = np.array([np.quantile(entropy[truth == i, i], ACCEPTED_SHARE) if (truth == i).any() else np.inf
                              for i in range(len(models.langs))])
    if len(truth):
        def loss(scale: float) -> float:
            logits = -entropy * scale
            return float((np.logaddexp.reduce(logits, axis=1) - logits[np.arange(len(truth)), truth]).mean())
        models.scale = float(min(np.geomspace(0.5, 200, 40), key=loss))


def cross_entropies(docs: DataFrame, models: Models) -> tuple[np.ndarray, np.ndarray]:
    """Per document with a letter and a language of the models: its cross-entropies, and its language's place."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(shared.value)
        for batch in batches:
            scored = [(shared.value.langs.index(lang), e) for lang, text in zip(batch["lang"], batch["text"]) if (e := scorer(text)) is not None]
            yield pd.DataFrame(scored, columns=["truth", "entropy"])

    known = docs.where(F.col("lang").isin(models.langs)).select("lang", "text")
    found = known.mapInPandas(run, "truth int, entropy array<double>").toPandas()
    return np.array(found["entropy"].tolist()).reshape(-1, len(models.langs)), found["truth"].to_numpy(int)


def fitted_models(docs: DataFrame) -> Models:
    """Models from the documents that have a language and are not held out."""
    training = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    left_out = F.pmod(F.xxhash64("doc_id"), F.lit(LEFT_OUT_OF)) == 0
    counts = ngram_counts(training, left_out)
    models = train(counts)
    if models.langs:
        sample = training.where(left_out).orderBy(F.xxhash64("doc_id"), "doc_id").select("doc_id").limit(CALIBRATION_ROWS)
        # At most CALIBRATION_ROWS identifiers, so every task can hold them.
        unseen = training.join(F.broadcast(sample.distinct()), "doc_id")
        judges = train(counts.assign(n=counts["seen"])[counts["seen"] > 0])
        entropy, truth = cross_entropies(unseen, judges) if judges.langs == models.langs else cross_entropies(unseen, models)
        calibrate(models, entropy, truth)
    return models


def identify(docs: DataFrame, models: Models) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``accepted`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(shared.value)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                entropy = scorer(text) if models.langs else None
                if entropy is None:
                    rows.append((UNKNOWN, 0.0, False))
                    continue
                best = int(entropy.argmin())
                share = 1 / np.exp((entropy[best] - entropy) * models.scale).sum()
                rows.append((models.langs[best], float(share), bool(entropy[best] <= models.limits[best])))
            out = pd.DataFrame(rows, columns=["lang_pred", "score", "accepted"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    # Identifiers travel as text, as pandas would turn large ones beside a null into floating point.
    return (docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
            .mapInPandas(run, "doc_id string, lang_pred string, score double, accepted boolean")
            .withColumn("doc_id", F.col("doc_id").cast("bigint")))


def language_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every stored document."""
    docs = read_table(spark, data_dir, "documents")
    found = identify(docs, fitted_models(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
