"""Score texts for toxicity with a classifier trained by weak supervision.

1. Voters.  Every word (lexicon voter) and every word beginning of 3, 4, 5 or 7
   characters (pattern voter) that occurs mainly in texts labelled toxic becomes a
   voter; it votes when the text contains it.
2. Label model.  Expectation maximisation estimates how often each voter fires in
   toxic and in clean texts, with the given label as one more, fallible voter.
   Voters that fire together more than the texts' class explains (a word and its
   own beginning) are correlated; each gets the less weight the more of them agree.
   A voter that doesn't fire abstains: no text contains the words of all languages.
3. Classifier.  A logistic regression on the voters' presence learns the posterior
   labels and scores every whole text.

Both models are fitted on a bounded sample of labelled rows (``max_labelled``, the
smallest hashes of doc_id); near copies in the sample count once, so that a copied
text's own words don't become voters.  The sample bounds the number of voters as well,
so none is left out.  With very many of them, the two models see fewer rows, so that a
table of votes has ``max_votes`` entries at most.  Scoring sends the voters' weights to
the executors and shuffles nothing.

Null and empty texts have no words and get the score of a text without voters.
Rows without a label only get scores; a document with several labels is toxic if one
says so.  Extra columns are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.text_arrays import mixed, pieces_of, span_hashes, utf8_bytes, window_hashes, word_spans

PREFIXES = (3, 4, 5, 7)
LETTERS = np.array([97 <= c <= 122 or c >= 128 for c in range(256)])
SKETCHES = 4


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of lower-cased texts and their rows; and, one row of an
    array for each length in ``PREFIXES``, hashes of the words' beginnings (0 where
    a word is shorter)."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    starts, ends, rows = word_spans(data, offsets, LETTERS)
    characters = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.searchsorted(characters, starts)
    beginnings = np.zeros((len(PREFIXES), len(starts)), np.uint64)
    for k, size in enumerate(PREFIXES):
        stop = np.r_[characters, np.full(size, len(data))][first + size] if len(starts) else starts
        long = stop <= ends
        beginnings[k, long] = mixed(span_hashes(data, starts[long], stop[long]) + np.uint64(size))
    return span_hashes(data, starts, ends), rows, beginnings


def present(hashes: np.ndarray, rows: np.ndarray, beginnings: np.ndarray, voters: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each term of each text once, as (row, hash), or as (row, index in the
    sorted ``voters``) for those alone."""
    all_rows = np.tile(rows, 1 + len(PREFIXES))
    terms = np.r_[hashes, beginnings.ravel()]
    if voters is None:
        keep = terms != 0
        all_rows, terms = all_rows[keep], terms[keep]
    else:
        at = np.minimum(np.searchsorted(voters, terms), len(voters) - 1)
        keep = voters[at] == terms
        all_rows, terms = all_rows[keep], at[keep]
    order = np.lexsort((terms, all_rows))
    all_rows, terms = all_rows[order], terms[order]
    new = np.r_[True, (np.diff(all_rows) != 0) | (terms[1:] != terms[:-1])][: len(terms)]
    return all_rows[new], terms[new]


def labelled_texts(docs: DataFrame, labels: DataFrame, max_labelled: int) -> DataFrame:
    """Texts with their label, at most ``max_labelled``, with sketches that near
    copies share."""
    chosen = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    chosen = chosen.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def sketch(batches):
        for batch in batches:
            for part in pieces_of(batch, "text"):
                hashes, rows, _ = text_terms(part.column("text"))
                windows, at = window_hashes(hashes, rows, 3)
                found = np.zeros((part.num_rows, SKETCHES), np.int64)
                if len(windows):
                    own, first = np.unique(at, return_index=True)
                    for k in range(SKETCHES):
                        found[own, k] = np.minimum.reduceat(mixed(windows + np.uint64(k)), first).view(np.int64)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(found), pa.list_(pa.int64()))], names=["doc_id", "text", "toxic", "sketch"])

    return texts.mapInArrow(sketch, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, toxic int, sketch array<long>")


def distinct_rows(sketches: np.ndarray) -> np.ndarray:
    """Which rows share no sketch with an earlier row; texts too short for a
    sketch are all kept."""
    keep = np.ones(len(sketches), bool)
    for column in sketches.T:
        first = np.zeros(len(sketches), bool)
        first[np.unique(column, return_index=True)[1]] = True
        keep &= first | (column == 0)
    return keep


def choose_voters(texts: DataFrame, support: int, precision: float) -> np.ndarray:
    """Hashes of the terms that occur in at least ``support`` toxic texts and
    mainly there."""

    def count(batches):
        for batch in batches:
            for part in pieces_of(batch, "text", 1 << 23):
                rows, terms = present(*text_terms(part.column("text")))
                toxic = np.asarray(part.column("toxic"))[rows]
                own, at = np.unique(terms, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own.view(np.int64)), *(pa.array(np.bincount(at, x, len(own)).astype(np.int64)) for x in (toxic, 1 - toxic))],
                    names=["term", "toxic", "clean"],
                )

    counts = texts.mapInArrow(count, "term long, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    best = counts.where((F.col("toxic") >= support) & (F.col("toxic") >= precision * (F.col("toxic") + F.col("clean"))))
    return np.sort(best.select("term").toPandas().term.to_numpy(np.int64).view(np.uint64))


def posterior_labels(votes: np.ndarray, given: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Probability that each row is toxic, by the label model.  ``votes`` has a
    column of 0 and 1 for each voter, ``given`` the labels."""
    votes = np.c_[votes, given].astype(np.float32)
    chance = np.where(given == 1, 0.9, 0.05)
    weight = np.ones(votes.shape[1], np.float32)
    for i in range(rounds):
        toxic, clean = max(chance.sum(), 1e-9), max((1 - chance).sum(), 1e-9)
        fires_toxic = (chance @ votes + 0.1) / (toxic + 0.2)
        fires_clean = ((1 - chance) @ votes + 0.1) / (clean + 0.2)
        if i % 10 == 0:
            rest = votes - (np.outer(chance, fires_toxic) + np.outer(1 - chance, fires_clean)).astype(np.float32)
            spread = np.sqrt((rest * rest).sum(axis=0)) + 1e-6
            together = np.clip((rest.T @ rest) / np.outer(spread, spread), 0, 1)
            np.fill_diagonal(together, 1)
            weight = np.r_[1 / together[:-1, :-1].sum(axis=1), 1]
        fired = weight * np.log(fires_toxic / fires_clean)
        silent = np.log((1 - fires_toxic[-1]) / (1 - fires_clean[-1]))
        odds = votes @ fired + (1 - given) * silent + np.log(toxic / clean)
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def fit_linear(votes: np.ndarray, target: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression with soft labels; both
    classes have the same total weight, so that rare toxic texts count."""
    x = votes.astype(np.float32)
    share = min(max(float(target.mean()), 1e-6), 1 - 1e-6)
    importance = (target / share + (1 - target) / (1 - share)) / (2 * len(target))
    weights, bias, speed, bias_speed = np.zeros(x.shape[1]), 0.0, np.zeros(x.shape[1]), 0.0
    rate = 4 / (1 + 0.25 * float((x.sum(axis=1) ** 2).mean()) ** 0.5)
    for _ in range(steps):
        error = importance * (1 / (1 + np.exp(-np.clip(x @ weights + bias, -30, 30))) - target)
        speed = 0.9 * speed - rate * (error @ x + penalty * weights)
        bias_speed = 0.9 * bias_speed - rate * float(error.sum())
        weights, bias = weights + speed, bias + bias_speed
    return weights, bias


def decision_shift(raw: np.ndarray, target: np.ndarray, threshold: float) -> float:
    """What to add to raw scores so that ``threshold`` separates the classes with
    the fewest errors, halfway between the nearest values on either side."""
    order = np.argsort(raw, kind="stable")
    raw, target = raw[order], target[order]
    errors = np.r_[0, np.cumsum(target)] + np.r_[np.cumsum((1 - target)[::-1])[::-1], 0]
    apart = np.r_[True, np.diff(raw) > 1e-6, True]
    errors[~apart] = np.inf
    at = int(np.argmin(errors))
    edges = np.r_[raw[0] - 2, raw, raw[-1] + 2]
    return float(np.log(threshold / (1 - threshold)) - (edges[at] + edges[at + 1]) / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes of the voters in order, their weights, and the intercept."""

    voters: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        total = np.full(len(texts), self.bias)
        if len(self.voters):
            rows, at = present(*text_terms(texts), self.voters)
            total += np.bincount(rows, self.weights[at], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    max_votes: int = 20_000_000,
    support: int = 8,
    precision: float = 0.9,
    threshold: float = 0.7,
) -> ToxicityModel:
    """Fit the model on documents (doc_id, text) and their labels (doc_id, toxic).
    Scores from ``threshold`` up mean toxic.  Without toxic labels every text
    scores low."""
    texts = labelled_texts(docs, labels, max_labelled).persist()
    known = texts.select("doc_id", "sketch", "toxic").orderBy("doc_id").toPandas()
    keep = distinct_rows(np.array(known.sketch.tolist(), np.int64).reshape(-1, SKETCHES)) if len(known) else np.zeros(0, bool)
    chosen = known[keep]
    if chosen.toxic.sum() < 1:
        texts.unpersist()
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -5.0)
    ids = docs.sparkSession.createDataFrame(chosen[["doc_id"]], docs.select("doc_id").schema)
    distinct = texts.join(F.broadcast(ids), "doc_id")
    voters = choose_voters(distinct.select("text", "toxic"), min(support, max(3, int(chosen.toxic.sum()) // 50)), precision)
    if len(voters) == 0:
        texts.unpersist()
        return ToxicityModel(voters, np.empty(0), -5.0)

    def vote(batches):
        for batch in batches:
            for part in pieces_of(batch, "text"):
                rows, at = present(*text_terms(part.column("text")), voters)
                counts = np.bincount(rows, minlength=part.num_rows)
                lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)].astype(np.int32), pa.array(at.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("toxic"), lists], names=["toxic", "votes"])

    if len(chosen) > (rows := max(1, max_votes // len(voters))):
        distinct = distinct.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    held = distinct.select("text", "toxic").mapInArrow(vote, "toxic int, votes array<int>").toPandas()
    texts.unpersist()
    votes = np.zeros((len(held), len(voters)), np.float32)
    for i, own in enumerate(held.votes):
        votes[i, np.asarray(own, int)] = 1
    posterior = posterior_labels(votes, held.toxic.to_numpy())
    weights, bias = fit_linear(votes, posterior)
    return ToxicityModel(voters, weights, bias + decision_shift(votes @ weights + bias, posterior, threshold))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the column ``score``, 0 (clean) to 1 (toxic); an existing
    column of that name is replaced."""
    docs = docs.drop(score)
    names = [*docs.columns, score]

    def scored(batches):
        for batch in batches:
            for part in pieces_of(batch, text):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.scores(part.column(text)))], names=names)

    return docs.mapInArrow(scored, docs.withColumn(score, F.lit(0.0)).schema)
