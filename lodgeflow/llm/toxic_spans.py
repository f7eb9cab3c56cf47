"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say only which documents are toxic.  Words and word beginnings (which
inflected and compound forms share) that occur in toxic documents far more
often than chance allows become token labels, and a two-state chain over each
sentence is trained on them: every known word and beginning has a weight, and
neighbouring tags influence each other.  Forward-backward gives
each word's probability of being toxic; the strongest word and the number of
tagged words then give the document's score through a logistic fit.

The model is fitted on at most ``MAX_LABELLED`` documents of each class, chosen
by a hash of their id; everything else covers all documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.words import BARE_WORDS, stem_hashes, text_blocks, word_hashes

MAX_LABELLED = 1000
MIN_WORD_DOCUMENTS = 3
TRAINING_STEPS = 60
MIN_LIFT = 5
STEM_BYTES = (4, 5, 6, 7)
# Weights nearer to 0 than this are left out of the finished model.
SMALL_WEIGHT = 0.1
_ENDS = np.isin(np.arange(256), list(b"\n.!?"))
_SCORES = "id long, score double, spans array<struct<start: int, end: int, probability: double>>"


@dataclass
class ChainModel:
    """Known words and stems (sorted hashes) with their weights, the bias, tag transitions and the document fit."""

    words: np.ndarray
    weights: np.ndarray
    bias: float
    steps: np.ndarray
    document: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        total = np.full(features.shape[1], float(self.bias))
        for hashes in features:
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            total += np.where(self.words[at] == hashes, self.weights[at], 0.0)
        return total


def token_features(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each word and of its stems (one column a word), word starts, and each text's first word."""
    hashes, starts, firsts = word_hashes(offsets, data, BARE_WORDS)
    return np.vstack([hashes[None], stem_hashes(data, starts, STEM_BYTES, BARE_WORDS)]), starts, firsts


def sentences(offsets: np.ndarray, data: np.ndarray, starts: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Index of each sentence's first word; sentences end at line ends, full stops and the like."""
    ends = np.concatenate([[0], np.cumsum(_ENDS[data])])[starts]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = ends[1:] != ends[:-1]
    new[firsts[firsts < len(starts)]] = True
    return np.flatnonzero(new)


def chain_odds(emissions: np.ndarray, begins: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward odds of the second tag, for all sentences side by side."""
    lengths = np.diff(np.append(begins, len(emissions)))
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = begins[order], lengths[order]
    force, move = np.exp(np.clip(emissions, -30, 30)), np.exp(steps)
    ahead, back = force.copy(), np.ones_like(force)
    active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right") if len(lengths) else []
    for t in range(1, len(active)):
        at = begins[:active[t]] + t
        was = ahead[at - 1]
        ahead[at] = np.clip(force[at] * (move[0, 1] + was * move[1, 1]) / (move[0, 0] + was * move[1, 0]), 1e-30, 1e30)
    for t in range(len(active) - 1, 0, -1):
        at = begins[:active[t]] + t
        later = force[at] * back[at]
        back[at - 1] = (move[1, 0] + later * move[1, 1]) / (move[0, 0] + later * move[0, 1])
    return ahead, back


def _document_features(odds: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Per text: constant, log odds of its most suspicious word, and how many words are tagged."""
    n = len(firsts) - 1
    out = np.column_stack([np.ones(n), np.full(n, -20.0), np.zeros(n)])
    full = np.flatnonzero(np.diff(firsts))
    if len(full):
        logs = np.clip(np.log(odds), -20, 20)
        out[full, 1] = np.maximum.reduceat(logs, firsts[full])
        out[full, 2] = np.log1p(np.add.reduceat((odds >= 1).astype(float), firsts[full]))
    return out


def _logistic_fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton's method."""
    beta, ridge = np.zeros(x.shape[1]), np.diag([1e-6] + [0.1] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ beta)
        beta += np.clip(step, -5, 5)
    return beta


def _suspicious(features: np.ndarray, owners: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words and stems in at least a few documents, and which of them mark toxic documents beyond chance."""
    hashes, docs = features.ravel(), np.tile(owners, len(features))
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
    new &= hashes != 0
    words, place = np.unique(hashes[new], return_inverse=True)
    bad = np.bincount(place, weights=toxic[docs[new]], minlength=len(words))
    seen = np.bincount(place, minlength=len(words))
    share = toxic.mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = 2 * (np.where(bad > 0, bad * np.log(bad / (seen * share)), 0)
                    + np.where(seen > bad, (seen - bad) * np.log((seen - bad) / (seen * (1 - share))), 0))
    # The bound grows with the number of words tested, so that none is marked by luck; and the word must be
    # several times as frequent among toxic documents as among others.
    marked = (gain > 2 * np.log(max(1, len(words))) + 10) & (bad * (1 - share) > MIN_LIFT * (seen - bad) * share)
    keep = seen >= MIN_WORD_DOCUMENTS
    return words[keep], marked[keep]


def fit_chain(texts: pa.Array, toxic: np.ndarray, share: float | None = None) -> ChainModel:
    """Train on a bounded set of texts with 0/1 labels.

    ``share`` is the share of toxic texts to expect, if it differs from these texts'.
    """
    hashes, owners, begins, firsts, done = [], [], [], [0], 0
    for numbers, offsets, data in text_blocks(pa.array(range(len(texts))), texts):
        words, starts, first = token_features(offsets, data)
        begins.append(sentences(offsets, data, starts, first) + done)
        hashes.append(words)
        owners.append(np.repeat(numbers.to_numpy(), np.diff(first)))
        firsts.extend((first[1:] + done).tolist())
        done += len(starts)
    features, owners, begins = np.concatenate(hashes, axis=1), np.concatenate(owners), np.concatenate(begins)
    toxic = toxic.astype(float)
    prior = np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5))
    if not len(owners) or toxic.min() == toxic.max():
        return ChainModel(np.zeros(1, np.uint64), np.zeros(1), -5.0, np.zeros((2, 2)), np.array([prior, 0, 0]))
    words, marked = _suspicious(features, owners, toxic)
    words, marked = (words, marked) if len(words) else (np.zeros(1, np.uint64), np.zeros(1, bool))
    model = ChainModel(words, np.zeros(len(words)), -3.0, np.zeros((2, 2)), np.zeros(3))
    known = np.minimum(np.searchsorted(words, features), len(words) - 1)
    hit = words[known] == features
    tags = ((hit & marked[known]).any(axis=0) & (toxic[owners] > 0)).astype(float)

    # Sentences with tagged words, and as many without, carry what there is to learn.
    ends = np.append(begins[1:], len(owners))
    tagged = np.add.reduceat(tags, begins) > 0
    others = np.flatnonzero(~tagged)[:: max(1, int((~tagged).sum() // max(1, 3 * tagged.sum())))]
    chosen = np.sort(np.concatenate([np.flatnonzero(tagged), others]))
    picked = np.concatenate([np.arange(begins[s], ends[s]) for s in chosen])
    own = np.concatenate([[0], np.cumsum((ends - begins)[chosen])])[:-1]
    known, hit, tags = known[:, picked], hit[:, picked], tags[picked]
    follows = np.ones(len(picked), dtype=bool)
    follows[own] = False
    follows = np.flatnonzero(follows)
    rate = {"weights": 0.0, "bias": 0.0, "steps": 0.0}
    for _ in range(TRAINING_STEPS):
        force = model.bias + np.where(hit, model.weights[known], 0.0).sum(axis=0)
        ahead, back = chain_odds(force, own, model.steps)
        p = ahead * back / (1 + ahead * back)
        miss = tags - p
        joint = np.empty((len(follows), 2, 2))
        for i in range(2):
            for j in range(2):
                joint[:, i, j] = (ahead[follows - 1] ** i * np.exp(model.steps[i, j])
                                  * (np.exp(np.clip(force[follows], -30, 30)) * back[follows]) ** j)
        joint /= joint.sum(axis=(1, 2), keepdims=True)
        real = np.zeros((2, 2))
        np.add.at(real, (tags[follows - 1].astype(int), tags[follows].astype(int)), 1)
        slopes = {"weights": np.bincount(known[hit], weights=np.broadcast_to(miss, hit.shape)[hit], minlength=len(words)) - 0.02 * model.weights,
                  "bias": miss.sum() - 0.02 * model.bias, "steps": real - joint.sum(axis=0) - 0.1 * model.steps}
        for name, slope in slopes.items():
            rate[name] = rate[name] + np.square(slope)
            setattr(model, name, getattr(model, name) + slope / np.sqrt(rate[name] + 1e-8))
    large = np.abs(model.weights) >= SMALL_WEIGHT
    if large.any():
        model.words, model.weights = model.words[large], model.weights[large]
    ahead, back = chain_odds(model.emissions(features), begins, model.steps)
    model.document = _logistic_fit(_document_features(ahead * back, np.array(firsts)), toxic)
    if share:
        model.document[0] += np.log(share / (1 - share)) - prior
    return model


def _tag(model: ChainModel):
    def run(batches):
        for batch in batches:
            for ids, offsets, data in text_blocks(batch.column(0), batch.column(1)):
                features, starts, firsts = token_features(offsets, data)
                begins = sentences(offsets, data, starts, firsts)
                ahead, back = chain_odds(model.emissions(features), begins, model.steps)
                odds = ahead * back
                score = 1 / (1 + np.exp(-np.clip(_document_features(odds, firsts) @ model.document, -30, 30)))
                spans: list[list[dict]] = [[] for _ in range(len(ids))]
                tagged = np.flatnonzero(odds >= 1)
                for word, doc in zip(tagged.tolist(), (np.searchsorted(firsts, tagged, side="right") - 1).tolist()):
                    text = data[offsets[doc]:offsets[doc + 1]]
                    at = int(starts[word] - offsets[doc])
                    size = int(np.argmax(np.append(BARE_WORDS[text[at:at + 1000]], 0) == 0))
                    begin = int(((text[:at] & 0xC0) != 0x80).sum())
                    spans[doc].append({"start": begin, "end": begin + int(((text[at:at + size] & 0xC0) != 0x80).sum()),
                                       "probability": float(odds[word] / (1 + odds[word]))})
                kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))
                yield pa.RecordBatch.from_arrays([ids.cast(pa.int64()), pa.array(score, pa.float64()), pa.array(spans, kind)],
                                                 names=["id", "score", "spans"])

    return run


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_labelled: int = MAX_LABELLED) -> ChainModel:
    """Fit the tagger on labelled documents, at most ``max_labelled`` of each class.

    Labels other than 0 and 1 and labels without a document are ignored.
    Without both classes every text scores the classes' share.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(max_labelled)
        chosen = part if chosen is None else chosen.union(part)
    counts = dict(known.groupBy("label").count().collect())
    share = counts[1] / sum(counts.values()) if len(counts) == 2 else None
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select("text", "label").toArrow()
    if not len(rows):
        return fit_chain(pa.array([""]), np.array([0]))
    return fit_chain(rows.column("text").combine_chunks(), rows.column("label").to_numpy(), share)


def toxicity_scores(docs: DataFrame, model: ChainModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document and tag its toxic words.

    Returns ``doc_id``, ``score`` (0 to 1) and ``spans`` (character offsets and
    probability of each tagged word), one row per input row.  Null and empty
    texts get the score of a text without any suspicious word.
    """
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return texts.mapInArrow(_tag(model), _SCORES).withColumnRenamed("id", "doc_id")
