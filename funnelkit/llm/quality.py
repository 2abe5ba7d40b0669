"""Quality classifier: a byte-level convolutional network in numpy.

A text's UTF-8 bytes are cut into overlapping chunks that cover all of it. Learned filters slide over each chunk and
are max-pooled there; the chunks' mean and maximum feed one logistic output.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.texts import per_text

WIDTH = 12  # bytes that a filter sees
STEP = 4  # bytes between two places of a filter
PART = 1 << 14  # places filtered at once
CHUNK = 128  # places in a chunk: 512 bytes, and the last filter's reach into the next chunk
EMBEDDING = 6
FILTERS = 24
#: A document is kept if its score is at least this.
THRESHOLD = 0.7
#: Training batches of 32 texts.
STEPS = 400
#: Training texts for each label; all weights come from these whole texts.
TEXTS_PER_LABEL = 1000
SCHEMA = "score double, predicted int"


@dataclass
class Pooled:
    maxima: np.ndarray  # chunk, filter
    starts: np.ndarray  # each chunk's first place
    first_chunk: np.ndarray  # each text's first chunk, with the number of chunks at the end
    values: np.ndarray  # place, filter
    raw: np.ndarray


@dataclass
class ByteNet:
    """Weights; ``state`` holds the optimiser's moments during training."""

    weights: dict[str, np.ndarray]
    state: dict[str, list[np.ndarray]] = field(default_factory=dict, repr=False)

    @classmethod
    def initial(cls, seed: int) -> "ByteNet":
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        return cls({
            "embedding": normal(256, EMBEDDING, scale=0.5),
            "filters": normal(WIDTH * EMBEDDING, FILTERS, scale=0.15),
            "bias": np.zeros(FILTERS, np.float32),
            "out": normal(2 * FILTERS, scale=0.1),
            "offset": np.zeros(1, np.float32),
        })

    def pooled(self, texts: list[str | None], keep: bool = False) -> Pooled:
        """Slides the filters over every chunk of every text.

        Each chunk's maxima are taken at once, so memory hardly grows with the texts; ``keep`` also keeps all values.
        """
        # Padded to whole steps, all texts together have one filter place every STEP bytes; the padding is long enough
        # that a filter which begins in a text never sees the next one.
        joined, places = bytearray(), np.zeros(len(texts), np.int64)
        for k, text in enumerate(texts):
            before = len(joined)
            joined += (text or "").encode("utf-8", "surrogatepass")
            joined += bytes(WIDTH + (before - len(joined)) % STEP)
            places[k] = (len(joined) - before) // STEP
        joined += bytes(WIDTH)
        raw = np.frombuffer(joined, np.uint8)
        first_place = np.append(0, np.cumsum(places))
        chunks = (places + CHUNK - 1) // CHUNK
        first_chunk = np.append(0, np.cumsum(chunks))
        of = np.repeat(np.arange(len(texts)), chunks)
        starts = first_place[of] + CHUNK * (np.arange(first_chunk[-1]) - first_chunk[of])
        ends = np.append(starts[1:], first_place[-1])
        # These few places begin in the padding's end and see the next text.
        mixed = np.sort(np.concatenate([first_place[1:] - back for back in range(1, WIDTH // STEP)]))
        values = np.empty((first_place[-1] if keep else 0, FILTERS), np.float32)
        maxima = np.empty((len(starts), FILTERS), np.float32)
        a = 0
        while a < len(starts):  # whole chunks, about PART places at a time
            b = max(a + 1, int(np.searchsorted(ends, starts[a] + PART, "right")))
            lo, hi = starts[a], ends[b - 1]
            near = self.weights["embedding"][raw[lo * STEP : hi * STEP + WIDTH]]
            windows = np.lib.stride_tricks.as_strided(
                near, (hi - lo, WIDTH * EMBEDDING), (STEP * near.strides[0], near.strides[1]), writeable=False)
            found = windows @ self.weights["filters"]
            found[mixed[np.searchsorted(mixed, lo) : np.searchsorted(mixed, hi)] - lo] = -np.inf
            maxima[a:b] = np.maximum.reduceat(found, starts[a:b] - lo)
            if keep:
                values[lo:hi] = found
            a = b
        return Pooled(maxima, starts, first_chunk, values, raw)

    def features(self, pooled: np.ndarray, first_chunk: np.ndarray) -> np.ndarray:
        active = np.maximum(pooled + self.weights["bias"], 0)
        mean = np.add.reduceat(active, first_chunk[:-1]) / np.diff(first_chunk)[:, None]
        return np.hstack([mean, np.maximum.reduceat(active, first_chunk[:-1])])

    def score(self, texts: list[str | None]) -> np.ndarray:
        found = self.pooled(texts)
        logit = self.features(found.maxima, found.first_chunk) @ self.weights["out"] + self.weights["offset"]
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30).astype(float)))

    def learn(self, texts: list[str], labels: np.ndarray, rate: float) -> None:
        """One step of Adam on the mean log loss of a batch."""
        w = self.weights
        found = self.pooled(texts, keep=True)
        pooled, starts, first_chunk, values = found.maxima, found.starts, found.first_chunk, found.values
        feats = self.features(pooled, first_chunk)
        logit = feats @ w["out"] + w["offset"]
        error = ((1 / (1 + np.exp(-np.clip(logit, -30, 30)))) - labels) / len(texts)
        of = np.repeat(np.arange(len(texts)), np.diff(first_chunk))
        active = np.maximum(pooled + w["bias"], 0)
        back = error[:, None] * w["out"]
        chunk_back = (back[:, :FILTERS] / np.diff(first_chunk)[:, None])[of]
        chunk_back = chunk_back + np.where(active == feats[of, FILTERS:], back[of, FILTERS:], 0)
        chunk_back = np.where(active > 0, chunk_back, 0).astype(np.float32)
        # Through the maximum, a gradient reaches only the place that held it.
        chunk = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(values))))
        place, unit = np.nonzero(values == pooled[chunk])
        grad = np.zeros_like(w["filters"])
        embed = np.zeros_like(w["embedding"])
        seen = np.lib.stride_tricks.sliding_window_view(found.raw, WIDTH)[place * STEP]
        weight = chunk_back[chunk[place], unit]
        used = weight != 0
        seen, unit, weight = seen[used], unit[used], weight[used]
        embedded = w["embedding"][seen].reshape(-1, WIDTH * EMBEDDING)
        for k in range(FILTERS):
            own = unit == k
            grad[:, k] = weight[own] @ embedded[own]
        np.add.at(embed, seen, (weight[:, None] * w["filters"].T[unit]).reshape(-1, WIDTH, EMBEDDING))
        self._step(rate, filters=grad, embedding=embed, bias=chunk_back.sum(axis=0), out=error @ feats,
                   offset=error.sum(keepdims=True))

    def _step(self, rate: float, **gradients: np.ndarray) -> None:
        for name, g in gradients.items():
            first, second, n = self.state.setdefault(name, [np.zeros_like(g), np.zeros_like(g), np.zeros(1)])
            n += 1
            first += 0.1 * (g - first)
            second += 0.001 * (g * g - second)
            self.weights[name] -= (rate * (first / (1 - 0.9**n)) / (np.sqrt(second / (1 - 0.999**n)) + 1e-8)).astype(np.float32)

    @classmethod
    def fit(cls, texts: list[str], labels: list[int], steps: int = STEPS, seed: int = 7) -> "ByteNet":
        """Trains on whole texts in ``steps`` seeded batches of 32; a fifth of the texts sets the threshold only."""
        net = cls.initial(seed)
        rng = np.random.default_rng(seed)
        target = np.array(labels, np.float32)
        shuffled = rng.permutation(len(texts))
        kept, seen = np.split(shuffled, [len(texts) // 5])
        groups = [g for g in (seen[target[seen] == 0], seen[target[seen] == 1]) if len(g)]
        for step in range(steps if groups else 0):
            sizes = [12, 20] if len(groups) == 2 else [32]
            batch = np.concatenate([rng.choice(g, n) for g, n in zip(groups, sizes)])
            net.learn([texts[i] for i in batch], target[batch], 0.01 * (1 - step / steps) + 0.0005)
        net.state.clear()
        if len(set(labels)) == 2 and len(set(target[kept])) == 2:
            net.calibrate(net.score([texts[i] for i in kept]), target[kept])
        return net

    def calibrate(self, scores: np.ndarray, labels: np.ndarray) -> None:
        """Shifts all scores so that THRESHOLD errs least; a good text lost weighs as much as five bad ones kept."""
        cuts = np.unique(np.clip(scores, 1e-6, 1 - 1e-6))
        cost = [5 * (scores[labels == 1] < c).mean() + (scores[labels == 0] >= c).mean() for c in cuts]
        least = np.flatnonzero(np.array(cost) <= min(cost) + 1e-9)
        # The middle of the gap below the best cut, which holds no text.
        upper = np.log(cuts[least[0]] / (1 - cuts[least[0]]))
        lower = np.log(cuts[least[0] - 1] / (1 - cuts[least[0] - 1])) if least[0] else upper
        self.weights["offset"] += np.float32(np.log(THRESHOLD / (1 - THRESHOLD)) - (upper + lower) / 2)


def fit_quality(docs: DataFrame, labels: DataFrame, texts_per_label: int = TEXTS_PER_LABEL, seed: int = 7) -> ByteNet:
    """Trains on at most ``texts_per_label`` whole texts for each quality label (0 and 1), chosen by a hash.

    A document with several labels counts with the lowest. Null labels and texts are not used. Without labelled
    documents, the network keeps its first weights and its scores mean nothing.
    """
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = known.join(docs.where("text IS NOT NULL").select("doc_id").distinct(), "doc_id", "left_semi")
    chosen = None
    for value in (0, 1):
        own = known.where(F.col("quality") == value).orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(texts_per_label)
        chosen = own if chosen is None else chosen.unionByName(own)
    picked = {r["doc_id"]: r["quality"] for r in chosen.collect()}
    texts: dict[int, str] = {}
    if picked:
        # The list has at most 2 * texts_per_label ids, so the filter reaches the scan.
        for row in docs.where("text IS NOT NULL").select("doc_id", "text").where(F.col("doc_id").isin(*picked)).toLocalIterator():
            texts[row["doc_id"]] = max(row["text"], texts.get(row["doc_id"], ""))
    ids = sorted(texts)
    return ByteNet.fit([texts[i] for i in ids], [picked[i] for i in ids], seed=seed)


def score_quality(docs: DataFrame, net: ByteNet, threshold: float = THRESHOLD) -> DataFrame:
    """Adds ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on) to the given documents.

    A null text is scored as the empty text. Input columns but ones with these two names are kept.
    """
    def rate(texts: list[str | None]) -> list[tuple]:
        return [(float(s), int(s >= threshold)) for s in net.score(texts)]

    kept = [c for c in docs.columns if c.lower() not in ("score", "predicted", "found")]
    return docs.select(*kept, per_text(rate, SCHEMA)("text").alias("found")).select(*kept, "found.*")
