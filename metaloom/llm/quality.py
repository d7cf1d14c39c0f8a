"""Quality scores from two views of a document that teach each other.

One classifier reads the text (its three-byte sequences), the other only what is
around it: source, language, size and layout. Both start from the same labelled
documents. In each round, a pass over the whole corpus lets either view mark the documents
that it is as sure of as of the surest tenth of the labelled ones. What these look like to the other view
joins that view's training set, as one mean per mark and group of sources, so the exchange covers
every document but stays small. At the end each view's score is
calibrated on labelled documents that neither was trained on, and the calibrated
log-odds are added, the prior counted once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_BUCKETS = 2048
SOURCE_BUCKETS = 64
LETTERS = np.array([(97 <= b <= 122) or b >= 128 for b in range(256)])
CAPITALS = np.array([65 <= b <= 90 for b in range(256)])
BLANKS = np.array([b in (9, 10, 11, 12, 13, 32) for b in range(256)])


def text_view(text: bytes) -> np.ndarray:
    """Hashed three-byte sequences, damped and scaled to length one."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(TEXT_BUCKETS, np.float32)
    key = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(21)
    counts = np.sqrt(np.bincount(key, minlength=TEXT_BUCKETS).astype(np.float32))
    return counts / np.linalg.norm(counts)


def page_view(text: bytes, source: str | None, lang: str | None) -> np.ndarray:
    """Source and language (hashed), size and layout."""
    data = np.frombuffer(text, np.uint8)
    words = text.split()
    size, n_words = max(1, len(data)), max(1, len(words))
    origin = np.zeros(SOURCE_BUCKETS, np.float32)
    for value in (f"source {source}", f"lang {lang}"):
        origin[zlib.crc32(value.encode()) % SOURCE_BUCKETS] = 1
    capitals, letters, blanks = (table[data].sum() / size for table in (CAPITALS, LETTERS, BLANKS))
    shape = [np.log1p(size) / 10, np.log1p(size / (text.count(b"\n") + 1)) / 10, capitals * 4, letters,
             (1 - capitals - letters - blanks) * 4, blanks * 4, size / n_words / 10,
             len(set(words)) / n_words, len(set(words)) / n_words ** 0.8, 1]
    return np.concatenate([origin, np.array(shape, np.float32)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, share: np.ndarray, start: np.ndarray | None = None,
                 penalty: float = 1e-4, steps: int = 100) -> np.ndarray:
    """Weights, of which the last is the intercept: the last column of ``x`` is 1.

    ``share`` is how much each row counts; both classes together count alike.
    """
    y, share = y.astype(np.float32), share.astype(np.float32)
    for label in (0, 1):
        share[y == label] *= 0.5 / max(1e-9, share[y == label].sum())
    rate = 4 / np.einsum("ij,ij->i", x, x).max()
    weights = ahead = np.zeros(x.shape[1], np.float32) if start is None else start
    for step in range(steps if start is None else steps // 4):
        slope = x.T @ (share * (_sigmoid(x @ ahead) - y)) + penalty * ahead
        last, weights = weights, ahead - rate * slope
        ahead = weights + step / (step + 3) * (weights - last)
    return weights


def _calibrate(scores: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn scores into log-odds (Newton's method).

    Targets are kept off 0 and 1 as in Platt's method, so that separable classes
    do not give infinite odds.
    """
    good, bad = (y == 1).sum(), (y == 0).sum()
    target = np.where(y == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    x = np.stack([scores, np.ones_like(scores)], 1).astype(np.float64)
    ab = np.array([0.0, np.log((good + 1) / (bad + 1))])
    for _ in range(50):
        p = _sigmoid(x @ ab)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (p - target))
        ab -= np.clip(step, -2, 2)
    return float(ab[0]), float(ab[1])


@dataclass
class QualityModel:
    """Weights of both views, their calibrations, and the prior log-odds."""

    weights: tuple[np.ndarray, np.ndarray]
    scales: tuple[tuple[float, float], tuple[float, float]]
    prior: float

    def log_odds(self, views: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return tuple(a * (x @ w) + b for w, x, (a, b) in zip(self.weights, views, self.scales))

    def scores(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probabilities of good quality, by either view and by both."""
        text, page = self.log_odds(_views(batch))
        return _sigmoid(text), _sigmoid(page), _sigmoid(text + page - self.prior)


def _views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Both views of documents with columns text, source and lang."""
    texts = [text.as_py() or b"" for text in batch["text"]]
    about = zip(texts, batch["source"].to_pylist(), batch["lang"].to_pylist())
    # Filled in place: a list of rows would take as much memory again, which a worker keeps.
    words = np.ones((len(texts), TEXT_BUCKETS + 1), np.float32)
    for row, text in zip(words, texts):
        row[:-1] = text_view(text)
    return words, np.stack([page_view(*a) for a in about])


def _columns(documents: DataFrame, *more: str) -> DataFrame:
    return documents.select(*more, F.col("text").cast("binary"), F.col("source").cast("string"),
                            F.col("lang").cast("string"))


def _marked(documents: DataFrame, weights: list[np.ndarray], sure: list[tuple[float, float]]) -> pa.Table:
    """What documents look like to one view that the other is sure of, over the whole corpus.

    One row per learning view, mark and group of sources: view, mark, n and the sum of
    the features. ``sure`` has each view's scores below and above which it marks.
    """
    shared = documents.sparkSession.sparkContext.broadcast((weights, sure))
    kind = "view int, mark int, origin int, n bigint, features binary"
    schema = pa.schema([("view", pa.int32()), ("mark", pa.int32()), ("origin", pa.int32()), ("n", pa.int64()),
                        ("features", pa.binary())])

    def rows(sums: dict[tuple[int, int, int], list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, (*key, n, total.tobytes())))
                                           for key, (n, total) in sums.items()], schema)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (weights, sure), sums = shared.value, {}
        for batch in batches:
            if not batch.num_rows:
                continue
            views = _views(batch)
            origin = np.array([zlib.crc32(f"source {s}".encode()) % SOURCE_BUCKETS for s in batch["source"].to_pylist()])
            for view in (0, 1):
                scores = views[view] @ weights[view]
                for said, chosen in enumerate((scores < sure[view][0], scores > sure[view][1])):
                    for group in np.unique(origin[chosen]):
                        found = views[1 - view][chosen & (origin == group)]
                        held = sums.setdefault((1 - view, said, int(group)), [0, 0])
                        held[0] += len(found)
                        held[1] = held[1] + found.sum(axis=0, dtype=np.float64)
        yield rows(sums)

    def add(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = total = 0
        for part in parts:
            n += sum(part["n"].to_pylist())
            total = total + sum(np.frombuffer(f.as_py()) for f in part["features"])
        yield rows({tuple(k.as_py() for k in key[:3]): [n, total]})

    sums, groups = _columns(documents).mapInArrow(mark, kind), ["view", "mark", "origin"]
    # In two steps, as every task has a sum for each group.
    return (sums.groupBy(*groups, F.spark_partition_id() % 64).applyInArrow(add, kind)
            .groupBy(*groups).applyInArrow(add, kind).toArrow())


def fit_quality(documents: DataFrame, labels: DataFrame, label_rows: int = 4000, rounds: int = 2,
                trust: float = 0.5) -> QualityModel | None:
    """Fit both views on ``label_rows`` labelled documents, chosen by hash of the id, and on the rest of the corpus.

    Marks count ``trust`` as much as labels. Of documents that share a labelled id, one counts. None if a class has
    fewer than eight labelled documents.
    """
    known = (labels.where("quality IN (0, 1) AND doc_id IS NOT NULL")
             .groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
             .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(label_rows))
    # The ids are few by construction, so they go to the documents.
    found = (_columns(documents, "doc_id").join(F.broadcast(known), "doc_id").groupBy("doc_id", "quality")
             .agg(F.min(F.struct("text", "source", "lang")).alias("said")).select("quality", "said.*", "doc_id"))
    kind = "doc_id bigint, quality int, text_view binary, page_view binary"

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            views = _views(batch) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), batch["quality"],
                 *(pa.array([row.astype(np.float32).tobytes() for row in v], pa.binary()) for v in views)],
                names=["doc_id", "quality", "text_view", "page_view"])

    rows = found.mapInArrow(features, kind).toArrow().sort_by("doc_id")
    y = rows["quality"].to_numpy()
    if min((y == 0).sum(), (y == 1).sum()) < 8:
        return None
    views = [np.frombuffer(b"".join(rows[c].to_pylist()), np.float32).reshape(len(y), -1) for c in ("text_view", "page_view")]
    held = np.arange(len(y)) % 4 == 3
    train, marks = [x[~held] for x in views], y[~held]
    count = np.ones(len(marks))
    weights = [fit_logistic(x, marks, count) for x in train]
    for _ in range(rounds):
        scores = [x[held] @ w for x, w in zip(views, weights)]
        sure = [(min(0, np.quantile(s[y[held] == 0], 0.1)), max(0, np.quantile(s[y[held] == 1], 0.9))) for s in scores]
        exchanged = _marked(documents, weights, sure)
        for view in (0, 1):
            learned = exchanged.filter(pa.compute.equal(exchanged["view"], view))
            if not len(learned):
                continue
            n = learned["n"].to_numpy().astype(float)
            means = np.stack([np.frombuffer(f.as_py()) for f in learned["features"]]) / n[:, None]
            said, share = learned["mark"].to_numpy(), np.concatenate([count, n])
            for label in (0, 1):
                of = np.flatnonzero(said == label)
                share[len(count) + of] *= trust * (marks == label).sum() / max(1, n[of].sum())
            weights[view] = fit_logistic(np.concatenate([train[view], means.astype(np.float32)]),
                                         np.concatenate([marks, said]), share, weights[view])
    scales = tuple(_calibrate(x[held] @ w, y[held]) for w, x in zip(weights, views))
    return QualityModel(tuple(weights), scales, float(np.log((y == 1).sum() / (y == 0).sum())))


def score_quality(documents: DataFrame, labels: DataFrame, least: float = 0.1, **sample: int) -> DataFrame:
    """Score every document: doc_id, text_score, page_score, quality_score, kept.

    Scores are probabilities of good quality, by either view and by both. kept is
    false below ``least``, which is low so that good documents stay. Null texts are read
    as empty. Without enough labels of both classes nothing is judged: scores are null and
    all documents are kept.
    Repeated rows each give a row; of contradicting labels the better counts.
    """
    model = fit_quality(documents, labels, **sample)
    if model is None:
        unknown = F.lit(None).cast("double")
        return documents.select("doc_id", unknown.alias("text_score"), unknown.alias("page_score"),
                                unknown.alias("quality_score"), F.lit(True).alias("kept"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], *(pa.array(s, pa.float64()) for s in shared.value.scores(batch))],
                    names=["doc_id", "text_score", "page_score", "quality_score"])

    return (_columns(documents, "doc_id").mapInArrow(
        score, "doc_id bigint, text_score double, page_score double, quality_score double")
        .withColumn("kept", F.col("quality_score") >= least))


def drop_poor(documents: DataFrame, labels: DataFrame, least: float = 0.1) -> DataFrame:
    """The documents that are kept, with all their columns.

    Each row is judged by its own text, so null and repeated ids are no matter. Rows
    stay where they are: none are joined or moved.
    """
    model = fit_quality(documents, labels)
    if model is None:
        return documents
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                read = pa.RecordBatch.from_arrays([batch["text"].cast(pa.binary()), *(batch[c].cast(pa.string()) for c in ("source", "lang"))],
                                                  names=["text", "source", "lang"])
                yield batch.filter(pa.array(shared.value.scores(read)[2] >= least))

    return documents.mapInArrow(choose, documents.schema)
