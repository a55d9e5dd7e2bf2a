"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over all words of the labelled examples. A word that
toxic examples use more than others weighs more, by how unlikely that is to be
chance; otherwise the topic of a text would outweigh a single rude word. The
examples with the highest cosine vote, each by its cosine. They are found
exactly, through an inverted index in blocks of similar examples. For each word
a block knows its highest weight, which bounds the cosine of all its examples.
Blocks that cannot hold one of the nearest examples are skipped. One task builds
the index and writes it to the session's shared folder, where the workers read it.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from changeyard.llm.shared import file_system, stored
from changeyard.llm.words import byte_codes, hash_words
from changeyard.sources.tables import read_table
from changeyard.workspace import run_folder, ship_package

#: Labelled examples that are learnt from, at most about; the hash of the id picks them.
EXAMPLES = 16_000
#: Log-likelihood ratio from which a word tells toxic texts from others (one in a thousand by chance).
LEAST_RATIO = 10.83
#: Examples that vote.
NEAREST = 15
#: Weight of the expected share of toxic examples among the votes.
PRIOR_WEIGHT = 1.0
#: A word is common if at least one in so many examples uses it.
COMMON = 16
#: Texts compared with the examples at a time.
BATCH = 128
#: Examples of one block, and how many blocks are looked at before any is skipped.
BLOCK, FIRST_BLOCKS = 128, 2
#: Score from which a text is called toxic.
THRESHOLD = 0.3

#: Words are runs of letters and digits; punctuation parts them.
LETTERS = byte_codes(b"'" + bytes(range(48, 58)) + bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))

#: Term numbers, and a count or weight of each.
Terms = tuple[np.ndarray, np.ndarray]


def term_counts(texts: list[bytes], terms: np.ndarray) -> list[Terms]:
    """(term numbers, counts) of each text, for hashed and sorted ``terms``."""
    hashes, counts = hash_words(texts, LETTERS)
    if not len(terms):
        return [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(texts)
    place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    hit = np.flatnonzero(terms[place] == hashes)
    borders = np.searchsorted(hit, np.append(0, np.cumsum(counts)))
    return [np.unique(place[hit[a:b]], return_counts=True) for a, b in zip(borders, borders[1:])]


class Example(NamedTuple):
    """A labelled text: the numbers of its terms, and how often it uses each."""

    doc_id: int
    toxic: int
    terms: np.ndarray
    counts: np.ndarray


@dataclass
class Examples:
    """Inverted index over the vectors of labelled examples."""

    terms: np.ndarray
    #: Weight of each term: its rarity, raised for terms of toxic examples.
    rarity: np.ndarray
    #: Whether a term tells toxic examples from others.
    telling: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    #: Place of each example in the order of ids, which decides between equal cosines.
    place: np.ndarray
    #: Examples and weights by term, and where the postings of each term begin.
    postings: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    #: Share of toxic ones among all examples, and among those without telling terms.
    prior: float
    without_telling: float

    @cached_property
    def borders(self) -> np.ndarray:
        """First example of each block."""
        return np.arange(0, len(self.ids), BLOCK)

    @cached_property
    def common(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row of each term or -1, weights of the common terms by example, their highest weights by block)."""
        chosen = np.flatnonzero(np.diff(self.offsets) * COMMON >= max(1, len(self.ids)))
        rows, dense = np.full(len(self.terms), -1), np.zeros((len(chosen), len(self.ids)))
        rows[chosen] = np.arange(len(chosen))
        for row, term in zip(dense, chosen):
            own = slice(self.offsets[term], self.offsets[term + 1])
            row[self.postings[own]] = self.weights[own]
        return rows, dense, np.maximum.reduceat(dense, self.borders, axis=1)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("common", "borders")}

    def vector(self, found: Terms) -> np.ndarray:
        weights = (1 + np.log(found[1])) * self.rarity[found[0]]
        return weights / np.sqrt((weights ** 2).sum())

    def _parts(self, vectors: list[Terms]) -> tuple[np.ndarray, np.ndarray]:
        """(weights of the common terms, what all other terms add to the cosine with every example) of each vector."""
        rows, dense, _ = self.common
        queries, rest = np.zeros((len(vectors), len(dense))), np.zeros((len(vectors), len(self.ids)))
        for query, row, (terms, vector) in zip(queries, rest, vectors):
            is_common = rows[terms] >= 0
            query[rows[terms[is_common]]] = vector[is_common]
            terms, vector = terms[~is_common], vector[~is_common]
            begin, sizes = self.offsets[terms], self.offsets[terms + 1] - self.offsets[terms]
            postings = np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)
            row += np.bincount(self.postings[postings], np.repeat(vector, sizes) * self.weights[postings], len(row))
        return queries, rest

    def cosines(self, vectors: list[Terms]) -> np.ndarray:
        """Cosine of each vector (terms, weights) with the examples of every block that may hold one of its nearest; -1 for all others."""
        _, dense, highest = self.common
        queries, rest = self._parts(vectors)
        bounds = queries @ highest + np.maximum.reduceat(rest, self.borders, axis=1)
        cosines = np.full(rest.shape, -1.0)

        def look(wanted: np.ndarray) -> None:
            for block in np.flatnonzero(wanted.any(axis=0)).tolist():
                texts, own = np.flatnonzero(wanted[:, block]), slice(block * BLOCK, (block + 1) * BLOCK)
                cosines[texts, own] = queries[texts] @ dense[:, own] + rest[texts, own]

        first = bounds >= np.partition(bounds, -min(FIRST_BLOCKS, bounds.shape[1]), axis=1)[:, [-min(FIRST_BLOCKS, bounds.shape[1])]]
        look(first)
        last = max(0, len(self.ids) - NEAREST)
        least = np.partition(cosines, last, axis=1)[:, [last]]
        look(~first & (bounds >= least - 1e-8))
        return cosines

    def all_nearest(self, vectors: list[Terms]) -> list[tuple[np.ndarray, np.ndarray]]:
        """(examples, cosines) of the nearest examples of each vector, nearest first, ties to the smaller id."""
        if not len(self.ids):
            return [(np.zeros(0, np.int64), np.zeros(0))] * len(vectors)
        cosines, last = self.cosines(vectors), max(0, len(self.ids) - NEAREST)
        found = []
        for row, least in zip(cosines, np.partition(cosines, last, axis=1)[:, last]):
            best = np.flatnonzero((row > 0) & (row >= least - 2e-9))
            best = best[np.lexsort((self.place[best], -row[best].round(9)))[:NEAREST]]
            found.append((best, row[best]))
        return found

    def nearest(self, terms: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """:meth:`all_nearest` for one vector."""
        return self.all_nearest([(terms, vector)])[0]

    def scores(self, texts: list[Terms]) -> list[tuple[float, list[int]]]:
        """Share of toxic votes, and the examples that voted, for the (terms, counts) of each text."""
        rows = [(self.without_telling, [])] * len(texts)
        known = [i for i, (terms, _) in enumerate(texts) if len(terms)]
        for at in range(0, len(known), BATCH):
            part = known[at:at + BATCH]
            for i, (best, cosines) in zip(part, self.all_nearest([(texts[i][0], self.vector(texts[i])) for i in part])):
                prior = self.prior if self.telling[texts[i][0]].any() else self.without_telling
                votes = (cosines * self.toxic[best]).sum() + PRIOR_WEIGHT * prior
                rows[i] = float(votes / (cosines.sum() + PRIOR_WEIGHT)), self.ids[best].tolist()
        return rows


def toxic_ratio(toxic_uses: np.ndarray, uses: np.ndarray, toxic: int, examples: int) -> np.ndarray:
    """Log-likelihood ratio of terms that toxic examples use more than others; 0 for all other terms."""
    def part(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return observed * np.log(np.maximum(observed, 0.5) / np.maximum(expected, 1e-9))

    others, rate = examples - toxic, uses / max(1, examples)
    ratio = 2 * (part(toxic_uses, toxic * rate) + part(uses - toxic_uses, others * rate)
                 + part(toxic - toxic_uses, toxic * (1 - rate)) + part(others - uses + toxic_uses, others * (1 - rate)))
    return np.where(toxic_uses * others > (uses - toxic_uses) * toxic, np.maximum(ratio, 0), 0)


def build_index(terms: np.ndarray, rows: list[Example]) -> Examples:
    """Index of labelled examples over hashed and sorted ``terms``."""
    rows = sorted(rows, key=lambda r: (r.doc_id, np.asarray(r.terms, np.int64).tobytes()))
    toxic = np.array([r.toxic for r in rows], float)
    sizes = np.array([len(r.terms) for r in rows], np.int64)
    term = np.concatenate([np.zeros(0, np.int64), *(np.asarray(r.terms, np.int64) for r in rows)])
    count = np.concatenate([np.zeros(0), *(np.asarray(r.counts, float) for r in rows)])
    example = np.repeat(np.arange(len(rows)), sizes)
    uses = np.bincount(term, minlength=len(terms))
    ratio = toxic_ratio(np.bincount(term, toxic[example], len(terms)), uses, toxic.sum(), len(rows))
    rarity, telling = np.log1p(len(rows) / np.maximum(uses, 1)) * (1 + ratio), ratio >= LEAST_RATIO
    prior = (toxic.sum() + 0.5) / (len(rows) + 1)
    plain = toxic[np.bincount(example, telling[term], len(rows)) == 0]
    # Texts without words are like no other.
    used = sizes > 0
    example = (np.cumsum(used) - 1)[example]
    weight = (1 + np.log(count)) * rarity[term]
    weight /= np.sqrt(np.bincount(example, weight ** 2))[example]
    # Examples that share their most telling frequent word, mostly those of one language, get into one block.
    frequent = np.flatnonzero(uses[term] * COMMON >= len(rows))
    heaviest = np.zeros(used.sum(), np.int64)
    by_weight = frequent[np.argsort(count[frequent], kind="stable")]
    heaviest[example[by_weight]] = term[by_weight]
    place = np.argsort(heaviest, kind="stable")
    example = np.argsort(place)[example]
    order = np.argsort(term, kind="stable")
    return Examples(terms, rarity, telling, np.array([r.doc_id for r in rows], np.int64)[used][place], toxic[used][place], place,
                    example[order].astype(np.int32), weight[order], np.append(0, np.cumsum(uses)),
                    prior, (plain.sum() + prior) / (len(plain) + 1))


def learn(docs: DataFrame, labels: DataFrame, most: int = EXAMPLES) -> str | None:
    """File with the index of about ``most`` labelled documents at most; None if there are none.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows with null in either
    are left out, and any 1 makes a repeated id toxic). Examples with the same
    text count once.
    """
    labels = (labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").alias("example"))
              .agg(F.max(F.col("toxic").cast("long")).alias("toxic")))
    share = min(1_000_000, int(1_000_000 * most / max(1, labels.count())) + 1)
    picked = stored(labels.where(F.pmod(F.xxhash64("example"), F.lit(1_000_000)) < share), "labelled_ids")
    examples = stored(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                      .join(picked, F.col("doc_id") == F.col("example"))
                      .groupBy(F.xxhash64("text").alias("hash"))
                      .agg(F.min(F.struct("doc_id", "text")).alias("one"), F.max("toxic").alias("toxic"))
                      .select("one.*", "toxic"), "labelled_examples")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, sizes = hash_words([t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()], LETTERS)
            found = [np.unique(own, return_counts=True) for own in np.split(hashes, np.cumsum(sizes)[:-1])]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "toxic": batch["toxic"], "hashes": [h.tobytes() for h, _ in found],
                "counts": [c.tobytes() for _, c in found]})

    folder = run_folder(docs.sparkSession, "toxicity_index")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))]
        terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(h, np.uint64) for _, _, h, _ in found)]))
        index = build_index(terms, [Example(i, toxic, np.searchsorted(terms, np.frombuffer(h, np.uint64)),
                                            np.frombuffer(c, np.int64)) for i, toxic, h, c in found])
        store, root = file_system(folder)
        store.create_dir(root)
        name = f"{uuid.uuid4().hex}.index"
        with store.open_output_stream(f"{root}/{name}") as out:
            pickle.dump(index, out, protocol=5)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    built = (examples.mapInArrow(count, "doc_id long, toxic long, hashes binary, counts binary")
             .repartition(1).mapInArrow(build, "path string").collect())
    return built[0].path if built else None


def _index(path: str | None) -> Examples:
    if path is None:
        return build_index(np.zeros(0, np.uint64), [])
    store, place = file_system(path)
    with store.open_input_stream(place) as stored_index:
        return pickle.load(stored_index)


def with_scores(docs: DataFrame, examples: str | None) -> DataFrame:
    """``docs`` with ``toxicity``: a ``score`` from 0 to 1 and the ids of the ``evidence``, nearest example first.

    ``examples`` is what :func:`learn` returns. Every text is read whole. A text without any word of the examples has no evidence,
    and gets the share of toxic ones among the examples without telling words.
    """
    kind = pa.struct([("score", pa.float64()), ("evidence", pa.list_(pa.int64()))])

    @arrow_udf("struct<score: double, evidence: array<long>>")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Read once for each task, and gone after it.
        index = _index(examples)
        for texts in batches:
            rows = []
            for at in range(0, len(texts), 512):
                part = [t or b"" for t in texts[at:at + 512].cast(pa.binary()).to_pylist()]
                rows += index.scores(term_counts(part, index.terms))
            yield pa.array([{"score": score, "evidence": ids} for score, ids in rows], kind)

    ship_package()
    return docs.withColumn("toxicity", toxicity("text"))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels; the rest is held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return (with_scores(docs.select("doc_id", "text"), learn(docs, labels.where(~held_out)))
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "toxicity.*")
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
