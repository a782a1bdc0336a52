"""Language of texts and of the words in them, by a linear-chain conditional random field.

Each word gets a score per language from its n-grams, affixes and the whole word as a lexicon
entry; learned transitions say how likely a text is to switch. Forward-backward gives every
word its probability per language, and a text's language is the one with the highest mean.

Weights are learned from a bounded sample of labelled texts, cut into spans and strung together
across languages, so that switches occur in training. Every labelled language is learned. All
features are hashed into one table with a column per language, which is what gets broadcast.

A null text or one without letters is ``und`` with score 0. Texts of any length are labelled
whole. Repeated rows are treated alike; an empty table gives an empty result. Without labelled
texts every text is ``und``. Columns of the input named like an added one are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alumstar.llm.text_arrays import BLOCK_BYTES, blocks, runs, span_hashes

#: Labelled texts used per language, and the characters after which no further text is added.
SAMPLE_TEXTS = 150
SAMPLE_CHARS = 2_000_000
#: Parts of a language whose texts are ranked apart before the best of all parts are.
RANK_PARTS = 16
UNKNOWN = "und"
#: A text below this mean word probability has no main language.
LEAST_SCORE = 0.4

TABLE_BITS = 17
NGRAMS = (2, 3, 4)
AFFIX_BYTES = (3, 5)
SPAN_WORDS = 24  # mean length of a one-language span in training
CHAIN_WORDS = 64
BLOCK_WORDS = 128
#: Up to so many languages, texts are labelled in blocks of full size; beyond, a block shrinks as
#: the pairs of languages grow, which keeps its memory the same.
FULL_BLOCK_LANGUAGES = 64
EPOCHS = 4

_LETTER = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int32)


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(gram slots, first gram of each word, word and affix slots, first word of each text).

    A word is a run of letters; its n-grams include the blanks around it.
    """
    letter = _LETTER[data]
    starts, ends = runs(letter, offsets)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros((1 + 2 * len(AFFIX_BYTES), 0), np.int32), first
    # Words side by side with one blank before each and one after the last.
    sizes = ends - starts + 1
    begins = np.cumsum(sizes) - sizes
    line = np.full(int(sizes.sum()) + 1, 0x20, np.uint8)
    inside = np.ones(len(line), bool)
    inside[begins] = False
    inside[-1] = False
    line[inside] = _LOWER[data[letter]]
    accent = np.flatnonzero((line[1:] >= 0x80) & (line[1:] < 0x9F) & (line[:-1] == 0xC3)) + 1
    line[accent] += 0x20  # capital Latin letters with accents
    grams = []
    padded = np.concatenate([line, np.full(max(NGRAMS), 0x20, np.uint8)]).astype(np.uint64)
    code = padded[:len(line)]
    for n in range(2, max(NGRAMS) + 1):
        code = code << np.uint64(8) | padded[n - 1:n - 1 + len(line)]
        if n in NGRAMS:
            grams.append(_slots((code + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)))
    gram_slots = np.stack(grams, 1)[:-1]
    word_starts, word_ends = begins + 1, begins + sizes
    own = [_slots(span_hashes(line, word_starts, word_ends))]
    for k, size in enumerate(AFFIX_BYTES):
        for side, (a, b) in enumerate(((word_starts, np.minimum(word_starts + size, word_ends)), (np.maximum(word_ends - size, word_starts), word_ends))):
            own.append(_slots(span_hashes(line, a, b) * np.uint64(2 * (2 * k + side) + 3)))
    return gram_slots, np.append(begins, len(gram_slots)), np.stack(own), first


@dataclass
class Crf:
    """Weights per hashed feature and label, and log transition scores between labels."""

    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def word_scores(self, features: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        """Score of each word under each label."""
        grams, begins, own, _ = features
        if len(begins) < 2:
            return np.zeros((0, len(self.labels)), np.float32)
        per_place = self.weights[grams[:, 0]]
        for k in range(1, grams.shape[1]):
            per_place += self.weights[grams[:, k]]
        scores = np.add.reduceat(per_place, begins[:-1], axis=0) / np.diff(begins)[:, None].astype(np.float32)
        for slots in own:
            scores += self.weights[slots]
        return scores

    def word_probabilities(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of each label for each word."""
        return self._forward_backward(scores, first)[0]

    def _forward_backward(self, scores: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities and forward messages of each text's words, first[i] to first[i + 1].

        Texts are cut into blocks of ``BLOCK_WORDS``. A first pass carries every possible
        label through all blocks at once, which links the blocks of a text exactly; so the
        number of steps does not grow with the length of a text.
        """
        n_labels, words = len(self.labels), np.diff(first)
        if not words.sum():
            return np.zeros((0, n_labels)), np.zeros((0, n_labels))
        n_blocks = -(-words // BLOCK_WORDS)
        text = np.repeat(np.arange(len(words)), n_blocks)
        turn = np.arange(len(text)) - np.repeat(np.cumsum(n_blocks) - n_blocks, n_blocks)
        begins = first[text] + turn * BLOCK_WORDS
        sizes = np.minimum(first[text + 1] - begins, BLOCK_WORDS)
        emit = np.exp(scores - scores.max(1, keepdims=True)).astype(np.float64)
        step = np.exp(self.transitions - self.transitions.max())
        at = np.minimum(begins[:, None] + np.arange(BLOCK_WORDS), len(emit) - 1)
        norm = lambda x, axes: x / np.maximum(x.sum(axes, keepdims=True), 1e-300)

        # through[b, i, j]: from label i before block b to label j on its last word.
        through = np.broadcast_to(np.eye(n_labels), (len(text), n_labels, n_labels)).copy()
        if n_blocks.max() > 1:
            for k in range(BLOCK_WORDS):
                live = np.flatnonzero((sizes > k) & (n_blocks[text] > 1))
                through[live] = norm(through[live] @ step * emit[at[live, k]][:, None, :], (1, 2))
        enter, leave = np.ones((len(text), n_labels)), np.ones((len(text), n_labels))
        for k in range(1, n_blocks.max()):
            here = np.flatnonzero(turn == k)
            enter[here] = norm((enter[here - 1][:, None, :] @ through[here - 1])[:, 0], 1)
        for k in range(n_blocks.max() - 2, -1, -1):
            here = np.flatnonzero((turn == k) & (k + 1 < n_blocks[text]))
            leave[here] = norm((through[here + 1] @ leave[here + 1][:, :, None])[:, :, 0], 1)

        forward = np.empty((len(text), BLOCK_WORDS, n_labels))
        state = enter
        for k in range(min(BLOCK_WORDS, sizes.max())):
            state = norm((state @ step) * emit[at[:, k]], 1)
            forward[:, k] = state
        state, result, ahead = leave, np.zeros_like(emit), np.zeros_like(emit)
        for k in range(min(BLOCK_WORDS, sizes.max()) - 1, -1, -1):
            live = np.flatnonzero(sizes > k)
            result[begins[live] + k] = norm(forward[live, k] * state[live], 1)
            ahead[begins[live] + k] = forward[live, k]
            state[live] = norm((state[live] * emit[at[live, k]]) @ step.T, 1)
        return result, ahead

    @classmethod
    def fit(cls, texts: list[str], langs: list[str], seed: int = 1) -> Crf:
        """Maximise the likelihood of code-switched chains built from labelled texts (AdaGrad)."""
        labels = sorted(set(langs))
        model = cls(labels, np.zeros((1 << TABLE_BITS, len(labels)), np.float32), np.zeros((len(labels), len(labels))))
        if len(labels) < 2:
            return model
        rng = np.random.default_rng(seed)
        column = pa.array(texts, pa.large_string())
        _, data, offsets = next(blocks(column, 1 << 62))
        grams, begins, own, first = word_features(data, offsets)
        truth = np.repeat([labels.index(x) for x in langs], np.diff(first))
        cuts = np.union1d(np.flatnonzero(rng.random(len(truth)) < 1 / SPAN_WORDS), first[:-1][np.diff(first) > 0])
        span_sizes = np.diff(np.append(cuts, len(truth)))
        seen_weights, seen_steps = np.full_like(model.weights, 1e-6), np.full_like(model.transitions, 1e-6)
        chains = 128
        for _ in range(EPOCHS):
            mixed = rng.permutation(len(cuts))
            order = np.repeat(cuts[mixed] - np.cumsum(span_sizes[mixed]) + span_sizes[mixed], span_sizes[mixed]) + np.arange(len(truth))
            for top in range(0, len(order), chains * CHAIN_WORDS):
                words = order[top:top + chains * CHAIN_WORDS]
                bounds = np.append(np.arange(0, len(words), CHAIN_WORDS), len(words))
                lengths = begins[words + 1] - begins[words]
                stops = np.cumsum(lengths)
                places = np.repeat(begins[words] - stops + lengths, lengths) + np.arange(stops[-1])
                part = (grams[places], np.append(stops - lengths, stops[-1]), own[:, words], bounds)
                scores = model.word_scores(part)
                chance, ahead = model._forward_backward(scores, bounds)
                off = -chance
                off[np.arange(len(words)), truth[words]] += 1
                joined = np.ones(len(words), bool)
                joined[bounds[:-1]] = False
                right = np.flatnonzero(joined)
                # Probability of each pair of neighbouring labels, given all words of the chain.
                pair = ahead[right - 1][:, :, None] * np.exp(model.transitions)
                pair *= (chance[right] / np.maximum(pair.sum(1), 1e-300))[:, None, :]
                steps = -pair.sum(0)
                np.add.at(steps, (truth[words[right - 1]], truth[words[right]]), 1)
                change = np.zeros_like(model.weights)
                spread = np.repeat((off / lengths[:, None]).astype(np.float32), lengths, axis=0)
                for k in range(grams.shape[1]):
                    np.add.at(change, part[0][:, k], spread)
                for slots in part[2]:
                    np.add.at(change, slots, off.astype(np.float32))
                seen_weights += change**2
                seen_steps += steps**2
                model.weights += 0.3 * change / np.sqrt(seen_weights)
                model.transitions += 0.1 * steps / np.sqrt(seen_steps)
        return model

    def label_texts(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        """Language and its mean word probability, for each text."""
        names, scores = [], []
        block_bytes = BLOCK_BYTES * FULL_BLOCK_LANGUAGES**2 // max(FULL_BLOCK_LANGUAGES, len(self.labels))**2
        for row, data, offsets in blocks(texts, block_bytes):
            features = word_features(data, offsets)
            first = features[3]
            chance = self.word_probabilities(self.word_scores(features), first)
            running = np.concatenate([np.zeros((1, len(self.labels))), np.cumsum(chance, 0)])
            mean = (running[first[1:]] - running[first[:-1]]) / np.maximum(np.diff(first), 1)[:, None]
            ascii_letters = np.concatenate([[0], np.cumsum(_LETTER[data] & (data < 0x80))])[offsets]
            for k in range(len(mean)):
                # Bytes beyond ASCII may be letters or signs; only texts without others need a look.
                known = first[k + 1] > first[k] and (ascii_letters[k + 1] > ascii_letters[k] or any(map(str.isalpha, texts[row + k].as_py())))
                best = int(mean[k].argmax()) if known and len(self.labels) else -1
                names.append(self.labels[best] if best >= 0 else UNKNOWN)
                scores.append(min(1.0, max(0.0, float(mean[k, best]))) if best >= 0 else 0.0)
        return names, scores


def fit_languages(docs: DataFrame, usable: Column, text: str = "text", lang: str = "lang", sample_texts: int = SAMPLE_TEXTS,
                  sample_chars: int = SAMPLE_CHARS) -> Crf:
    """Learn every language from at most ``sample_texts`` different texts of it.

    Texts are taken whole, in the order of their hashes, until they hold ``sample_chars`` characters.
    """
    labelled = docs.where(usable & F.col(lang).isNotNull() & (F.length(F.col(text)) > 0)).select(
        F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text"))
    # Copies count once. Ranking in parts first leaves RANK_PARTS * sample_texts rows for a language's last task.
    by_hash = Window.partitionBy("lang").orderBy("key")
    in_part = Window.partitionBy("lang", F.pmod("key", F.lit(RANK_PARTS))).orderBy("key")
    before = F.sum("chars").over(by_hash.rowsBetween(Window.unboundedPreceding, -1))
    keys = (labelled.select("lang", F.xxhash64("text").alias("key"), F.length("text").alias("chars")).distinct()
            .withColumn("n", F.row_number().over(in_part)).where(F.col("n") <= sample_texts)
            .withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= sample_texts)
            .withColumn("before", before).where(F.coalesce("before", F.lit(0)) < sample_chars).select("key").distinct())
    sample = (labelled.withColumn("key", F.xxhash64("text")).join(F.broadcast(keys), "key")
              .dropDuplicates(["key", "lang"]).orderBy("key", "lang").collect())
    return Crf.fit([r["text"] for r in sample], [r["lang"] for r in sample])


def identify_languages(docs: DataFrame, model: Crf, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(texts: pa.Array) -> pa.Array:
        names, scores = shared.value.label_texts(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    udf = F.arrow_udf(label, "struct<lang_pred:string,score:double>").asNondeterministic()
    return (docs.withColumn("_language", udf(F.col(text).cast("string")))
            .withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop("_language"))


def keep_known_languages(docs: DataFrame, model: Crf, text: str = "text", least_score: float = LEAST_SCORE) -> DataFrame:
    """Rows whose text is mostly in one learned language; columns stay as they are."""
    found = identify_languages(docs.select(F.struct("*").alias("_row"), F.col(text).alias("_text")), model, "_text")
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score)).select("_row.*")


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, told by a checksum of their id, from which nothing is learned."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned without the held-out quarter."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_languages(docs, ~held_out())
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
