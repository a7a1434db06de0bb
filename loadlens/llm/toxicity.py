"""Scores toxicity by comparing two Kneser-Ney language models.

One model knows toxic texts, the other ordinary ones. As in Kneser-Ney smoothing, a word's chance depends on how many
different words precede it, not on how often it occurs, so a text that repeats itself has no more weight than
another. What neither class has seen often backs off to counts that both share, with the same
weight in both, so rare and unknown expressions speak for neither side.

The score rests on two log-likelihood ratios, both per word: that of the whole text, and that of the expression
that leans most to the toxic side, since a long text can be toxic in three words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.logistic import fit_logistic, population_weights
from loadlens.llm.sampling import in_fold, text_column, training_texts
from loadlens.llm.tables import read_documents, save
from loadlens.llm.words import ALNUM, chunks, find_words, mix, pieces

# Counts up to this one are left to the shared backoff.
DISCOUNT = 4.0
SIDES = ("ordinary", "toxic")
# Parts into which the pairs of a word are dealt, so that no task gets all pairs of a common one.
PARTS = 8
# Known words in a block (64 MB).
BLOCK_WORDS = 4_000_000
COMPARED = ("greatest", "total", "known", "words")
# Length of the bit map of labelled documents (16 MB).
MAP_BITS = 1 << 27


def _equal_backoff(spreads: list[tuple[np.ndarray, np.ndarray]], discount: float) -> list[float]:
    """A discount for each class that leaves the same share of its counts to the backoff.

    `spreads` has the different counts of each class, and how many words have each.
    """
    def share(counts: np.ndarray, words: np.ndarray, cut: float) -> float:
        return np.minimum(counts, cut) @ words / max(counts @ words, 1)

    least = max(share(*spread, discount) for spread in spreads)
    cuts = []
    for counts, words in spreads:
        low, high = 0.0, float(counts.max(initial=1))
        for _ in range(40):
            middle = (low + high) / 2
            low, high = (middle, high) if share(counts, words, middle) < least else (low, middle)
        cuts.append(high)
    return cuts


@dataclass
class WordRatios:
    """A block of the words that a class knows well: their hashes, sorted, and the log ratio of their chances (toxic to ordinary)."""

    words: np.ndarray
    ratios: np.ndarray

    def compare(self, column: pa.Array) -> np.ndarray:
        """For each text: the greatest ratio, the sum of all, how many words the block has, and how many words there are."""
        words = find_words(column, ALNUM, lower=True)
        hashes, counts = words.hashes(), words.counts
        result = np.zeros((len(column), 4))
        result[:, 0], result[:, 3] = -np.inf, counts
        if len(hashes) and len(self.words):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            known = self.words[at] == hashes
            ratios = np.where(known, self.ratios[at], 0.0)
            filled = counts > 0
            begin = words.first[:-1][filled]
            result[filled, 0] = np.maximum.reduceat(np.where(known, ratios, -np.inf), begin)
            result[filled, 1] = np.add.reduceat(ratios, begin)
            result[filled, 2] = np.add.reduceat(known.astype(int), begin)
        return result


def _greatest_and_mean(compared: np.ndarray) -> np.ndarray:
    """Greatest and mean ratio over all words of each text, where unknown words have a ratio of 0; 0 without words."""
    greatest, total, known, words = compared.T
    greatest = np.where(known < words, np.maximum(greatest, 0), np.where(words > 0, greatest, 0))
    return np.column_stack([greatest, total / np.maximum(words, 1)])


@dataclass
class ToxicityModel:
    """The known words in blocks of bounded size, each broadcast, and how greatest and mean ratio become a probability."""

    blocks: list
    scale: np.ndarray


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word with the one before it (0 at the start of a text), once for each label in a chunk of texts.

    The pairs of a word are dealt to a few parts by the word before, and equal words stand side by side, which takes less space when shuffled.
    So does half a hash: with their part, the words before one word are told apart by 35 bits, and of a million different ones about 15 are missed.
    """
    for batch in batches:
        for chunk in chunks(batch):
            words = find_words(chunk.column("text"), ALNUM, lower=True)
            hashes = words.hashes()
            before = np.append(np.uint64(0), hashes)[: len(hashes)]
            before[words.first[:-1][words.counts > 0]] = 0
            toxic = chunk.column("label").to_numpy(zero_copy_only=False)[words.document_of_word()] == 1
            _, once = np.unique(mix(hashes + mix(before + mix(toxic.astype(np.uint64)))), return_index=True)
            part = before[once] % np.uint64(PARTS)
            order = np.lexsort((part, hashes[once]))
            once = once[order]
            columns = {"part": part[order].astype(np.int32), "word": hashes[once].view(np.int64), "previous": (before[once] >> np.uint64(32)).astype(np.uint32).view(np.int32), "toxic": toxic[once]}
            yield pa.record_batch({name: pa.array(values) for name, values in columns.items()})


def _labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """text and label of every labelled document.

    Labels grow with the corpus, so they are merged and never broadcast. A bit map of their hashed ids, whose size is fixed,
    first sorts out most documents without a label, so that their texts are not moved.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(MAP_BITS))
    bits = labels.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.element_at(F.array(*[F.lit(1 << bit) for bit in range(8)]), (at % 8 + 1).cast("int"))) != 0
    texts = documents.where("text is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    likely = texts.withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "bucket").where(is_set)
    own = labels.select("doc_id", F.col("label").cast("int").alias("label"))
    return likely.select("doc_id", "text").join(own.hint("merge"), "doc_id").select("text", "label")


def count_preceding(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """How many different words precede each word, over all labelled texts: word (its hash), ordinary, toxic."""
    pairs = _labelled_texts(documents, labels).mapInArrow(_pairs, "part int, word long, previous int, toxic boolean")
    # One shuffle serves the next two steps, since both keep the pairs of a word and part together.
    dealt = pairs.repartition("word", "part")
    different = dealt.groupBy("word", "part", "previous").agg(F.max(~F.col("toxic")).alias("ordinary"), F.max("toxic").alias("toxic"))
    counted = different.groupBy("word", "part").agg(*[F.sum(F.col(side).cast("long")).alias(side) for side in SIDES])
    return counted.groupBy("word").agg(*[F.sum(side).alias(side) for side in SIDES])


def compare_words(counts: DataFrame) -> DataFrame:
    """The words that a class knows well, and the log ratio of their chances (toxic to ordinary): word, ratio.

    `counts` is what `count_preceding` returns. All other words have a ratio of 0. Only the different counts, and how many words have each, reach the driver.
    """
    spreads = []
    for side in SIDES:
        spread = counts.where(F.col(side) > 0).groupBy(side).agg(F.count("*").alias("words")).toArrow()
        spreads.append((spread.column(side).to_numpy().astype(float), spread.column("words").to_numpy().astype(float)))
    cuts = _equal_backoff(spreads, DISCOUNT)
    totals = [float(max(values @ words, 1)) for values, words in spreads]
    left = float(min(np.maximum(values - cut, 0) @ words / total for (values, words), cut, total in zip(spreads, cuts, totals)))
    kept = [F.greatest(F.col(side) - cut, F.lit(0.0)) / total for side, cut, total in zip(SIDES, cuts, totals)]
    shared = (F.col("ordinary") + F.col("toxic")) / float(max(sum(values @ words for values, words in spreads), 1)) * (1 - left)
    known = (F.col("ordinary") > cuts[0]) | (F.col("toxic") > cuts[1])
    return counts.where(known).select("word", F.log((kept[1] + shared) / (kept[0] + shared)).alias("ratio"))


def train(documents: DataFrame, labels: DataFrame, per_label: int = 4000) -> ToxicityModel:
    """Count the words of all labelled texts; `labels` has doc_id and label (1: toxic, 0: ordinary).

    Only the three numbers that turn ratios into a probability are fitted on a sample, of at most `per_label` texts of each
    label. Without texts, every score is 0.5. The driver holds one block of words at a time.
    """
    labels = labels.where("label in (0, 1)")
    rows = training_texts(documents, labels, per_label)
    if not rows.num_rows:
        return ToxicityModel([], np.zeros(3))
    ratios = save(compare_words(save(count_preceding(documents, labels), "word-counts")), "word-ratios")
    number = max(1, -(-ratios.count() // BLOCK_WORDS))
    texts = text_column(rows)
    compared, blocks = np.zeros((rows.num_rows, 4)), []
    compared[:, 0] = -np.inf
    for at in range(number):
        table = ratios.where(F.pmod("word", F.lit(number)) == at).toArrow().combine_chunks()
        names = table.column("word").to_numpy().view(np.uint64)
        order = np.argsort(names)
        block = WordRatios(names[order], table.column("ratio").to_numpy()[order])
        found = np.concatenate([block.compare(part) for part in pieces(texts)])
        compared = np.column_stack([np.maximum(compared[:, 0], found[:, 0]), compared[:, 1:3] + found[:, 1:3], found[:, 3]])
        blocks.append(documents.sparkSession.sparkContext.broadcast(block))
    toxic = rows.column("label").to_numpy().astype(int)
    counts = {0: 0, 1: 0} | {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    return ToxicityModel(blocks, fit_logistic(_greatest_and_mean(compared), toxic, population_weights(toxic, counts)))


def _compare(block):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch):
                found = dict(zip(COMPARED, map(pa.array, block.value.compare(chunk.column("text")).T)))
                yield pa.record_batch({"doc_id": chunk.column("doc_id"), "text_hash": chunk.column("text_hash")} | found)

    return run


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Probability that each text is toxic: doc_id, score. Texts that are null or have no words get the score of a harmless one.

    Rows without a doc_id are left out.
    """
    texts = read_documents(documents).withColumn("text_hash", F.xxhash64("text"))
    schema = f"doc_id long, text_hash long, {', '.join(f'{name} double' for name in COMPARED)}"
    blocks = [texts.mapInArrow(_compare(block), schema) for block in model.blocks]
    if not blocks:
        return texts.select("doc_id", F.lit(0.5).alias("score"))
    found = blocks[0]
    if len(blocks) > 1:
        for more in blocks[1:]:
            found = found.union(more)
        # Each block reports every row. Equal rows are merged too, and come back as often as they were there.
        copies = F.count("*") / len(blocks)
        sums = [(F.sum(name) / copies).alias(name) for name in ("total", "known")]
        merged = found.groupBy("doc_id", "text_hash").agg(
            F.max("greatest").alias("greatest"), *sums, F.max("words").alias("words"), copies.cast("int").alias("rows")
        )
        found = merged.withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    greatest, words = F.col("greatest"), F.col("words")
    greatest = F.when(F.round("known") < words, F.greatest(greatest, F.lit(0.0))).when(words > 0, greatest).otherwise(0.0)
    scale = [float(x) for x in model.scale]
    odds = greatest * scale[0] + F.col("total") / F.greatest(words, F.lit(1.0)) * scale[1] + scale[2]
    return found.select("doc_id", (1 / (1 + F.exp(-odds))).alias("score"))


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = in_fold("doc_id", 5, 0)
    model = train(documents, labels.where(~held_out).select("doc_id", F.col("toxic").alias("label")))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
