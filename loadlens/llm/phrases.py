"""Finds the phrases whose words belong together, per language, from exact counts of all phrases.

The counts come from suffix trees that are cut at the length of the longest phrase. One tree of a whole corpus would fit
nowhere, so it is cut into subtrees first:

1. All words are counted. The number of groups follows from their total, so that a group fits into the memory of a task.
2. Every suffix belongs to the group of its prefix. The prefix ends at the first word that is rare enough for one group; a
   phrase is never more frequent than its rarest word, so no prefix has too many suffixes.
3. Each group builds its subtree level by level. A node's total is the sum of the leaves below it, and is how often its phrase occurs.

The phrases that are frequent enough are few. They are scored, compared and ranked with joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.llm.tables import save
from loadlens.llm.words import Words, chunks, find_words, mix

UNKNOWN = "und"
# Suffixes in a group, and the most that one word may add to it.
GROUP_SUFFIXES = 1 << 20
COMMON_WORD = GROUP_SUFFIXES // 4
# A language's phrases are ranked in so many slices first.
RANK_SLICES = 64

BREAKS = np.zeros(256, dtype=bool)
BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
WITHIN = ~BREAKS
WITHIN[list(b" \t")] = False


def _texts(documents: DataFrame) -> DataFrame:
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN))
    return documents.select(lang.alias("lang"), F.xxhash64(lang).alias("root"), F.col("text").cast("string").alias("text"))


def _read_words(chunk: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of a chunk, their hashes, and the root (the language) of each."""
    words = find_words(chunk.column("text"), WITHIN, lower=True)
    roots = chunk.column("root").to_numpy().view(np.uint64)
    return words, words.hashes(), roots[words.document_of_word()]


def _spell(words: Words, rows: np.ndarray) -> pa.Array:
    """The text of the given words."""
    lengths = (words.ends - words.starts)[rows]
    offsets = np.append(0, np.cumsum(lengths))
    data = words.data[np.arange(offsets[-1]) + np.repeat(words.starts[rows] - offsets[:-1], lengths)]
    return pa.StringArray.from_buffers(len(rows), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch):
            words, hashes, roots = _read_words(chunk)
            _, first, times = np.unique(mix(hashes + roots), return_index=True, return_counts=True)
            yield pa.record_batch(
                {
                    "lang": chunk.column("lang").take(pa.array(words.document_of_word()[first])),
                    "root": pa.array(roots[first].view(np.int64)),
                    "word": pa.array(hashes[first].view(np.int64)),
                    "spelling": _spell(words, first),
                    "times": pa.array(times),
                }
            )


def _levels(suffixes: list[np.ndarray], times: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The nodes of a suffix tree, level by level: the first suffix below each node, and the total of its leaves.

    `suffixes` has an array for each level; what has ended early goes on with zeros.
    """
    names, codes = np.unique(np.concatenate(suffixes), return_inverse=True)
    node = np.zeros(len(times), np.int64)
    for code in codes.reshape(len(suffixes), -1):
        _, first, node = np.unique(node * len(names) + code, return_index=True, return_inverse=True)
        totals = np.zeros(len(first), np.int64)
        np.add.at(totals, node, times)
        yield first, totals


def _deal_suffixes(longest: int, groups: int, common):
    """The different suffixes of a chunk of texts with their counts, one row for each group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch):
                words, hashes, roots = _read_words(chunk)
                if not len(hashes):
                    continue
                breaks = np.cumsum(BREAKS[words.data])[words.starts]
                document = words.document_of_word()
                piece = np.cumsum(np.append(True, (np.diff(breaks) != 0) | (np.diff(document) != 0)))
                levels = [roots, hashes]
                for ahead in range(1, longest):
                    level = np.zeros(len(hashes), np.uint64)
                    same = np.flatnonzero(piece[ahead:] == piece[: len(piece) - ahead]) if ahead < len(piece) else []
                    level[same] = hashes[ahead:][same]
                    levels.append(level)
                *_, (leaves, times) = _levels(levels, np.ones(len(hashes), np.int64))
                levels = [level[leaves] for level in levels]
                prefix, group, growing = np.zeros(len(leaves), np.int8), levels[0], np.ones(len(leaves), dtype=bool)
                for level in levels[1:]:
                    group = np.where(growing, mix(group + level), group)
                    prefix += growing
                    growing &= np.isin(mix(level + levels[0]), common.value)
                group = (group % np.uint64(groups)).astype(np.int32)
                order = np.argsort(group, kind="stable")
                found, begin = np.unique(group[order], return_index=True)
                offsets = pa.array(np.append(begin, len(order)).astype(np.int32))
                columns = {f"level{number}": level.view(np.int64) for number, level in enumerate(levels)}
                columns |= {"prefix": prefix, "times": times}
                lists = {name: pa.ListArray.from_arrays(offsets, pa.array(values[order])) for name, values in columns.items()}
                yield pa.record_batch({"group": pa.array(found)} | lists)

    return run


def _build_subtree(longest: int, least: int):
    """Count the phrases of a group. A node above its prefix is in several groups, so its part of the total is kept whatever it is."""

    def run(table: pa.Table) -> pa.Table:
        column = {name: table.column(name).combine_chunks().flatten().to_numpy() for name in table.column_names if name != "group"}
        levels = [column[f"level{number}"] for number in range(longest + 1)]
        phrases, roots, counts = [], [], []
        for length, (first, totals) in enumerate(_levels(levels, column["times"])):
            if length > 1:
                kept = (levels[length][first] != 0) & ((totals >= least) | (column["prefix"][first] > length))
                phrases += np.stack([level[first[kept]] for level in levels[1 : length + 1]], axis=1).tolist()
                roots.append(levels[0][first[kept]])
                counts.append(totals[kept])
        return pa.table(
            {
                "root": pa.array(np.concatenate(roots)),
                "phrase": pa.array(phrases, pa.list_(pa.int64())),
                "times": pa.array(np.concatenate(counts)),
            }
        )

    return run


def count_phrases(documents: DataFrame, words: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """How often each phrase of 2 to `longest` words occurs, if at least `least` times: root, phrase (hashes of its words), times.

    `words` is what `count_words` returns for the same documents.
    """
    total = words.agg(F.sum("times")).first()[0] or 0
    groups = -(-total // GROUP_SUFFIXES) or 1
    # At most four words for each group, so what is broadcast is a tiny, fixed share of the corpus.
    common = words.where(F.col("times") > COMMON_WORD).select("root", "word").toArrow()
    keys = [common.column(name).to_numpy().view(np.uint64) for name in ("word", "root")]
    shared = documents.sparkSession.sparkContext.broadcast(np.sort(mix(keys[0] + keys[1])))
    lists = ", ".join(f"level{number} array<long>" for number in range(longest + 1))
    dealt = _texts(documents).mapInArrow(
        _deal_suffixes(longest, groups, shared), f"group int, {lists}, prefix array<tinyint>, times array<long>"
    )
    counted = dealt.groupBy("group").applyInArrow(_build_subtree(longest, least), "root long, phrase array<long>, times long")
    return counted.groupBy("root", "phrase").agg(F.sum("times").alias("times")).where(F.col("times") >= least)


def count_words(documents: DataFrame) -> DataFrame:
    """How often each word occurs in each language: lang, root (hash of lang), word (its hash), spelling, times."""
    found = _texts(documents).mapInArrow(_count_words, "lang string, root long, word long, spelling string, times long")
    return found.groupBy("lang", "root", "word").agg(F.min("spelling").alias("spelling"), F.sum("times").alias("times"))


def _weakest_cuts(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Each phrase cut in two where its parts belong together least: root, phrase, a, l, r, score."""
    parts = phrases.union(words.select("root", F.array("word"), "times"))
    left = parts.select("root", F.col("phrase").alias("start"), F.col("times").alias("l"))
    right = parts.select("root", F.col("phrase").alias("rest"), F.col("times").alias("r"))
    cuts = (
        phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)))
        .withColumn("start", F.slice("phrase", F.lit(1), F.col("k")))
        .withColumn("rest", F.slice("phrase", F.col("k") + 1, F.size("phrase")))
        .join(left, ["root", "start"])
        .join(right, ["root", "rest"])
    )
    a, l, r = (f"cast({name} as decimal(15, 0))" for name in ("times", "l", "r"))
    scored = cuts.withColumn("score", F.expr(f"(1000000BD * {a} * {a}) div ({l} * {r})"))
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return scored.groupBy("root", "phrase").agg(F.max("times").alias("a"), weakest).select("root", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _drop_parts(scored: DataFrame, share: int) -> DataFrame:
    """The phrases that are not mostly seen inside one longer phrase."""
    size = F.size("phrase")
    shorter = F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda length: F.transform(F.sequence(F.lit(1), size - length + 1), lambda start: F.slice("phrase", start, length)),
        )
    )
    inside = scored.where(size > 2).select("root", F.explode(shorter).alias("phrase"), F.col("a").alias("longer"))
    most = inside.groupBy("root", "phrase").agg(F.max("longer").alias("longer"))
    alone = F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a"))
    return scored.join(most, ["root", "phrase"], "left").where(alone).drop("longer")


def find_collocations(documents: DataFrame, longest: int = 3, least: int = 10, share: int = 50, top: int = 2000) -> DataFrame:
    """The `top` phrases of each language whose words belong together most: lang, rank, phrase, a, l, r, n, score.

    A phrase has 2 to `longest` words, occurs `least` times or more, and lies within a piece of text between punctuation marks or line
    breaks. Only A-Z are lower-cased. `a` counts the phrase, `l` and `r` its two parts where it is cut, `n` all words of the language; the
    score is a millionth of `a * a / (l * r)`, rounded down, at the cut where that is least. A phrase is left out if a longer one
    holds it in at least `share` percent of its occurrences. Equal scores are ranked by `a`, then by the phrase.

    Null and empty texts have no words; a null language counts as `und`. Repeated rows count as often as they occur. Words are told
    apart by 64-bit hashes.
    """
    words = save(count_words(documents), "words")
    phrases = save(count_phrases(documents, words, longest, least), "phrases")
    kept = _drop_parts(_weakest_cuts(phrases, words.where(F.col("times") >= least)), share)
    spelled = (
        kept.select("*", F.posexplode("phrase").alias("place", "word"))
        .join(words.select("root", "word", "spelling"), ["root", "word"])
        .groupBy("root", "phrase", "a", "l", "r", "score")
        .agg(F.array_sort(F.collect_list(F.struct("place", "spelling"))).alias("spelled"))
        .withColumn("phrase", F.array_join("spelled.spelling", " "))
    )
    order = [F.col("score").desc(), F.col("a").desc(), "phrase"]
    # A language may hold most phrases; the second ranking sees at most `top` of each slice.
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_SLICES))
    first = F.row_number().over(Window.partitionBy("root", "part").orderBy(*order))
    best = spelled.withColumn("part", part).withColumn("rank", first).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("root").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    languages = words.groupBy("root", "lang").agg(F.sum("times").alias("n"))
    return ranked.join(languages, "root").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of the corpus."""
    return find_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
