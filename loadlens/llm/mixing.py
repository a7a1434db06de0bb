"""Mixes sources to target weights and deals the mix to output shards.

The documents of a source are spread over blocks of about equal size, and a block may be taken as often as the source may
be repeated. How many blocks each source gives follows from its target. A splitting tree
then deals these quotas to the shards: a node hands half of its blocks to each side, and how many of them come
from which source is drawn from the multivariate hypergeometric distribution. So every shard holds its exact
number of blocks in proportions as if all blocks had been shuffled together, while only the quotas were.
Each shard takes its blocks from the source's permuted list, where no two shards overlap, and is
shuffled within itself.

The result is a plan with one row per block. Documents find their place in it by a hash of their
doc_id, so no document is moved to decide whether it belongs to the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens.llm.tables import save

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
# Documents above this share of a block are chosen one by one, before the blocks are.
LONG_SHARE = 0.1
# Where a target cuts a block, all sums of this many documents on either side of the cut are tried.
OPEN_DOCUMENTS = 6


def source_targets(sizes: DataFrame, weights=WEIGHTS, total_share: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """How many words the mix takes from each source: source, source_no, source_size, documents, target.

    Sources are ordered by code point, null last, and get the weights in turn. Together the targets are
    `total_share` of all words. No target exceeds `max_repeats` times its source; what is
    over goes to the others by weight. That fill level is found in one pass over the sources, from the one that is
    full first to the one that is full last.
    """
    named = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    full_at = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    first_open = F.struct(F.col("most") / F.col("weight"), "source_no", "level")
    filled = (
        named.withColumn("source_no", number)
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("full_before", F.coalesce(F.sum("most").over(full_at.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(full_at.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (total_share * F.sum("source_size").over(everything) - F.col("full_before")) / F.col("weight_left"))
        # The level of the first source that is not full holds for all that follow.
        .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), first_open)).over(everything)["level"])
    )
    target = F.when(F.col("level").isNull(), F.col("most")).otherwise(F.least(F.col("most"), F.col("level") * F.col("weight")))
    return filled.select("source", "source_no", "source_size", "documents", target.alias("target"))


def _uniform(*parts) -> Column:
    """A number from 0 up to 1 that depends on nothing but the parts."""
    return F.xxhash64(*parts).bitwiseAND(F.lit((1 << 52) - 1)) / F.lit(float(1 << 52))


def draw_hypergeometric(total: Column, good: Column, taken: Column, uniform: Column) -> Column:
    """How many of `good` blocks are among `taken` ones drawn from `total`: the inverse of the distribution at `uniform`.

    Weights are summed from ten standard deviations below the mean to ten above, each one from
    the one before it.
    """
    mean = taken * good / F.greatest(total, F.lit(1.0))
    spread = 10 * F.sqrt(mean) + 10
    low = F.greatest(F.lit(0.0), taken + good - total, F.floor(mean - spread).cast("double"))
    high = F.greatest(low, F.least(good, taken, F.ceil(mean + spread).cast("double")))
    counts = F.sequence(low.cast("long"), high.cast("long"))

    def following(weight: Column, count: Column) -> Column:
        return weight * (good - count) * (taken - count) / ((count + 1.0) * (total - good - taken + count + 1.0))

    def add(state: Column, count: Column) -> Column:
        return F.struct(following(state["weight"], count).alias("weight"), (state["sum"] + state["weight"]).alias("sum"))

    def choose(state: Column, count: Column) -> Column:
        return F.struct(
            following(state["weight"], count).alias("weight"),
            (state["sum"] + state["weight"]).alias("sum"),
            F.when(state["sum"] <= state["limit"], count.cast("double")).otherwise(state["chosen"]).alias("chosen"),
            state["limit"].alias("limit"),
        )

    start = [F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum")]
    everything = F.aggregate(counts, F.struct(*start), add, lambda state: state["sum"])
    begin = F.struct(*start, low.alias("chosen"), (uniform * everything).alias("limit"))
    return F.aggregate(counts, begin, choose, lambda state: state["chosen"])


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal block quotas (source_no, blocks) to shards: source_no, shard, blocks. No quota is lost or rounded."""
    nodes = quotas.agg(
        F.sort_array(F.collect_list(F.struct("source_no", F.col("blocks").cast("double").alias("blocks")))).alias("quotas")
    ).select(F.lit(0).alias("first"), F.lit(shards).alias("width"), "quotas")
    width = shards
    while width > 1:
        half = F.floor(F.col("width") / 2).cast("int")
        total = F.aggregate("quotas", F.lit(0.0), lambda sum_, quota: sum_ + quota["blocks"])

        def deal(state: Column, quota: Column) -> Column:
            luck = _uniform(F.lit(seed), F.col("first"), F.col("width"), quota["source_no"])
            drawn = draw_hypergeometric(state["total"], quota["blocks"], state["taken"], luck)
            return F.struct(
                (state["total"] - quota["blocks"]).alias("total"),
                (state["taken"] - drawn).alias("taken"),
                F.array_append(state["drawn"], drawn).alias("drawn"),
            )

        begin = F.struct(
            total.alias("total"),
            F.round(total * half / F.col("width")).alias("taken"),
            F.array().cast("array<double>").alias("drawn"),
        )
        drawn = nodes.withColumn("drawn", F.aggregate("quotas", begin, deal, lambda state: state["drawn"]))

        def side(blocks) -> Column:
            def share(quota: Column, drawn: Column) -> Column:
                return F.struct(quota["source_no"].alias("source_no"), blocks(quota, drawn).alias("blocks"))

            return F.zip_with("quotas", "drawn", share).alias("quotas")

        left = F.struct(F.col("first"), half.alias("width"), side(lambda quota, drawn: drawn))
        right = F.struct(
            (F.col("first") + half).alias("first"),
            (F.col("width") - half).alias("width"),
            side(lambda quota, drawn: quota["blocks"] - drawn),
        )
        # A side without shards belongs to a node that is a leaf already.
        nodes = drawn.select(F.inline(F.filter(F.array(left, right), lambda node: node["width"] > 0)))
        width = -(-width // 2)
    return nodes.select(F.col("first").alias("shard"), F.inline("quotas")).select(
        "source_no", "shard", F.col("blocks").cast("long").alias("blocks")
    )


def _place(seed: int, copy: Column | str = "copy") -> Column:
    """The order in which the documents of a block are drawn."""
    return F.xxhash64(F.lit(seed), copy, "doc_id")


def running_total(rows: DataFrame, keys: list[str], span: Column, order: str, value: str, name: str) -> DataFrame:
    """Add `name`: the sum of `value` over the rows of the same keys that come earlier in `order`.

    Spans are summed first, so the rows of one key are sorted in many tasks. `span` must rise with `order`.
    """
    spans = rows.withColumn("span", span)
    earlier = Window.partitionBy(*keys).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    sums = spans.groupBy(*keys, "span").agg(F.sum(value).alias("words")).select(
        *keys, "span", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("earlier")
    )
    inside = Window.partitionBy(*keys, "span").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum(value).over(inside), F.lit(0))
    return spans.withColumn(name, within).join(sums, [*keys, "span"]).withColumn(name, F.col(name) + F.col("earlier")).drop("span", "earlier")


def _hash_span(column: str) -> Column:
    """One of 1,024 spans of equal width over all 64-bit hashes."""
    return F.shiftright(column, 54)


def fill(documents: DataFrame, keys: list[str]) -> DataFrame:
    """Keys and place of documents that together come as near to `gap` words as possible without passing it.

    Documents are taken in random order. Which of the last ones before the gap is full and of the next ones belong to the
    choice is settled by trying all their sums. `documents` has place, size (above 0) and gap, and should be a stored table.
    """
    ahead = running_total(documents, keys, _hash_span("place"), "place", "size", "ahead")
    ahead = ahead.withColumn("inside", F.col("ahead") + F.col("size") <= F.col("gap"))
    nearest = F.when(F.col("inside"), -F.col("ahead")).otherwise(F.col("ahead"))
    number = F.row_number().over(Window.partitionBy(*keys, "inside").orderBy(nearest, "place"))
    sums = F.aggregate(
        "open",
        F.array(F.lit(0).cast("long")),
        lambda sums, document: F.concat(sums, F.transform(sums, lambda sum_: sum_ + document["size"])),
    )
    # The position of a sum, in binary, says which documents are in it.
    picks = (
        ahead.withColumn("number", number)
        .where(F.col("number") <= OPEN_DOCUMENTS)
        .groupBy(*keys, "gap")
        .agg(F.min("ahead").alias("begin"), F.sort_array(F.collect_list(F.struct("place", "size"))).alias("open"))
        .withColumn("sums", sums)
        .withColumn("best", F.array_max(F.filter("sums", lambda sum_: sum_ <= F.col("gap") - F.col("begin"))))
        .withColumn("bits", F.array_position("sums", F.col("best")) - 1)
        .withColumn("open", F.filter("open", lambda document, i: F.getbit("bits", i) == 1))
        .select(*keys, "begin", F.transform("open", lambda document: document["place"]).alias("picked"))
    )
    taken = (F.col("ahead") < F.col("begin")) | F.array_contains("picked", F.col("place"))
    return ahead.join(picks, keys).where(taken).select(*keys, "place")


def choose_long(long: DataFrame, seed: int) -> DataFrame:
    """Which of the long documents a copy of a source takes: the same columns and `taken`.

    They get the share of the target that they have of the source, up to one document more or less, drawn by chance. Where the
    other documents cannot fill the rest, further long ones do.
    """
    keys = ["source_no", "copy"]
    ahead = running_total(long, keys, _hash_span("place"), "place", "size", "before")
    luck = _uniform(F.lit(seed), F.lit("long"), F.col("place"))
    share = F.col("want") / F.col("source_size") * F.col("long_words")
    drawn = save(
        ahead.join(long.groupBy(keys).agg(F.sum("size").alias("long_words")), keys).withColumn(
            "taken", (F.col("before") + luck * F.col("size") < share) & (F.col("before") + F.col("size") <= F.col("want"))
        ),
        "long-documents",
    )
    others = F.first("source_size") - F.first("long_words")
    gaps = drawn.groupBy(keys).agg(
        (F.first("want") - others - F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0))).alias("gap")
    )
    left = save(drawn.where("not taken").join(gaps.where("gap > 0"), keys).select(*keys, "place", "size", "gap").where("size <= gap"), "long-left")
    chosen = drawn.join(fill(left, keys).withColumn("added", F.lit(True)), [*keys, "place"], "left")
    return chosen.select(*long.columns, (F.col("taken") | F.coalesce("added", F.lit(False))).alias("taken"))


def plan_mix(sizes: DataFrame, sources: DataFrame, shards: int, block_words: int, max_repeats: int, seed: int) -> DataFrame:
    """Which blocks the mix takes, and which shard takes each.

    `sizes` has doc_id, source and size, `sources` what `source_targets` returns. Returns source_no,
    copy, block, only and shard. Long documents are chosen first, and whole blocks of the others fill what is left of the target, the
    last one in part. `only` lists the places of the documents taken from a block, and is null where all are. Blocks are small, so the list is short.
    """
    copies = F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))
    wanted = sources.select("source", "source_no", "source_size", "documents", "target", copies.alias("copy")).select(
        "source",
        "source_no",
        "source_size",
        "copy",
        _block_count(block_words).alias("count"),
        F.least(F.col("source_size"), F.col("target") - F.col("copy") * F.col("source_size")).alias("want"),
    ).where("want > 0")
    dealt = sizes.withColumnRenamed("source", "of").join(wanted, F.col("of").eqNullSafe(F.col("source"))).select(
        "source_no", "source_size", "copy", "want", "size", _block_of(seed).alias("block"), _place(seed).alias("place")
    )
    is_long = F.col("size") > LONG_SHARE * block_words
    keys = ["source_no", "copy", "block"]
    # Rows that share a doc_id share a place, and are taken or left together.
    long = dealt.where(is_long).groupBy(*keys, "place", "want", "source_size").agg(F.sum("size").alias("size"))
    long = save(choose_long(save(long, "long"), seed), "long-chosen")
    taken = long.groupBy("source_no", "copy").agg(F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0)).alias("long_words"))
    long_blocks = long.groupBy(keys).agg(F.collect_list(F.when(F.col("taken"), F.col("place"))).alias("long"), F.min("taken").alias("all_long"))
    words = save(dealt.groupBy(*keys, "want").agg(F.sum(F.when(is_long, 0).otherwise(F.col("size"))).alias("words")), "block-words")
    blocks = save(
        running_total(words, ["source_no", "copy"], F.shiftright("block", 10), "block", "words", "before")
        .join(taken, ["source_no", "copy"], "left")
        .withColumn("want", F.col("want") - F.coalesce("long_words", F.lit(0)))
        .join(long_blocks, keys, "left")
        .withColumn("fits", F.col("before") + F.col("words") <= F.col("want"))
        .withColumn("whole", F.col("fits") & F.coalesce("all_long", F.lit(True)))
        .where("before < want or size(long) > 0"),
        "blocks",
    )
    cut = blocks.where("not whole").select(*keys, (F.col("want") - F.col("before")).alias("gap"), "fits")
    held = dealt.where(~is_long).join(cut, keys).groupBy(*keys, "place", "gap", "fits").agg(F.sum("size").alias("size"))
    held = save(held, "cut-blocks")
    short = held.where("fits").select(*keys, "place").union(fill(held.where("not fits and size > 0 and gap > 0"), keys))
    short = short.groupBy(keys).agg(F.collect_list("place").alias("short"))
    none = F.array().cast("array<long>")
    parts = (
        blocks.where("not whole")
        .join(short, keys, "left")
        .select(*keys, F.concat(F.coalesce("short", none), F.coalesce("long", none)).alias("only"))
        .where(F.size("only") > 0)
    )
    whole = blocks.where("whole").select(*keys, F.lit(None).cast("array<long>").alias("only"))
    shuffled = whole.union(parts).withColumn("order", F.xxhash64(F.lit(seed), "copy", "block")).withColumn("one", F.lit(1))
    shuffled = save(shuffled, "chosen-blocks")
    chosen = running_total(shuffled, ["source_no"], _hash_span("order"), "order", "one", "number")
    chosen = save(chosen.withColumn("number", F.col("number") + 1).drop("order", "one"), "chosen")
    quotas = split_quotas(chosen.groupBy("source_no").agg(F.count("*").alias("blocks")), shards, seed)
    last = F.sum("blocks").over(Window.partitionBy("source_no").orderBy("shard"))
    numbers = quotas.withColumn("last", last).where("blocks > 0").select(
        "source_no", "shard", F.explode(F.sequence(F.col("last") - F.col("blocks") + 1, F.col("last"))).alias("number")
    )
    return chosen.join(numbers, ["source_no", "number"]).select("source_no", "copy", "block", "only", "shard")


def _block_count(block_words: int) -> Column:
    """Blocks per copy of a source; a block has 1,000 documents on average at most."""
    return F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words), F.ceil(F.col("documents") / 1000))


def _block_of(seed: int) -> Column:
    """Block of a document within its source, the same in every copy; the order of blocks is random in itself."""
    return F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.col("count"))


def word_sizes(documents: DataFrame) -> DataFrame:
    """doc_id, source and size of each document, the size in words between ASCII white space (null text: 0)."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return documents.select("doc_id", "source", words.alias("size"))


def mix_sources(
    documents: DataFrame,
    weights=WEIGHTS,
    total_share: float = 1.5,
    max_repeats: int = 2,
    shard_words: int = 20_000_000,
    block_words: int = 100_000,
    seed: int = 0,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add to each document the shards that take it: `shards`, one entry per copy in the mix, empty if none.

    Equal input gives an equal mix, however it is partitioned. Rows that share a doc_id go the same way. A null
    source is a source of its own, the last one; a null doc_id counts as one document id. Empty documents belong to blocks like others.
    All columns of the documents stay, but for an earlier column `shards`. `sizes` saves counting words again.
    """
    sizes = save(word_sizes(documents), "sizes") if sizes is None else sizes
    sources = save(source_targets(sizes, weights, total_share, max_repeats), "sources")
    # The number of shards follows from the mix, so a shard has the same size whatever the corpus.
    shards = max(1, round((sources.agg(F.sum("target")).first()[0] or 0) / shard_words))
    plan = save(plan_mix(sizes, sources, shards, block_words, max_repeats, seed), "mix-plan")
    columns = [c for c in documents.columns if c.lower() != "shards"]
    row = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("document"), "doc_id", "source")
    counts = sources.select(F.col("source").alias("of"), "source_no", _block_count(block_words).alias("count"))
    row = row.join(counts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "source")
    # All copies of a block are found by one join, so texts are moved once at most.
    entries = plan.groupBy("source_no", "block").agg(F.sort_array(F.collect_list(F.struct("copy", "shard", "only"))).alias("entries"))
    row = row.withColumn("block", _block_of(seed)).join(entries, ["source_no", "block"], "left")

    def takes(entry: Column) -> Column:
        return entry["only"].isNull() | F.array_contains(entry["only"], _place(seed, entry["copy"]))

    taken = F.transform(F.filter("entries", takes), lambda entry: entry["shard"])
    return row.select("document.*", F.coalesce(taken, F.array().cast("array<int>")).alias("shards"))


def write_order(mixed: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: a row per copy, its `shard`, and each shard shuffled within itself."""
    copies = mixed.select(*[c for c in mixed.columns if c not in ("shards", "shard")], F.posexplode("shards").alias("copy", "shard"))
    return copies.repartition("shard").sortWithinPartitions("shard", _place(seed)).drop("copy")


def source_mix(spark, data_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes, and from which shards it can be read."""
    sizes = save(word_sizes(spark.read.parquet(f"{data_dir}/documents.parquet")), "sizes")
    sources = source_targets(sizes).select(F.col("source").alias("of"), "source_size", "target")
    mixed = mix_sources(sizes, sizes=sizes).join(sources, F.col("source").eqNullSafe(F.col("of")), "left")
    taken = F.col("size") * F.size("shards")
    return mixed.select("doc_id", "size", F.col("source_size").cast("long").alias("source_size"), "target", taken.alias("taken"), "shards")
