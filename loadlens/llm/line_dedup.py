"""Removes the boilerplate lines of each site.

Menus, notices and footers repeat on many pages of one site but hardly anywhere else, so a line is judged
by the share of its site's pages that hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.llm.tables import save

# Lines that repeat have no gap in their distribution: they are on any share of a site's pages from a tenth down.
# Below this share, lines of articles that were copied with small changes would count as boilerplate.
MAX_RATIO = 0.01


def _lines(text: str) -> Column:
    return F.split(text, "\n")


def _key(line: Column) -> Column:
    """What lines are compared by; white space at their ends does not count."""
    return F.xxhash64(F.trim(line))


def find_boilerplate(documents: DataFrame, host: str = "source", max_ratio: float = MAX_RATIO, min_pages: int = 5) -> DataFrame:
    """Keys of the lines that more than `max_ratio` of a site's pages hold: host, boilerplate.

    A page counts once for a line, however often it repeats it, and pages with the same lines count as one, so an article
    that was copied many times is not taken for boilerplate. Lines on fewer than `min_pages` pages are never
    boilerplate, so small sites lose nothing by chance. The list of a site is short: it cannot be longer
    than the mean number of lines on its pages, divided by `max_ratio`.
    """
    texts = documents.where(F.col(host).isNotNull()).select(F.col(host).alias("host"), F.col("text").cast("string").alias("text"))
    filled = F.filter(_lines("text"), lambda line: F.trim(line) != "")
    keys = F.sort_array(F.array_distinct(F.transform(filled, _key)))
    pages = save(texts.select("host", keys.alias("lines")).distinct(), "pages")
    counted = (
        pages.select("host", F.explode("lines").alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("pages"))
        .where(F.col("pages") >= min_pages)
    )
    totals = pages.groupBy("host").agg(F.count("*").alias("total"))
    return (
        counted.join(totals, "host")
        .where(F.col("pages") > max_ratio * F.col("total"))
        .groupBy("host")
        .agg(F.collect_list("line").alias("boilerplate"))
    )


def drop_boilerplate(documents: DataFrame, host: str = "source", max_ratio: float = MAX_RATIO, min_pages: int = 5) -> DataFrame:
    """Cut boilerplate lines out of `text`; all other columns stay, and `n_dropped` counts the lines cut.

    Blank lines stay. Documents without a host belong to no site and are returned as they are, and so are null texts.
    """
    taken = {column.lower() for column in documents.columns}
    site, lines = (next(n for n in (f"{name}{'_' * i}" for i in range(99)) if n not in taken) for name in ("host", "boilerplate"))
    common = save(find_boilerplate(documents, host, max_ratio, min_pages), "boilerplate").toDF(site, lines)
    known = F.coalesce(F.col(lines), F.array().cast("array<long>"))
    kept = F.filter(_lines("text"), lambda line: (F.trim(line) == "") | ~F.array_contains(known, _key(line)))
    joined = documents.join(common, F.col(host) == F.col(site), "left")
    cut = joined.withColumn("n_dropped", F.coalesce(F.size(_lines("text")) - F.size(kept), F.lit(0))).withColumn(
        "text", F.when(F.col(lines).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    )
    return cut.select(*[c for c in documents.columns if c != "n_dropped"], "n_dropped")


def cleaned_documents(spark, data_dir: str) -> DataFrame:
    """Every document without the boilerplate lines of its source: doc_id, source, text, n_dropped."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return drop_boilerplate(documents)
