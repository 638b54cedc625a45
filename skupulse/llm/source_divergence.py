"""How the sources of a language differ in their words, over a K-squared quadtree.

Counts per source and term form one matrix per language: a row for each source,
a column for each term. Most sources lack most terms, so most of the matrix is
zeros, and all zeros of one source stand for the same smoothed probability.

1. Tasks count the terms of their own documents; only sums are shuffled.
2. The columns of a language are dealt into blocks of bounded size. In a block, a
   quadtree (K x K quadrants to a node) marks where counts are.
3. Two rows of the tree are walked down together. Where both quadrants are all
   zeros, the walk stops: the number of columns times one divergence is their
   share. Leaves in which either row has counts are compared term by term.
4. The shares of all blocks add up to the divergence of each pair of sources.

All arithmetic is on whole numbers: probabilities in billionths, rounded down.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skupulse.llm.tables import documents, stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
UNIT = 1_000_000_000
K = 4
# Most sources that one task compares with each other, cells of a block's matrix,
# and leaf pairs compared at once.
TILE, BLOCK_CELLS, LEAVES_AT_ONCE = 256, 1_000_000, 20_000
COUNTED_TERMS = 400_000

# Lower case for A-Z; every other byte below 128 separates terms.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """lang, source, term with its occurrences and documents so far. Every group
    has a row with a null term. Counts go out whenever they fill their bound."""
    counts: dict[tuple[str, str], Counter] = {}
    holding: dict[tuple[str, str], Counter] = {}

    def told() -> pa.RecordBatch:
        rows = [(*group, term.decode(), n, holding[group][term])
                for group, terms in counts.items() for term, n in terms.items()]
        rows += [(*group, None, 0, 0) for group in counts]
        columns = list(zip(*rows)) if rows else [()] * 5
        counts.clear()
        holding.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, [pa.string()] * 3 + [pa.int64()] * 2, strict=True)],
            ["lang", "source", "term", "n", "docs"])

    for batch in batches:
        groups = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True)
        for group, text in zip(groups, batch.column("text").cast(pa.binary()), strict=True):
            terms = text.as_py().translate(_TERM_BYTES).split()
            if group not in counts:
                counts[group], holding[group] = Counter(), Counter()
            counts[group].update(terms)
            holding[group].update(set(terms))
        if sum(map(len, counts.values())) > COUNTED_TERMS:
            yield told()
    yield told()


def divergence(p, q):
    """(p - q) squared over q, rounded down."""
    return (p - q) * (p - q) // q


def zero_quadrants(filled: np.ndarray) -> list[np.ndarray]:
    """The quadtree over the leaves (K x K cells): per level, from the leaves up,
    whether a quadrant holds any count."""
    levels = [filled]
    while max(levels[-1].shape) > 1:
        below = levels[-1]
        rows, columns = (-(-n // K) for n in below.shape)
        padded = np.zeros((rows * K, columns * K), bool)
        padded[:below.shape[0], :below.shape[1]] = below
        levels.append(padded.reshape(rows, K, columns, K).any(axis=(1, 3)))
    return levels


def pair_sums(row: np.ndarray, column: np.ndarray, p: np.ndarray, zero: np.ndarray, columns: int) -> np.ndarray:
    """For every two rows, the divergence summed over ``columns`` columns.

    Cell (row, column) has the value p; every other cell of a row has its ``zero``.
    """
    n = len(zero)
    tall, wide = -(-n // K), max(-(-columns // K), 1)
    # Columns and rows beyond the matrix hold 1 everywhere, which adds nothing.
    cells = np.ones((tall * K, wide * K), np.int64)
    cells[:n, :columns] = zero[:, None]
    cells[row, column] = p
    leaves = cells.reshape(tall, K, wide, K).transpose(0, 2, 1, 3)
    filled = np.zeros((tall, wide), bool)
    filled[row // K, column // K] = True
    levels = zero_quadrants(filled)
    both_zero = np.zeros((n, n), np.int64)
    a = b = x = np.zeros(1, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        some = levels[level][a, x] | levels[level][b, x]
        side = K ** (level + 1)
        spans = np.minimum((x[~some] + 1) * side, columns) - np.minimum(x[~some] * side, columns)
        quadrant = np.arange(n) // side
        empty = np.zeros((quadrant[-1] + 1,) * 2, np.int64)
        np.add.at(empty, (a[~some], b[~some]), spans)
        both_zero += empty[np.ix_(quadrant, quadrant)]
        a, b, x = a[some], b[some], x[some]
        if level:
            inner = np.arange(K)
            shape = levels[level - 1].shape
            a, b, x = (v.ravel() for v in np.broadcast_arrays(
                a[:, None, None, None] * K + inner[:, None, None],
                b[:, None, None, None] * K + inner[:, None], x[:, None, None, None] * K + inner))
            inside = (a < shape[0]) & (b < shape[0]) & (x < shape[1])
            a, b, x = a[inside], b[inside], x[inside]
    sums = np.zeros((tall, tall, K, K), np.int64)
    order = np.lexsort((b, a))
    a, b, x = a[order], b[order], x[order]
    for at in range(0, len(a), LEAVES_AT_ONCE):
        i, j, c = (v[at:at + LEAVES_AT_ONCE] for v in (a, b, x))
        found = divergence(leaves[i, c][:, :, None, :], leaves[j, c][:, None, :, :]).sum(axis=3)
        first = np.flatnonzero(np.r_[True, (i[1:] != i[:-1]) | (j[1:] != j[:-1])])
        sums[i[first], j[first]] += np.add.reduceat(found, first, axis=0)
    return (sums.transpose(0, 2, 1, 3).reshape(tall * K, tall * K)[:n, :n]
            + both_zero * divergence(zero[:, None], zero[None, :]))


def compare_block(cells: pd.DataFrame) -> pd.DataFrame:
    """Divergences of the sources of tiles x and y over one block of terms. Rows
    without a term give each source's probability of a missing term, and how
    many terms the block has, those of other tiles included."""
    missing = cells["term"].isna()
    sources = cells[missing].sort_values("source").reset_index(drop=True)
    counted = cells[~missing]
    # Common terms first: rare ones leave whole quadrants to the right empty.
    column = counted["term"].map({t: i for i, t in enumerate(counted["term"].value_counts().index)})
    row = np.searchsorted(sources["source"].to_numpy(object), counted["source"].to_numpy(object))
    sums = pair_sums(row, column.to_numpy(np.int64), counted["p"].to_numpy(np.int64),
                     sources["p"].to_numpy(np.int64), int(sources["columns"].iloc[0]))
    x, y = cells["x"].iloc[0], cells["y"].iloc[0]
    tile, name = sources["tile"].to_numpy(), sources["source"].to_numpy(object)
    wanted = ((tile[:, None] == x) & (tile == y)) | ((tile[:, None] == y) & (tile == x))
    np.fill_diagonal(wanted, False)
    i, j = np.nonzero(wanted)
    return pd.DataFrame({"lang": cells["lang"].iloc[0], "source": name[i], "item": name[j], "value": sums[i, j]})


def _probability(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, at least 1; 1 where there are no terms."""
    wide = "decimal(38,0)"
    share = F.call_function("div", (n + 1).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)"),
                            F.greatest(total + terms, F.lit(1)).cast(wide))
    return F.when(terms > 0, share + 1).otherwise(1).cast("long")


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                      top_terms: int = TOP_TERMS) -> DataFrame:
    """How far each source's words are from every other source's of its language,
    and the terms it uses more than the language does.

    Returns lang, source, part, item, value and rank. In part ``pair`` the item is
    another source and the value sums (p - q)^2 / q over all terms; in part
    ``term`` it is one of the ``top_terms`` terms with the largest such value and
    p above q. Terms are runs of letters and characters beyond ASCII, A-Z in lower
    case, that at least ``least_documents`` documents of the language hold. Null
    lang, source and text count as empty. A source without terms takes part in
    pairs; a language without terms has pairs of value 0; no documents give no
    rows. Repeated rows count each time; further columns are ignored.
    """
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = texts.mapInArrow(count_terms, "lang string, source string, term string, n long, docs long")
    # One exchange serves the sums per source and the sums per language.
    sums = stored(counted.repartition("lang", "term").groupBy("lang", "source", "term")
                  .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    terms = (sums.where("term is not null").groupBy("lang", "term")
             .agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
             .where(F.col("docs") >= least_documents).drop("docs"))
    kept = stored(sums.select("lang", "source", "term", "n").join(terms, ["lang", "term"]), "kept-counts")
    groups = sums.where("term is null").select("lang", "source")
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("cells"))
    tiles = F.ceil(F.col("sources") / TILE).cast("int")
    blocks = F.ceil((F.col("terms") + 1) * F.least("sources", F.lit(2 * TILE)) / BLOCK_CELLS).cast("int")
    block = F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int")
    langs = stored(
        groups.groupBy("lang").agg(F.count("*").alias("sources"))
        .join(terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total")),
              "lang", "left")
        .select("lang", "sources", F.coalesce("terms", F.lit(0)).alias("terms"),
                F.coalesce("lang_total", F.lit(0)).alias("lang_total"))
        .select("*", tiles.alias("tiles"), blocks.alias("blocks")), "languages")
    sources = stored(
        groups.join(totals, ["lang", "source"], "left").join(langs, "lang")
        .withColumn("total", F.coalesce("total", F.lit(0)))
        .select("lang", "source", "total", "terms", "lang_total", "tiles", "blocks",
                F.pmod(F.xxhash64("source"), F.col("tiles")).cast("int").alias("tile")), "sources")
    shares = kept.join(sources, ["lang", "source"]).withColumn(
        "p", _probability(F.col("n"), F.col("total"), F.col("terms")))

    sizes = (terms.join(langs, "lang").groupBy("lang", block.alias("block"))
             .agg(F.count("*").alias("columns")))
    known = shares.select("lang", "source", "term", "p", "tile", "tiles", block.alias("block"),
                          F.lit(None).cast("long").alias("columns"))
    unknown = sources.select(
        "lang", "source", F.lit(None).cast("string").alias("term"),
        _probability(F.lit(0), F.col("total"), F.col("terms")).alias("p"), "tile", "tiles",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
    ).join(sizes, ["lang", "block"], "left").withColumn("columns", F.coalesce("columns", F.lit(0)))
    met = known.unionByName(unknown).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    pairs = (met.select("lang", "source", "term", "p", "tile", "block", "columns",
                        F.least("tile", "other").alias("x"), F.greatest("tile", "other").alias("y"))
             .groupBy("lang", "block", "x", "y")
             .applyInPandas(compare_block, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    q = _probability(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    own = (shares.withColumn("q", q).where("p > q")
           .select("lang", "source", F.col("term").alias("item"), _divergence(F.col("p"), F.col("q")).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.select("*", rank, F.lit("pair").alias("part")).select(*columns)
            .unionByName(own.select("*", rank, F.lit("term").alias("part"))
                         .where(F.col("rank") <= top_terms).select(*columns)))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The sources of all documents compared."""
    return source_divergence(documents(spark, folder))
