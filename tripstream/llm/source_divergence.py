"""How far the sources of each language differ in the words they use.

Every source of a language has a share for each term that enough documents of
the language hold.  The divergence of two sources is the sum of the differences
of their shares.  The work is a cube: sources are cut into blocks, terms too, and
a task owns one cell, that is two blocks of sources and one block of terms.  Each
slice (a source block by a term block) is copied to the cells that need it, every
cell adds up the partial divergences of its pairs, and these are summed along the
term axis.  No task holds a whole language, nor all terms of a source.

Shares are whole numbers of a thousand-millionth, so all sums are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstream.session import stored

#: Shares are counted in parts of this whole.
WHOLE = 1_000_000_000

#: Occurrences added to every term's own.
SMOOTHING = 5

#: Documents of a language that must hold a term.
LEAST_DOCS = 30

#: Terms listed for each source.
TOP_TERMS = 50

#: About so many sources and terms make a block of the cube.
BLOCK_SOURCES = 32
BLOCK_TERMS = 8192

#: Distinct terms that a task counts before it passes them on.
HELD_TERMS = 400_000

#: Bytes of a text that are cut into terms at once.
PIECE = 1 << 20

#: ASCII letters in lower case, other ASCII characters as space, the rest as it is.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def terms_of(text: str) -> Iterator[list[bytes]]:
    """The runs of letters and non-ASCII characters of a text, in parts; only A
    to Z are lower-cased."""
    data = text.encode("utf-8", "replace").translate(_LETTERS)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + PIECE)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Partial counts of occurrences and documents by language, source and term."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def flush() -> Iterator[pd.DataFrame]:
        for (lang, source), (times, docs) in held.items():
            if times:
                rows = [(lang, source, term.decode(), n, docs[term]) for term, n in times.items()]
                yield pd.DataFrame(rows, columns=["lang", "source", "term", "n", "docs"])
        held.clear()

    for batch in batches:
        for lang, source, text in batch.itertuples(index=False):
            times, docs = held.setdefault((lang, source), (Counter(), Counter()))
            kinds: set[bytes] = set()
            for terms in terms_of(text):
                times.update(terms)
                kinds.update(terms)
            docs.update(kinds)
        if sum(len(times) for times, _ in held.values()) > HELD_TERMS:
            yield from flush()
    yield from flush()


def _share(n: Column, total: Column, terms: Column) -> Column:
    """One more than the whole parts that ``n`` occurrences are of ``total``, smoothed."""
    parts = (n + SMOOTHING).cast("decimal(19,0)") * F.lit(WHOLE).cast("decimal(10,0)")
    whole = F.greatest(total + SMOOTHING * terms, F.lit(1)).cast("decimal(19,0)")
    return F.call_function("div", parts, whole) + 1


def _cell(pieces: pd.DataFrame) -> pd.DataFrame:
    """Partial divergences of one cell of the cube: every source of its first block
    with every other one of its second."""
    first, second = pieces["first"].iat[0], pieces["second"].iat[0]
    sources, row = np.unique(pieces["source"], return_inverse=True)
    block = np.zeros(len(sources), np.int64)
    block[row] = pieces["block"]
    absent = pieces["term"].isna().to_numpy()
    share = pieces["share"].to_numpy()
    terms, place = np.unique(pieces["term"][~absent].to_numpy(str), return_inverse=True)
    base = np.zeros(len(sources), np.int64)
    base[row[absent]] = share[absent]
    shares = np.repeat(base[:, None], len(terms), axis=1)
    shares[row[~absent], place] = share[~absent]
    firsts, seconds = np.flatnonzero(block == first), np.flatnonzero(block == second)
    parts = np.array([np.abs(shares[seconds] - shares[k]).sum(axis=1) for k in firsts], np.int64).ravel()
    source, item = np.repeat(firsts, len(seconds)), np.tile(seconds, len(firsts))
    if first != second:
        source, item, parts = np.append(source, item), np.append(item, source), np.append(parts, parts)
    two = source != item
    found = pd.DataFrame({"source": sources[source[two]], "item": sources[item[two]], "part": parts[two]})
    # Plain objects, because Spark does not take an empty column of pandas' own text type.
    return found.assign(lang=pieces["lang"].iat[0], terms=len(terms)).astype({c: object for c in ("lang", "source", "item")})


def _pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """The divergence ``value`` of each two sources of a language."""
    block = F.pmod(F.xxhash64("source"), "source_blocks")
    own = kept.withColumn("term_block", F.pmod(F.xxhash64("term"), "term_blocks"))
    # Every source is in every cell of its blocks, with the share of a term it lacks.
    lacking = groups.withColumn("term_block", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)))
    columns = ["lang", "source", "term_block", "source_blocks", "term", "share"]
    slices = own.select(*columns).unionByName(lacking.select(*columns[:4], F.lit(None).cast("string").alias("term"), F.col("absent").alias("share")))
    other = F.explode(F.sequence(F.lit(0), F.col("source_blocks") - 1))
    copies = slices.withColumn("block", block).withColumn("other", other).select(
        "lang", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
        "term_block", "block", "source", "term", "share",
    )
    cells = copies.groupBy("lang", "first", "second", "term_block").applyInPandas(
        _cell, "source string, item string, part long, lang string, terms long"
    )
    summed = cells.groupBy("lang", "source", "item").agg(F.sum("part").alias("part"), F.sum("terms").alias("seen"))
    # Terms that no source of a cell has are alike in all cells.
    sides = groups.select("lang", "source", "terms", "absent")
    item = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("item_absent"))
    rest = (F.col("terms") - F.col("seen")) * F.abs(F.col("absent") - F.col("item_absent"))
    value = F.when(F.col("terms") > 0, F.col("part") + rest).otherwise(0)
    return summed.join(sides, ["lang", "source"]).join(item, ["lang", "item"]).select("lang", "source", "item", value.alias("value"))


def audit_sources(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language in ``docs`` (text, lang, source).

    Part ``pair`` has a row for each two sources of a language, in both orders:
    ``item`` is the other source, ``value`` their divergence.  Part ``term`` lists
    the ``top_terms`` terms that a source uses most above the whole language:
    ``item`` is the term, ``value`` the difference of the shares.  ``rank`` counts
    from 1 by falling value, equal ones by item.

    Nulls count as empty texts, and an empty lang or source is one like any other.
    Repeated rows count each time.  A source without terms takes part with the
    smoothed shares; where a language has no term in ``least_docs`` documents, all
    its values are 0.  An empty table gives no rows.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    partial = texts.mapInPandas(_counts, "lang string, source string, term string, n long, docs long")
    # Dealt by language and term once, for both steps; the parts are added up before.
    counts = partial.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    known = counts.select("lang", "source", "term", "n", F.sum("n").over(term).alias("lang_n"), F.sum("docs").over(term).alias("docs"))
    kept = stored(known.filter(F.col("docs") >= least_docs).drop("docs"), "terms")

    def blocks(n: Column, size: int) -> Column:
        return F.greatest(F.ceil(n / size), F.lit(1)).cast("int")

    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    groups = texts.select("lang", "source").distinct()
    number = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"))
    groups = groups.join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").join(number, "lang")
    groups = groups.na.fill(0, ["total", "terms", "lang_total"])
    groups = stored(
        groups.select(
            "*",
            _share(F.lit(0), F.col("total"), F.col("terms")).alias("absent"),
            blocks(F.col("sources"), BLOCK_SOURCES).alias("source_blocks"),
            blocks(F.col("terms"), BLOCK_TERMS).alias("term_blocks"),
        ),
        "sources",
    )
    shares = kept.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))
    usual = _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    above = shares.select("lang", "source", F.col("term").alias("item"), (F.col("share") - usual).alias("value")).filter("value > 0")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = above.withColumn("rank", F.row_number().over(by_value)).filter(F.col("rank") <= top_terms)
    pairs = _pairs(shares, groups).withColumn("rank", F.row_number().over(by_value))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(*columns).unionByName(top.withColumn("part", F.lit("term")).select(*columns))
