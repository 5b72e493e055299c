"""How far the sources of each language differ in the words they use, in exact numbers.

The distance of two sources is a sum over terms, and each part of it depends only on how
often either source has the term.  So the terms are turned into indicator columns, one for
each source and count that occurs.  The product of these columns with
their transpose is the joint table of every two sources: how many terms have one count here
and another there.  Each entry is then priced once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.blocks import stored
from reelhouse.llm.text import CHUNK_BYTES, Chunk, chunks, words

# Terms are runs of ASCII letters and of all characters beyond ASCII.
_BYTES = np.arange(256)
BETWEEN = (_BYTES <= 0x40) | ((_BYTES >= 0x5B) & (_BYTES <= 0x60)) | ((_BYTES >= 0x7B) & (_BYTES <= 0x7F))
SMALL = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)
SCALE = 1_000_000_000
COUNTS = "lang string, source string, term string, n long, docs long"
VALUES = "lang string, source string, part string, item string, value long"


def gathered(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Spans of bytes as strings."""
    edges = np.concatenate(([0], np.cumsum(ends - starts)))
    text = data[np.repeat(starts - edges[:-1], ends - starts) + np.arange(edges[-1])]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(edges), pa.py_buffer(text)).cast(pa.string())


def count_terms(batches: Iterator[pa.RecordBatch], max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """For every chunk of texts, each group's terms with their number and the texts that hold them.

    A text longer than a chunk is counted in parts, which remember what the parts before them held.
    """
    before = np.zeros(0, dtype=np.uint64)
    for chunk in chunks(batches, max_bytes=max_bytes, cut=BETWEEN):
        chunk = replace(chunk, data=SMALL[chunk.data])
        found = words(chunk, BETWEEN)
        known, at, term = np.unique(found.hashes, return_index=True, return_inverse=True)
        texts = len(chunk.offsets) - 1
        group, columns = _groups(chunk)
        row = np.repeat(np.arange(texts), np.diff(found.first))
        # One sort brings equal terms of a group together, and those of one text next to each other.
        keys = np.sort((group[row] * len(known) + term) * texts + row)
        first_in_text = np.concatenate(([True], keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, dtype=bool)
        pairs = keys // texts
        starts = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1]))) if len(pairs) else pairs
        n = np.diff(np.concatenate((starts, [len(pairs)])))
        docs = np.add.reduceat(first_in_text.astype(np.int64), starts) if len(starts) else n[:0]
        which, term = np.divmod(pairs[starts], max(len(known), 1))
        if len(before):
            docs = docs - np.isin(known[term], before)
        before = np.union1d(before, known) if chunk.more else before[:0]
        names = gathered(chunk.data, found.starts[at], found.ends[at])
        out = pa.RecordBatch.from_arrays(
            [*(c.take(pa.array(which)) for c in columns), names.take(pa.array(term)), pa.array(n), pa.array(docs)],
            names=["lang", "source", "term", "n", "docs"])
        for start in range(0, out.num_rows, 1 << 17):
            yield out.slice(start, 1 << 17)


def _groups(chunk: Chunk) -> tuple[np.ndarray, list[pa.Array]]:
    """The number of every row's group, and the language and source of every group."""
    lang, source = (pc.dictionary_encode(chunk.rows.column(name)) for name in ("lang", "source"))
    both = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
    groups, group = np.unique(both, return_inverse=True)
    return group, [lang.dictionary.take(pa.array(groups // len(source.dictionary))),
                   source.dictionary.take(pa.array(groups % len(source.dictionary)))]


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """The smoothed share of every count in billionths, rounded down, plus one."""
    levels, at = np.unique(counts, return_inverse=True)
    part = [1 + SCALE * (n + 2) // (total + 2 * terms) for n in levels.tolist()]
    return np.array(part, dtype=np.int64)[at].reshape(counts.shape)


def price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def source_distances(p: np.ndarray, columns: int = 2048) -> np.ndarray:
    """The summed price of every two sources; ``p`` has a row for each source, a column for each term.

    Blocks of terms are small enough that no product has more than about ``columns`` columns.
    """
    sources, terms = p.shape
    out = np.zeros((sources, sources), dtype=np.int64)
    height = max(1, columns // max(sources, 1))
    for start in range(0, terms, height):
        block = p[:, start:start + height]
        owner = np.repeat(np.arange(sources), block.shape[1])
        levels, at = np.unique(np.stack([owner, block.ravel()]), axis=1, return_inverse=True)
        one_hot = np.zeros((block.shape[1], levels.shape[1]), dtype=np.float32)
        one_hot[np.tile(np.arange(block.shape[1]), sources), at.ravel()] = 1
        joint = one_hot.T @ one_hot  # whole numbers of at most ``height``, exact in single precision
        a, b = np.nonzero(joint)
        value = joint[a, b].astype(np.int64) * price(levels[1, a], levels[1, b])
        np.add.at(out, (levels[0, a], levels[0, b]), value)
    return out


def compare_sources(terms: pa.Table, groups: pa.Table, best: int) -> pa.Table:
    """Price one block of a language's terms: every two sources, and the best terms of every source."""
    order = pc.sort_indices(groups, [("source", "ascending")])
    groups = groups.take(order)
    lang, sources = groups["lang"][0].as_py(), groups["source"].combine_chunks()
    kept, whole = groups["terms"][0].as_py(), groups["lang_n"][0].as_py()
    out = []
    # Terms of like frequency share a block, so that few different counts meet in it.
    terms = terms.sort_by([("n", "descending"), ("term", "ascending")])
    counts = np.zeros((len(sources), len(terms)), dtype=np.int64)
    if len(terms):
        held = terms["held"].combine_chunks()
        at = pc.index_in(held.flatten().field("source"), value_set=sources).to_numpy()
        counts[at, held.value_parent_indices().to_numpy()] = held.flatten().field("n").to_numpy()
    p = np.array([shares(c, n, kept) for c, n in zip(counts, groups["group_n"].to_pylist())],
                 dtype=np.int64).reshape(counts.shape)
    value = source_distances(p)
    a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
    out.append((a, "pair", sources.take(pa.array(b)), value[a, b]))
    if len(terms):
        names = terms["term"].combine_chunks()
        rank = np.empty(len(names), dtype=np.int64)
        rank[pc.sort_indices(names).to_numpy()] = np.arange(len(names))
        q = shares(terms["n"].to_numpy(), whole, kept)
        for i, own in enumerate(p):
            more = np.flatnonzero((counts[i] > 0) & (own > q))
            worth = price(own[more], q[more])
            top = np.lexsort((rank[more], -worth))[:best]
            out.append((np.full(len(top), i), "term", names.take(pa.array(more[top])), worth[top]))
    return pa.concat_tables(pa.table({
        "lang": pa.array([lang] * len(a), pa.string()), "source": sources.take(pa.array(a)),
        "part": pa.array([part] * len(a), pa.string()), "item": item, "value": pa.array(v, pa.int64())})
        for a, part, item, v in out)


def source_divergence(docs: DataFrame, least_docs: int = 10, best: int = 10, block_terms: int = 8192) -> DataFrame:
    """(lang, source, part, item, value, rank): which sources of a language differ most, and in which terms.

    A term is a run of letters, of which A-Z count as small.  A language keeps the terms that at
    least ``least_docs`` of its documents hold.  Every source has a smoothed share p of each kept term, in
    billionths; two shares p and q are priced at (p - q)^2 / (p + q), rounded down.

    Part ``pair`` has all other sources of the language with the sum over all kept terms.  Part
    ``term`` has up to ``best`` terms that the source uses more than the whole language does.  Ranks start at
    1 with the highest value, ties by item.

    A null text, language or source counts as empty; a source without terms is compared too.
    Repeated rows count each.  Other columns are ignored.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = docs.mapInArrow(count_terms, COUNTS).groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = stored(counted.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("held"))
        .where(F.col("docs") >= least_docs).drop("docs"), "divergence-terms")
    totals = (kept.select("lang", F.explode("held").alias("held")).groupBy("lang", F.col("held.source").alias("source"))
              .agg(F.sum("held.n").alias("group_n")))
    size = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_n"))
    groups = stored(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                    .join(size, "lang", "left").na.fill(0), "divergence-groups")
    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") / block_terms))
    dealt = (kept.join(size.select("lang", "terms"), "lang")
             .withColumn("block", F.pmod(F.xxhash64("term"), blocks)).drop("terms"))
    asked = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))

    def compared(terms: pa.Table, groups: pa.Table) -> pa.Table:
        return compare_sources(terms, groups, best)

    values = (dealt.groupBy("lang", "block").cogroup(asked.groupBy("lang", "block")).applyInArrow(compared, VALUES)
              .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    by_value = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (values.withColumn("rank", F.row_number().over(by_value))
            .where((F.col("part") == "pair") | (F.col("rank") <= best)))


def document_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of all documents differ within each language."""
    return source_divergence(spark.read.parquet(f"{root}/documents.parquet"))
