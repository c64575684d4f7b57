"""Groups of similar documents: an exact join on the Jaccard similarity of word shingles.

Of documents with equal sets only the first is compared with others.  Its set of shingles is
indexed under a few segments of the shingle universe (see ``shingles``), rarest first, so that
passages which many documents share cost little.
Documents under one segment are candidates.  They are compared in three rounds that never
form all pairs of a group: first each with the plainest document of its segment, then with
one of about its own size, then only those that are still in different groups, in blocks of
bounded size and behind a
fingerprint test that passes all similar pairs.  Every reported link is checked on the
whole sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfeed.llm import bloom, buffers, shingles
from clickfeed.operators.components import connected_components
from clickfeed.session import cut_lineage, table

#: Bits of a fingerprint: parity of the shingles that fall on each bit.
BITS = 1024
#: Sets of at least this size have a second fingerprint, of at least so many bits and no fewer
#: than they have shingles: one that is too narrow tells large sets apart no more.
LARGE, WIDE_BITS = 800, 4096
#: Documents of about the same size differ by less than this factor.
SIZE_STEP = 1.2
#: Most documents of one segment on each side of a block, and rows of a task's blocks.
BLOCK = 2_000
TASK_ROWS = 20_000
#: Rows of segments with the same first document that stay together in one task.
SHARE = TASK_ROWS // 4
#: Segments of a document that its rows carry, to tell pairs that another segment reports.
CARRIED = 8
#: A shingle counts as frequent from this many documents of one piece of a task.
FREQUENT = 3

_PAIR = "a long, b long, n_a int, n_b int"
_INFO = "doc_id long, n int, code_a long, code_b long, print binary, wide binary, cells array<int>, uses array<int>"


def _parities(document: np.ndarray, bits: np.ndarray, documents: int, size: int) -> list[bytes]:
    """For each document, which bits an odd number of its shingles fall on."""
    place = document * size + (bits % np.uint64(size)).astype(np.int64)
    odd = np.bincount(place, minlength=documents * size).astype(np.uint8) & 1
    return [x.tobytes() for x in np.packbits(odd.reshape(-1, size), axis=1)]


def _wide_print(codes: np.ndarray) -> bytes:
    """The wide fingerprint of one set."""
    size = max(WIDE_BITS, 1 << (len(codes) - 1).bit_length())
    return _parities(np.zeros(len(codes), dtype=np.int64), codes, 1, size)[0]


def _fold(wide: bytes, size: int) -> np.ndarray:
    """A wide fingerprint as the narrower one of ``size`` bits; widths are powers of two."""
    return np.bitwise_xor.reduce(np.frombuffer(wide, dtype=np.uint64).reshape(-1, size // 64), axis=0)


def _describe(batches):
    """Size, identity and fingerprint of each set; frequent shingles on the first row of a piece."""
    for batch in batches:
        for rows, data, bounds in buffers.pieces(batch):
            sets, firsts = shingles.shingle_sets(data, bounds)
            sizes = np.diff(firsts)
            document = np.repeat(np.arange(len(sizes)), sizes)
            codes = []
            for salt in (1, 2):
                sums = np.zeros(len(sets) + 1, dtype=np.uint64)
                np.cumsum(buffers.mix64(sets + np.uint64(salt)), out=sums[1:])
                codes.append((sums[firsts[1:]] - sums[firsts[:-1]]).astype(np.int64))
            bits = buffers.mix64(sets)
            prints = _parities(document, bits, len(sizes), BITS)
            wide = [_wide_print(bits[a:b]) if b - a >= LARGE else None
                    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True)]
            seen, uses = np.unique(sets, return_counts=True)
            often = uses >= FREQUENT
            lists = [[shingles.cells(seen[often]).tolist(), uses[often].tolist()]] + [[[], []]] * (len(sizes) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(rows.start, len(sizes)), pa.array(sizes, pa.int32()),
                 pa.array(codes[0]), pa.array(codes[1]), pa.array(prints, pa.binary()),
                 pa.array(wide, pa.binary()),
                 pa.array([c for c, _ in lists], pa.list_(pa.int32())),
                 pa.array([u for _, u in lists], pa.list_(pa.int32()))],
                names=["doc_id", "n", "code_a", "code_b", "print", "wide", "cells", "uses"])


def _frequency(info: DataFrame) -> np.ndarray:
    """How frequent the shingles of each cell are, in powers of two; fixed in size."""
    uses = (info.where("size(cells) > 0").select(F.explode(F.arrays_zip("cells", "uses")).alias("x"))
            .groupBy("x.cells").agg(F.sum("x.uses").alias("uses")).toPandas())
    out = np.zeros(shingles.CELLS)
    out[uses["cells"]] = uses["uses"]
    return np.ceil(np.log2(out + 1)).astype(np.int8)


def _index(frequency: np.ndarray):
    """Rows (code, odd, size, doc_id): ``odd`` counts the document's rare shingles.

    Of equal sets in a piece only the first is indexed; copies are linked by their identity.
    """
    def index(batches):
        for batch in batches:
            for rows, data, bounds in buffers.pieces(batch):
                sets, firsts = shingles.shingle_sets(data, bounds)
                rank = frequency[shingles.cells(sets)]
                found, odd, seen = [], [], set()
                for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
                    own = sets[a:b]
                    new = (mark := own.tobytes()) not in seen
                    seen.add(mark)
                    found.append(shingles.signatures(own, rank[a:b]) if new else own[:0])
                    odd.append(int((rank[a:b] == 0).sum()))
                sizes = [len(f) for f in found]
                ids = batch.column("doc_id").slice(rows.start, len(sizes))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).astype(np.int64)),
                     pa.array(np.repeat(odd, sizes).astype(np.int32)),
                     pa.array(np.repeat(np.diff(firsts), sizes).astype(np.int32)),
                     ids.take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))],
                    names=["code", "odd", "size", "doc_id"])

    return index


def _within(prints_a: np.ndarray, prints_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes and fingerprints may be similar.

    Fingerprints differ in no more bits than the sets do in shingles.
    """
    part, whole = shingles.SIMILAR
    most = (whole - part) * (n_a.astype(np.int64) + n_b) // (whole + part)
    sized = whole * np.minimum(n_a, n_b).astype(np.int64) >= part * np.maximum(n_a, n_b).astype(np.int64)
    return sized & (np.bitwise_count(prints_a ^ prints_b).sum(axis=1) <= most)


class _WidePrints:
    """Wide fingerprints, compared at the narrower width of each pair."""

    def __init__(self, prints: list[bytes]) -> None:
        self.prints = prints
        self.widths = np.array([8 * len(p) for p in prints], dtype=np.int64)
        self.folded: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _at(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of at least this width folded to it, and the row of each."""
        if width not in self.folded:
            wide = np.flatnonzero(self.widths >= width)
            row = np.zeros(len(self.prints), dtype=np.int64)
            row[wide] = np.arange(len(wide))
            self.folded[width] = row, np.stack([_fold(self.prints[i], width) for i in wide])
        return self.folded[width]

    def within(self, a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
        """Whether the sets numbered ``a`` and ``b``, of these sizes, may be similar."""
        own = np.minimum(self.widths[a], self.widths[b])
        near = np.zeros(len(a), dtype=bool)
        for width in np.unique(own).tolist():
            at = np.flatnonzero(own == width)
            row, prints = self._at(width)
            near[at] = _within(prints[row[a[at]]], prints[row[b[at]]], n_a[at], n_b[at])
        return near


def _prints(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint64).reshape(-1, BITS // 64)


def _near_prints(batches):
    """Pairs whose fingerprints may belong to similar sets."""
    for batch in batches:
        if batch.num_rows:
            sizes = (batch.column(f"n_{side}").to_numpy() for side in "ab")
            near = _within(_prints(batch.column("print_a")), _prints(batch.column("print_b")), *sizes)
            yield batch.select(["a", "b", "n_a", "n_b"]).filter(pa.array(near))


def _near_wide_prints(batches):
    for batch in batches:
        if batch.num_rows:
            wide = batch.column("wide_a").to_pylist() + batch.column("wide_b").to_pylist()
            pairs = np.arange(batch.num_rows)
            near = _WidePrints(wide).within(pairs, pairs + len(pairs), *(batch.column(f"n_{side}").to_numpy() for side in "ab"))
            yield batch.select(["a", "b", "n_a", "n_b"]).filter(pa.array(near))


def _least_segments(lists: pa.ListArray) -> np.ndarray:
    """One row of ``CARRIED`` segments per document; short lists repeat their last one."""
    bounds = lists.offsets.to_numpy()
    at = bounds[:-1, None] + np.arange(CARRIED)
    return lists.values.to_numpy()[np.minimum(at, bounds[1:, None] - 1)]


def _reported_before(code: np.ndarray, least: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the documents ``a`` and ``b`` are seen to share a segment before this one.

    Every segment that two documents share puts them to the same tests, so that their first
    one reports the pair.  Documents carry a bounded number of segments; a pair whose first
    common one is not among them is reported more than once, never less.
    """
    found = np.zeros(len(a), dtype=bool)
    for start in range(0, len(a), 4096):
        x, y = least[a[start:start + 4096]], least[b[start:start + 4096]]
        earlier = x < code[a[start:start + 4096], None]
        found[start:start + 4096] = ((x[:, :, None] == y[:, None, :]).any(axis=2) & earlier).any(axis=1)
    return found


def _block_pairs(rows: pa.Table) -> pa.Table:
    """Pairs of different groups under one segment and block that pass the fingerprint test."""
    columns = [rows.column(c).to_numpy() for c in ("code", "low", "high", "block", "component", "doc_id", "n")]
    order = np.lexsort((columns[5], *columns[2::-1]))
    code, low, high, block, component, ids, sizes = (x[order] for x in columns)
    least = _least_segments(rows.column("least").combine_chunks())[order]
    prints = _prints(rows.column("print"))[order]
    wide = rows.column("wide").take(pa.array(order))
    number = np.cumsum(wide.is_valid().to_numpy()) - 1
    wide = _WidePrints(wide.drop_null().to_pylist())
    new = np.ones(len(ids), dtype=bool)
    new[1:] = (code[1:] != code[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
    starts = np.flatnonzero(new)
    ends = np.repeat(np.append(starts[1:], len(ids)), np.diff(np.append(starts, len(ids))))
    found, left, step = [np.zeros((0, 4), dtype=np.int64)], np.arange(len(ids)), 1
    while len(left := left[left + step < ends[left]]):
        # Documents of one block meet where it is paired with itself.
        at = left[(component[left] != component[left + step])
                  & ((block[left] != block[left + step]) | (low[left] == high[left]))]
        near = _within(prints[at], prints[at + step], sizes[at], sizes[at + step])
        at = at[near]
        both = np.flatnonzero(np.minimum(sizes[at], sizes[at + step]) >= LARGE)
        x, y = at[both], at[both] + step
        near = np.ones(len(at), dtype=bool)
        near[both] = wide.within(number[x], number[y], sizes[x], sizes[y])
        at = at[near]
        at = at[~_reported_before(code, least, at, at + step)]  # ordered by id: the smaller comes first
        found.append(np.column_stack([ids[at], ids[at + step], sizes[at], sizes[at + step]]))
        step += 1
    pairs = np.unique(np.concatenate(found), axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1], "n_a": pairs[:, 2].astype(np.int32),
                     "n_b": pairs[:, 3].astype(np.int32)})


def _sets(batches):
    for batch in batches:
        for rows, data, bounds in buffers.pieces(batch):
            sets, firsts = shingles.shingle_sets(data, bounds)
            lists = pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(sets.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(rows.start, len(lists)), lists], names=["doc_id", "s"])


def _sized(a: Column, b: Column) -> Column:
    """Whether sets of these sizes may be similar."""
    part, whole = shingles.SIMILAR
    return whole * F.least(a, b).cast("long") >= part * F.greatest(a, b).cast("long")


def _linked() -> Column:
    """Whether the sets s_a and s_b are similar enough."""
    part, whole = shingles.SIMILAR
    both = F.size(F.array_intersect("s_a", "s_b"))
    return (both > 0) & (whole * both >= part * (F.size("s_a") + F.size("s_b") - both))


def _on_both(pairs: DataFrame, rows: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` (a, b) with the columns of both documents, suffixed _a and _b."""
    for side in ("a", "b"):
        own = rows.select(F.col("doc_id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns))
        pairs = pairs.join(own, side)
    return pairs


def _similar_pairs(docs: DataFrame, pairs: DataFrame, info: DataFrame) -> DataFrame:
    """The pairs whose whole sets are similar enough; large ones pass a wider test first."""
    large = F.least("n_a", "n_b") >= LARGE
    wide = _on_both(pairs.where(large).select("a", "b"), info.where("wide is not null"), "n", "wide")
    pairs = cut_lineage(pairs.where(~large).select("a", "b").union(
        wide.mapInArrow(_near_wide_prints, _PAIR).select("a", "b")).distinct(), "near-pairs")
    ids = cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared-ids")
    compared, _ = bloom.split_by_keys(docs, "doc_id", ids)
    sets = cut_lineage(compared.mapInArrow(_sets, "doc_id long, s array<long>"), "compared-sets")
    return cut_lineage(_on_both(pairs, sets, "s").where(_linked()).select("a", "b").distinct(), "links")


def _links_to_centres(docs: DataFrame, rows: DataFrame, centre: str, info: DataFrame) -> DataFrame:
    """Similar pairs of a ``doc_id`` and the ``centre`` in the same row."""
    pairs = rows.select(F.least("doc_id", centre).alias("a"), F.greatest("doc_id", centre).alias("b")).distinct()
    near = _on_both(pairs, info, "n", "print").mapInArrow(_near_prints, _PAIR)
    return _similar_pairs(docs, cut_lineage(near, "star-pairs"), info)


def _equal_sets(info: DataFrame) -> DataFrame:
    """Documents with equal sets: ``doc_id`` and the ``first`` of them."""
    sets = ["code_a", "code_b", "n"]
    found = info.where("n > 0 and doc_id is not null").select("doc_id", *sets)
    repeated = found.groupBy(*sets).agg(F.min("doc_id").alias("first"), F.count("*").alias("times")).where("times > 1")
    return cut_lineage(found.join(repeated, sets).select("doc_id", "first"), "equal-sets")


def _without_copies(docs: DataFrame, equal: DataFrame, info: DataFrame) -> DataFrame:
    """``docs`` without those whose set an earlier one has; an id with several texts keeps them all."""
    several = info.groupBy("doc_id").agg(F.count("*").alias("texts")).where("texts > 1")
    copies = equal.where("doc_id != first").select("doc_id").join(several, "doc_id", "left_anti")
    return bloom.split_by_keys(docs, "doc_id", cut_lineage(copies, "copies"))[1]


def similar_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs``.

    Two documents are linked when the sets of their five-word shingles have a Jaccard
    similarity of at least 0.75; the component is the smallest doc_id that links reach.
    Texts of fewer than five words are one shingle; null, empty and blank texts have none and
    are linked with nothing.  Rows with the same doc_id are one document with the links of
    each; rows with a null doc_id belong to no component.
    """
    docs = buffers.in_small_batches(docs).select(F.col("doc_id").cast("long"), "text")
    info = cut_lineage(docs.mapInArrow(_describe, _INFO), "shingle-sets")
    equal = _equal_sets(info)
    named = _without_copies(docs.where("doc_id is not null"), equal, info)
    indexed = named.mapInArrow(_index(_frequency(info)), "code long, odd int, size int, doc_id long")
    by_code = Window.partitionBy("code")
    shared = cut_lineage(
        indexed.withColumn("first", F.first(F.struct("doc_id", "size")).over(by_code.orderBy("odd", "doc_id")))
        .withColumn("n", F.count("*").over(by_code)).where("n > 1")
        .select("code", "doc_id", F.col("first.doc_id").alias("plainest"), "n", "size",
                _sized(F.col("size"), F.col("first.size")).alias("sized"))
        .where("doc_id != plainest and (sized or n > 2)"), "shared-segments")

    # First round: each document with the plainest one under the same segment.  Sizes that are
    # too far apart rule most pairs out before any fingerprint is fetched.
    links = _links_to_centres(docs, shared.where("sized"), "plainest", info)

    edges = equal.select("doc_id", F.col("first").alias("attr"))
    for side in ("a", "b"):
        edges = edges.union(links.select(side, F.col("a").alias("attr")))
    edges = cut_lineage(edges, "similarity-edges")
    first = connected_components(edges.select("doc_id"), edges, "doc_id", "attr")

    # Second round: of documents under one segment whose groups are still apart, each with the
    # first one of about its size.  Near copies differ little in size, and the plainest document
    # of a segment they share with others may be none of them.
    component = F.coalesce("component", "doc_id")
    apart = F.min("component").over(by_code) < F.max("component").over(by_code)

    def still_apart(rows: DataFrame, groups: DataFrame) -> DataFrame:
        return (rows.join(groups, "doc_id", "left").withColumn("component", component)
                .withColumn("apart", apart).where("apart").drop("apart"))

    # Near copies share many segments.  Segments with the same documents are compared once:
    # each is named by its members.
    count = F.count("*").over(by_code)
    members = F.xxhash64(F.bit_xor(F.xxhash64("doc_id")).over(by_code), count)
    segments = cut_lineage(
        still_apart(shared.where("n > 2").select("code", "doc_id", "size"), first)
        .select(members.alias("code"), "doc_id", "size", "component",
                F.ceil(count / BLOCK).cast("int").alias("blocks")).distinct(), "segments-apart")

    alike = Window.partitionBy("code", F.floor(F.log("size") / np.log(SIZE_STEP)))
    centred = (segments.withColumn("centre", F.min(F.struct("doc_id", "component")).over(alike))
               .where("component != centre.component").select("doc_id", F.col("centre.doc_id").alias("centre")))
    first = cut_lineage(_joined(first, _links_to_centres(docs, centred, "centre", info)), "similar-sizes")

    # Third round: those that are apart even so, in blocks.  Segments of one passage have mostly
    # the same documents; where their first one is the same they go to the same task, so that
    # the fingerprints of a document travel to few tasks.
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    blocks = cut_lineage(
        still_apart(segments.drop("component"), first)
        .withColumn("start", F.min("doc_id").over(by_code)).withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("code", "doc_id", "component", "start", F.least("block", "other").alias("low"),
                F.greatest("block", "other").alias("high"), "block"), "blocks")
    least = blocks.groupBy("doc_id").agg(F.slice(F.array_sort(F.collect_set("code")), 1, CARRIED).alias("least"))
    tasks = max(1, blocks.count() // TASK_ROWS)
    shares = cut_lineage(blocks.groupBy("start").agg(F.ceil(F.count("*") / SHARE).alias("shares"))
                         .where("shares > 1"), "block-shares")
    share = F.pmod(F.xxhash64("code", "low", "high"), F.coalesce("shares", F.lit(1)))
    task = F.pmod(F.xxhash64("start", share), F.lit(tasks))
    prints = info.where("doc_id is not null").select("doc_id", "n", "print", "wide")
    pairs = (blocks.join(F.broadcast(shares), "start", "left")  # one row for SHARE blocks at most
             .join(prints.join(least, "doc_id"), "doc_id").groupBy(task.alias("task"))
             .applyInArrow(_block_pairs, _PAIR).distinct())
    more = _similar_pairs(docs, cut_lineage(pairs, "block-pairs"), info)
    groups = _joined(first, more)
    return (info.join(groups, "doc_id", "left")
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"), component.alias("component_id")))


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Components (doc_id, component) after adding links between documents."""
    if links.isEmpty():
        return groups
    ends = _on_both(links, links.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
                    .join(groups, "doc_id", "left").select("doc_id", F.coalesce("component", "doc_id").alias("g")), "g")
    edges = ends.select("g_a", F.col("g_a").alias("attr")).union(ends.select("g_b", "g_a"))
    merged = connected_components(edges.select("g_a"), edges, "g_a", "attr").toDF("component", "merged")
    every = groups.unionByName(links.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
                               .join(groups, "doc_id", "left_anti").withColumn("component", F.col("doc_id")))
    return (every.join(merged, "component", "left")
            .select("doc_id", F.coalesce("merged", "component").alias("component")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with the document of the smallest id of each similar group; all columns stay."""
    groups = similar_groups(docs)
    dropped = cut_lineage(groups.where("component_id != doc_id").select("doc_id").distinct(), "similar-documents")
    return bloom.split_by_keys(docs, "doc_id", dropped)[1]


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The similarity group of every document."""
    return similar_groups(table(spark, data_dir, "documents"))
