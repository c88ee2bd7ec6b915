"""Near-duplicate documents from MinHash bands, odd sketches and exact checks.

A document is the set of its five-word shingles. MinHash samples of the set,
taken four at a time, band together documents that may be alike. All samples are
also folded into an odd sketch, a bitmap in which each sample flips one bit; the
number of bits that differ between two sketches estimates a high similarity
closely, so few false candidates are left to compare on their full sets.

Documents with the same set are one node. Inside a band bucket only a spanning
tree is compared first. Where that leaves a bucket in several components,
members whose sketches allow a link into another component are compared on their
full sets, too. So no link between different sets is skipped, and a bucket
yields no more links than it has members.

Members of a large bucket are compared with one hub first. What that leaves open
is cut into blocks, by members and by shingles, and pairs of blocks are compared
in tasks of their own. Null and empty texts have no shingles and no links. A row without an
id is kept and linked with nothing. Repeated rows get equal results. Other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.textarrays import mixed, shingle_hashes, utf8, word_hashes

SHINGLE = 5
BANDS, ROWS = 32, 4
SAMPLES, SKETCH_BITS = 256, 1024
BLOCK, BLOCK_SHINGLES = 1_000, 2_000_000
SALTS = 16
MOST_SENT_IDS = 2_000_000

_rng = np.random.default_rng(5)
_FACTOR = _rng.integers(0, 2**62, (SAMPLES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSET = _rng.integers(0, 2**63, (SAMPLES, 1), dtype=np.uint64)
_ORDER = mixed(np.arange(SAMPLES, dtype=np.uint64) + np.uint64(99))


def shingles(text: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles."""
    return np.unique(shingle_hashes(word_hashes(text)[1], size))


def samples(found: np.ndarray) -> np.ndarray:
    """Least value of the set under each of the hash functions."""
    least = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(found), 2_048):
        np.minimum(least, (found[None, at:at + 2_048] * _FACTOR + _OFFSET).min(1), out=least)
    return least


def band_keys(sample: np.ndarray) -> np.ndarray:
    """One key per band of ROWS samples."""
    parts = mixed(sample[:BANDS * ROWS] ^ _ORDER[:BANDS * ROWS]).reshape(BANDS, ROWS)
    return mixed(parts.sum(1, dtype=np.uint64)).view(np.int64)


def odd_sketch(sample: np.ndarray) -> bytes:
    """Parity bitmap: each sample flips the bit that it hashes to."""
    bits = (mixed(sample ^ _ORDER) % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits((np.bincount(bits, minlength=SKETCH_BITS) & 1).astype(np.uint8)).tobytes()


def most_differing_bits(similarity: float, deviations: float = 4.0) -> float:
    """Bits that two sketches of this similarity differ in, at most, but for one pair in many thousands."""
    def expected(differing: float) -> float:
        return SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * differing))
    spread = (SAMPLES * similarity * (1 - similarity)) ** 0.5
    usual = SAMPLES * (1 - similarity)
    noise = expected(usual) ** 0.5 / 2
    return expected(usual) + deviations * ((expected(usual + spread) - expected(usual)) ** 2 + noise ** 2) ** 0.5


def described(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per document: id, number of shingles, a key of the whole set, band keys and odd sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, ends = utf8(batch.column(1))
            sizes, keys, bands, sketches = [], [], [], []
            for start, end in zip(ends[:-1], ends[1:]):
                found = shingles(text[start:end])
                sizes.append(len(found))
                whole = mixed(found)
                keys.append(f"{int(whole.sum(dtype=np.uint64)):x}-{int(np.bitwise_xor.reduce(whole)):x}-{len(found):x}")
                sample = samples(found) if len(found) else None
                bands.append(band_keys(sample) if len(found) else None)
                sketches.append(odd_sketch(sample) if len(found) else None)
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.string()),
                                   pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                                  ["id", "n_shingles", "set_key", "bands", "sketch"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, n_shingles long, set_key string, bands array<long>, sketch binary")


def _members(nodes: DataFrame) -> DataFrame:
    """Nodes (``id``) by band key, with the number of ``blocks`` that the key's bucket is worth and its ``hub``, the smallest node."""
    members = nodes.select("id", "n_shingles", F.explode("bands").alias("key"))
    shared = members.groupBy("key").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("s"), F.min("id").alias("hub")).where("n > 1")
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK, F.least("n", F.col("s") / BLOCK_SHINGLES))).cast("int")
    return members.join(shared, "key").select("key", "id", "hub", blocks.alias("blocks"))


def _hub_pairs(members: DataFrame) -> DataFrame:
    """Each member of a large bucket with one hub, the smallest of its large buckets."""
    return members.where("blocks > 1 and hub < id").groupBy(F.col("id").alias("b")).agg(F.min("hub").alias("a")).select("a", "b")


def _buckets(members: DataFrame, settled: DataFrame) -> DataFrame:
    """Distinct groups (``ids``) of nodes that share a band key and may hold links still to be found.

    In a large bucket, members linked with its hub already (by the components in
    ``settled``) need no comparison with each other. They are dealt into blocks that
    meet only blocks of open members; blocks of open members meet each other, too.
    So a bucket of copies takes no more rows than it has members.
    """
    small = members.where("blocks = 1").groupBy("key").agg(F.array_sort(F.collect_list("id")).alias("ids")).select("ids")
    large = members.where("blocks > 1")
    of = lambda name: settled.select(F.col("node").alias(name), F.col("component").alias(f"{name}_component"))
    # The smallest node of a component has no row of its own.
    large = large.join(of("id"), "id", "left").join(of("hub"), "hub", "left").withColumn(
        "open", F.coalesce("id_component", "id") != F.coalesce("hub_component", "hub"))
    left = large.groupBy("key").agg(F.count_if("open").alias("n_open"), F.count("*").alias("n")).where("n_open > 0")
    dealt = large.join(left, "key").withColumn("n_blocks", F.ceil(F.col("blocks") * F.col("n_open") / F.col("n")).cast("int"))
    own = F.pmod(F.xxhash64("id"), F.when(F.col("open"), F.col("n_blocks")).otherwise(F.col("blocks"))).cast("int")
    # Open blocks are numbered from 0, blocks of settled members from -1 down.
    dealt = dealt.withColumn("own", F.when(F.col("open"), own).otherwise(-1 - own))
    others = F.sequence(F.when(F.col("open"), -F.col("blocks")).otherwise(0), F.col("n_blocks") - 1)
    dealt = dealt.select("key", "id", "own", F.explode(others).alias("other"))
    groups = dealt.groupBy("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    return small.union(groups.agg(F.array_sort(F.collect_set("id")).alias("ids")).where("size(ids) > 1").select("ids")).distinct()


def _tree(apart: np.ndarray, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """Each member with its closest predecessor and with the most central member."""
    n = len(apart)
    rest = np.arange(1, n)
    before = np.where(np.tri(n, k=-1, dtype=bool), apart, np.iinfo(np.int32).max).argmin(1)[1:]
    centre = np.full(n, apart.sum(1).argmin())
    a, b = np.concatenate([rest, np.arange(n)]), np.concatenate([before, centre])
    fit = (a != b) & (apart[a, b] <= limit)
    return a[fit], b[fit]


def _grouped(groups: DataFrame, nodes: DataFrame, components: DataFrame | None = None) -> DataFrame:
    """Each group's key and members (``m``): ids, sketches and components; groups of one component are left out."""
    members = groups.select(F.xxhash64("ids").alias("g"), F.explode("ids").alias("id")).join(nodes.select("id", "sketch"), "id")
    if components is None:
        members = members.withColumn("component", F.col("id"))
    else:
        members = members.join(components, members["id"] == components["node"], "left").select(
            "g", "id", "sketch", F.coalesce("component", "id").alias("component"))
    return members.groupBy("g").agg(
        F.collect_list(F.struct("id", "sketch", "component")).alias("m"),
        F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("g", "m")


def _differences(lists: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For every group its ids, their components and the bits in which each two sketches differ."""
    inner = lists.flatten()
    ids, component = (inner.field(i).to_numpy(zero_copy_only=False) for i in (0, 2))
    sketches = np.frombuffer(b"".join(inner.field(1).to_pylist()), np.uint64).reshape(len(ids), -1)
    ends = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))))
    for start, end in zip(ends[:-1], ends[1:]):
        order = start + np.argsort(ids[start:end])
        apart = np.zeros((len(order), len(order)), np.int32)
        for word in sketches[order].T:
            apart += np.bitwise_count(word[:, None] ^ word[None, :])
        yield ids[order], component[order], apart


def _trees(groups: DataFrame, nodes: DataFrame, limit: float) -> DataFrame:
    """Pairs (``a`` < ``b``) that would span each group, where the sketches allow them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, apart in _differences(batch.column(1)):
                one, two = (ids[i] for i in _tree(apart, limit))
                yield pa.record_batch([pa.array(np.minimum(one, two)), pa.array(np.maximum(one, two))], ["a", "b"])

    return _grouped(groups, nodes).mapInArrow(run, "a long, b long").distinct()


def _undecided(groups: DataFrame, nodes: DataFrame, limit: float, components: DataFrame) -> DataFrame:
    """Members (``g``, ``id``, ``component``) whose sketches allow a link into another component of their group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for g, (ids, component, apart) in zip(batch.column(0).to_pylist(), _differences(batch.column(1))):
                near = ((apart <= limit) & (component[:, None] != component[None, :])).any(1)
                yield pa.record_batch([pa.array(np.full(near.sum(), g)), pa.array(ids[near]), pa.array(component[near])], ["g", "id", "component"])

    return _grouped(groups, nodes, components).mapInArrow(run, "g long, id long, component long")


def joining_links(ids: list[int], component: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that join the components of a group wherever two of their sets are alike enough."""
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    component = np.unique(component, return_inverse=True)[1]
    largest = np.bincount(component).argmax()
    for i in np.flatnonzero(component != largest):  # two members of the largest one need no comparison
        held = np.zeros(codes.max() + 1, bool)
        held[codes[starts[i]:starts[i] + sizes[i]]] = True
        common = np.add.reduceat(held[codes].astype(np.int64), starts)
        alike = 100 * common >= percent * (sizes[i] + sizes - common)
        for j in np.flatnonzero(alike & (component != component[i])):
            if component[j] != component[i]:
                yield ids[i], ids[j]
                component[component == component[j]] = component[i]


def _joined(undecided: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between components, from the full sets of each group's undecided members."""
    rows = undecided.join(texts, "id").select("g", "id", "component", "text").repartition("g").sortWithinPartitions("g", "id")

    def links(group: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
        ids, component, sets = zip(*group)
        found = list(joining_links(ids, np.array(component), sets, percent))
        return pa.record_batch([pa.array([x for x, _ in found], pa.int64()), pa.array([y for _, y in found], pa.int64())], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, group = None, []
        for batch in batches:
            text, ends = utf8(batch.column(3))
            for g, i, c, start, end in zip(*(batch.column(k).to_pylist() for k in range(3)), ends[:-1], ends[1:]):
                if g != current and group:
                    yield links(group)
                    group = []
                current = g
                group.append((i, c, shingles(text[start:end])))
        if group:
            yield links(group)

    return rows.mapInArrow(run, "a long, b long")


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are alike enough.

    All partners of a node stream past its own set, which stands first among
    them; a node with many partners is spread over several places.
    """
    pairs = pairs.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(SALTS)))
    own = pairs.select("a", "salt").distinct().join(texts, F.col("a") == F.col("id")).select("a", "salt", F.lit(None).cast("long").alias("b"), "text")
    partners = pairs.join(texts, F.col("b") == F.col("id")).select("a", "salt", "b", "text")
    rows = own.union(partners).repartition("a", "salt").sortWithinPartitions("a", "salt", F.asc_nulls_first("b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            text, ends = utf8(batch.column(1))
            ones, twos = [], []
            for a, b, start, end in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), ends[:-1], ends[1:]):
                found = shingles(text[start:end])
                if b is None:
                    current = found
                    continue
                both = np.concatenate([current, found])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                if 100 * common >= percent * (len(both) - common):
                    ones.append(a)
                    twos.append(b)
            yield pa.record_batch([pa.array(ones, pa.int64()), pa.array(twos, pa.int64())], ["a", "b"])

    return rows.select("a", "text", "b").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, folder: str, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, ``n_shingles``, ``component_id`` (the smallest id reachable over links) and ``kept``.

    Two documents are linked if their shingle sets share at least ``percent``
    hundredths of their union. One document of each component is kept. Working
    tables go to ``folder``, which all executors must reach.
    """
    spark = docs.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    everything = stored(described(docs, id_col, text_col), "described")
    linkable = everything.where("id is not null and n_shingles > 0")
    classes = linkable.groupBy("set_key").agg(F.min("id").alias("node"))
    nodes = linkable.join(classes, (linkable["set_key"] == classes["set_key"]) & (linkable["id"] == classes["node"])).select(
        "id", "n_shingles", "bands", "sketch").dropDuplicates(["id"])
    nodes = stored(nodes, "nodes")
    limit = most_differing_bits(percent / 100)

    def texts(wanted: DataFrame) -> DataFrame:
        # Sending the wanted ids to the texts keeps all other texts out of the shuffle.
        wanted = wanted.distinct()
        if wanted.limit(MOST_SENT_IDS + 1).count() <= MOST_SENT_IDS:
            wanted = F.broadcast(wanted)
        rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        return rows.join(wanted, "id", "left_semi").dropDuplicates(["id"])

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        return stored(_confirmed(pairs, texts(pairs.select(F.explode(F.array("a", "b")).alias("id"))), percent), name)

    members = stored(_members(nodes), "members")
    links = confirmed(stored(_hub_pairs(members), "hub_pairs"), "hub_links")
    groups = stored(_buckets(members, connected_components(links, f"{folder}/hubs")), "groups")
    links = links.union(confirmed(stored(_trees(groups, nodes, limit), "near"), "near_links"))
    components = connected_components(links, f"{folder}/first")
    undecided = stored(_undecided(groups, nodes, limit, components), "undecided")
    links = links.union(stored(_joined(undecided, texts(undecided.select("id")), percent), "far_links"))
    components = connected_components(links, f"{folder}/last")

    labelled = classes.join(components.withColumnRenamed("node", "member"), F.col("node") == F.col("member"), "left").select(
        "set_key", F.coalesce("component", "node").alias("component"))
    found = everything.select("id", "n_shingles", "set_key").join(labelled, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    component = F.when(F.col("id").isNotNull(), component)
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
