"""Near-duplicate documents by weighted-Jaccard overlap of their five-word shingles.

Every text becomes a multiset of shingles and a BagMinHash signature: each shingle runs
Poisson processes over its weight axis, cut into the unit [0, 1) and the doubling ranges
[1, 2), [2, 4), ...; a point belongs to the multiset when it lies below the shingle's count.
Each point falls on one signature position, and a position keeps its earliest point.  Two
texts then agree in a position with a chance equal to their weighted Jaccard similarity.
A process ends once it is later than every position's earliest point, so a signature costs
little more than one point for each shingle.

Equal signature bands put texts into buckets.  Each member of a bucket is compared with the
bucket's most central member (the one that shares most buckets with others) by the exact
overlap of their multisets, and linked if it reaches the threshold; classes are the connected
components.  So copies cost one comparison for each bucket, not one for each pair.

Two texts of a bucket may be alike although one or both are unlike its central member.  Such texts
depart from the central member in the same places: they lack the same of its shingles or have the
same others.  So where the members of a bucket still belong to several classes, their differences
from the central member are matched, rarest first, and texts that share enough of them are compared.
In a large group of near copies, whose edits differ, few texts share any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from solarlens.llm.components import connected_components
from solarlens.llm.text_arrays import Words, bags, chunks, mix, words
from solarlens.session import SMALL_BATCHES, keep_filters_above, settings, stored

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: At a similarity of 0.8, two texts share no band with a chance of 1 in 8 million.
BANDS, ROWS = 40, 5
#: Texts of n and m shingles reach the similarity if at most this share of n + m is not common to both.
SLACK = (1 - MIN_SIMILARITY) / (1 + MIN_SIMILARITY)
#: So many of their rarest common differences from a central member are looked at before two texts are compared.
SHARED_RARE = 4
#: About so many points are drawn at once, to bound memory.
MOST_DRAWS = 100_000


def signatures(n_texts: int, keys: np.ndarray, text: np.ndarray, times: np.ndarray, size: int) -> np.ndarray:
    """BagMinHash signatures, one row of ``size`` times for each text; infinite where a text has no shingle."""
    first = np.full((n_texts, size), np.inf)
    flat = first.reshape(-1)
    levels = np.ceil(np.log2(times)).astype(np.int64) + 1
    element = np.repeat(np.arange(len(keys)), levels)
    level = np.arange(len(element)) - np.repeat(np.cumsum(levels) - levels, levels)
    owner, limit = text[element], times[element]
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.where(level > 0, low, 1.0)
    seed = mix(keys[element] + (level.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD1B54A32D192ED03))
    clock = np.zeros(len(element))
    step, batch = 0, 1
    while len(seed):
        number = np.arange(step, step + batch, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        # Sums are rounded, so the batch depends on the step alone: a shingle has the same times among any others.
        at_once = MOST_DRAWS // batch + 1
        for part in (slice(i, i + at_once) for i in range(0, len(seed), at_once)):
            random = mix(seed[part, None] + number)
            when = clock[part, None] + np.cumsum(-np.log1p((random >> np.uint64(11)) * -(2.0**-53)) / width[part, None], axis=1)
            other = mix(random ^ np.uint64(0xA0761D6478BD642F))
            height = low[part, None] + width[part, None] * (other >> np.uint64(32)) * 2.0**-32
            where = owner[part, None] * size + ((other & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
            inside = (height < limit[part, None]) & (when < flat[where])
            np.minimum.at(flat, where[inside], when[inside])
            clock[part] = when[:, -1]
        going = clock < first.max(axis=1)[owner]
        seed, clock, owner, limit, low, width = (x[going] for x in (seed, clock, owner, limit, low, width))
        step += batch
        batch = min(batch * 2, 256)
    return first


def _own_keys(found: Words, keys: np.ndarray) -> np.ndarray:
    """Shingle keys without the text's position, cut to the bits that chunks of any size keep."""
    bits = max(found.n_texts - 1, 0).bit_length()
    return (keys << np.uint64(bits)) >> np.uint64(12)


def band_keys(texts: pa.Array) -> pa.Array:
    """For each text the hashed bands of its signature; null for texts without words."""
    values, filled = [], []
    for chunk in chunks(texts):
        found = words(chunk)
        keys, text, times = bags(found, SHINGLE_WORDS)
        signature = signatures(len(chunk), _own_keys(found, keys), text, times, BANDS * ROWS).view(np.uint64)
        joined = np.zeros((len(chunk), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
        for i in range(ROWS):
            joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + signature.reshape(len(chunk), BANDS, ROWS)[:, :, i])
        values.append(joined.view(np.int64))
        filled.append(found.counts() > 0)
    if not values:
        return pa.array([], pa.list_(pa.int64()))
    filled = np.concatenate(filled)
    values = np.concatenate(values)[filled].reshape(-1)
    offsets = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values), mask=pa.array(~filled))


def _compared(left: pa.Array, right: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Shingles whose counts differ between two text columns, for some rows at a time.

    Gives the row of each shingle in the part, its key and how often more it occurs on the left, and
    the number of shingles on both sides of each row.
    """
    step = 256
    for i in range(0, len(left), step):
        both = pa.chunked_array([x.slice(i, step).cast(pa.large_string()) for x in (left, right)]).combine_chunks()
        pairs = both.take(pa.array(np.arange(len(both)).reshape(2, -1).T.reshape(-1)))
        key, text, times, base = [], [], [], 0
        for chunk in chunks(pairs):
            found = words(chunk)
            k, t, c = bags(found, SHINGLE_WORDS)
            key.append(_own_keys(found, k)), text.append(t + base), times.append(c)
            base += len(chunk)
        key, text, times = map(np.concatenate, (key, text, times))
        sizes = np.bincount(text, times, base).astype(np.int64).reshape(-1, 2)
        order = np.lexsort((key, text // 2))
        key, row, more = key[order], text[order] // 2, np.where(text % 2, -times, times)[order]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
        more = np.add.reduceat(more, np.flatnonzero(new)) if len(key) else more
        yield row[new][more != 0], key[new][more != 0], more[more != 0], sizes


def overlap(left: pa.Array, right: pa.Array) -> pa.Array:
    """Exact weighted Jaccard similarity of the shingle multisets of two text columns, row by row."""
    out = [np.zeros(0)]
    for row, _, more, sizes in _compared(left, right):
        total, apart = sizes.sum(axis=1), np.bincount(row, np.abs(more), len(sizes))
        out.append((total - apart) / np.maximum(total + apart, 1))
    return pa.array(np.concatenate(out))


def differences(left: pa.Array, right: pa.Array) -> pa.Array:
    """Number of shingles of both texts, and a hash of each that only one has; further occurrences count as others.

    Hashes of shingles that the left text has are odd, those of shingles that it lacks are even.
    """
    counts, values, lengths = [np.zeros((0, 2), np.int64)], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for row, key, more, sizes in _compared(left, right):
        times = np.abs(more)
        number = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        hashes = mix(np.repeat(key, times) + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        hashes = (hashes & ~np.uint64(1)) | np.repeat(more > 0, times).astype(np.uint64)
        counts.append(sizes), values.append(hashes.view(np.int64)), lengths.append(np.bincount(row, times, len(sizes)).astype(np.int64))
    n, ends = np.concatenate(counts), np.cumsum(np.concatenate(lengths)).astype(np.int32)
    apart = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values)))
    return pa.StructArray.from_arrays([pa.array(n[:, 0]), pa.array(n[:, 1]), apart], ["n", "n_hub", "apart"])


text_differences = F.arrow_udf(differences, StructType().add("n", LongType()).add("n_hub", LongType()).add("apart", ArrayType(LongType())))
text_bands = F.arrow_udf(band_keys, ArrayType(LongType()))
similarity = F.arrow_udf(overlap, DoubleType())


def _alike(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose texts reach the threshold."""
    judged = pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
    return judged.select("a", "b", similarity("left", "right").alias("overlap")).where(F.col("overlap") >= MIN_SIMILARITY).select("a", "b")


def _links_across(pairs: DataFrame, texts: DataFrame, links: DataFrame) -> DataFrame:
    """Links between texts that share a ``hub`` in ``pairs`` but that ``links`` leaves in different classes."""
    roots = connected_components(links)
    rooted = pairs.join(roots.toDF("copy", "root"), "copy", "left").join(roots.toDF("hub", "hub_root"), "hub", "left")
    rooted = rooted.select("copy", "hub", F.coalesce("root", "copy").alias("root"), F.coalesce("hub_root", "hub").alias("hub_root"))
    several = rooted.groupBy("hub").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("hub")
    members = rooted.join(several, "hub").select("copy", "hub", "root", (F.col("root") != F.col("hub_root")).alias("far"))
    read = members.join(texts.toDF("copy", "left"), "copy").join(texts.toDF("hub", "right"), "hub")
    read = read.select("copy", "hub", "root", "far", text_differences("left", "right").alias("x"))
    read = read.transform(keep_filters_above).select("copy", "hub", "root", "far", "x.*")
    read = read.withColumn("pair", F.xxhash64("copy", "hub")).withColumn("d", F.size("apart")).transform(stored)
    # There are many differences, so each carries two numbers only; the last bit still tells added shingles.
    apart = read.select("pair", "hub", F.explode("apart").alias("x"))
    apart = apart.select("pair", F.shiftleft(F.shiftright(F.xxhash64("hub", "x"), 1), 1).bitwiseOR(F.col("x").bitwiseAND(1)).alias("shingle"))
    common = apart.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1")
    ordered = apart.join(common, "shingle").groupBy("pair").agg(
        F.array_sort(F.collect_list(F.struct("times", "shingle"))).alias("shared"), F.sum(F.col("shingle").bitwiseAND(1)).alias("added_shared"))
    ordered = ordered.join(read.drop("apart"), "pair").withColumn("added", (F.col("d") + F.col("n") - F.col("n_hub")) / 2)
    same = ["copy", "hub", "root", "far", "n", "d", "added", "added_shared"]
    # Alike texts of n and m shingles differ in at most SLACK * (n + m).  One of them is not in the hub's class, so
    # it differs from the hub in more.  This gives the least number of differences from the hub that both must share.
    least = F.when(F.col("far"), (F.col("d") - SLACK * (F.col("n") + F.col("n_hub"))) / (1 + SLACK)).otherwise((F.col("d") + SLACK * (F.col("n_hub") - F.col("n"))) / 2)
    # The first SHARED_RARE that they share, in one order for all texts, are followed by the others.
    reach = F.greatest(F.size("shared") - F.greatest(F.ceil(least - 1e-6), F.lit(1)) + SHARED_RARE, F.lit(0)).cast("int")
    rarest = ordered.select(*same, F.size("shared").alias("rest"), F.posexplode(F.slice("shared", 1, reach)).alias("place", "x"))
    met = rarest.select(*same, (F.col("rest") - F.col("place")).alias("rest"), "x.shingle").transform(stored)
    one = met.where("far").select("hub", "shingle", *[F.col(c).alias(f"{c}_a") for c in ("copy", "root", "n", "d", "added", "added_shared", "rest")])
    needed = F.greatest((F.col("d") + F.col("d_a") - SLACK * (F.col("n") + F.col("n_a"))) / 2 - 1e-6, F.lit(1))
    # Even if both lack the same shingles of the hub, as far as their numbers allow, they must share so many that it lacks.
    lacking = F.abs((F.col("d") - F.col("added")) - (F.col("d_a") - F.col("added_a")))
    needed_added = (F.col("added") + F.col("added_a") + lacking - SLACK * (F.col("n") + F.col("n_a"))) / 2 - 1e-6
    possible = (F.least("rest", "rest_a") >= needed - SHARED_RARE + 1) & (F.least("added_shared", "added_shared_a") >= needed_added)
    both = one.join(met, ["hub", "shingle"]).where((F.col("root") != F.col("root_a")) & possible)
    found = both.groupBy("hub", F.least("copy_a", "copy").alias("a"), F.greatest("copy_a", "copy").alias("b")).agg(
        F.count_distinct("shingle").alias("met"), F.first(needed).alias("needed")).where(F.col("met") >= F.least(F.lit(SHARED_RARE), F.ceil("needed")))
    return _alike(found.select("a", "b").distinct(), texts)


def _links(docs: DataFrame) -> DataFrame:
    """Verified links ``a``, ``b`` between different texts, each named by its digest; they join all alike texts that share a bucket."""
    # No filter on the bands: it would compute them a second time, in a second Python process for each task.
    copies = docs.select(F.md5("text").alias("copy"), text_bands("text").alias("bands"))
    rows = copies.groupBy("copy").agg(F.first("bands").alias("bands")).select("copy", F.explode("bands").alias("band"))
    rows = rows.transform(stored)
    shared = rows.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    rows = rows.join(shared, "band").transform(stored)
    central = rows.groupBy("copy").agg(F.sum("size").alias("company"))
    hubs = rows.join(central, "copy").groupBy("band").agg(F.max(F.struct("company", "copy"))["copy"].alias("hub"))
    pairs = rows.join(hubs, "band").where("copy != hub").select("copy", "hub").distinct().transform(stored)
    wanted = pairs.select(F.explode(F.array("copy", "hub")).alias("copy")).distinct()
    # Exact copies are merged where they are read, so a text with many of them never meets in one task.
    texts = docs.groupBy(F.md5("text").alias("copy")).agg(F.first("text").alias("text")).join(wanted, "copy", "left_semi")
    texts = texts.transform(stored)
    links = _alike(pairs.toDF("a", "b"), texts).transform(stored)
    return links.union(_links_across(pairs, texts, links))


def _rooted(docs: DataFrame) -> DataFrame:
    """Every different text with its smallest doc_id and the root of its class: columns ``copy``, ``least`` and ``root``."""
    with settings(docs.sparkSession, SMALL_BATCHES):
        roots = connected_components(_links(docs))
    least = docs.where("text is not null").groupBy(F.md5("text").alias("copy")).agg(F.min("doc_id").alias("least"))
    return least.join(roots.withColumnRenamed("node", "copy"), "copy", "left").select("copy", "least", F.coalesce("root", "copy").alias("root")).transform(stored)


def _classes(docs: DataFrame) -> DataFrame:
    """The class id of every different text that has one: columns ``copy`` and ``class_id``."""
    rooted = _rooted(docs)
    smallest = rooted.groupBy("root").agg(F.min("least").alias("class_id"))
    return rooted.join(smallest, "root").select("copy", "class_id")


def group_near_copies(docs: DataFrame) -> DataFrame:
    """doc_id, class_id and kept of every row of ``docs``.

    The class id is the smallest doc_id among the documents that links reach.  A document is
    kept when it bears that id.  Equal texts are always in one class; texts without words are
    alike only if equal, and a null text is a class of its own.  Other columns are ignored.
    """
    rows = docs.select("doc_id", F.md5("text").alias("copy")).join(_classes(docs), "copy", "left")
    class_id = F.when(F.col("copy").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))
    return rows.select("doc_id", class_id.alias("class_id"), class_id.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One row of each class with all its columns as they are; the smallest doc_id stays, a null only if there is no other.

    Of rows that repeat both doc_id and text, one stays.  Rows with a null text all stay.
    """
    first = F.min(F.struct(F.col("least").isNull().alias("unnamed"), "least", "copy"))
    stays = _rooted(docs).groupBy("root").agg(first.alias("first")).select(F.col("first.least").alias("stays"), F.col("first.copy").alias("its_copy"))
    # Whole rows travel in one column, so no name of theirs can clash with others.
    named = docs.select(F.md5("text").alias("copy"), F.struct("*").alias("row"))
    found = named.join(stays, (F.col("copy") == F.col("its_copy")) & F.col("row.doc_id").eqNullSafe(F.col("stays")), "left_semi")
    return found.dropDuplicates(["copy"]).select("row.*").unionByName(docs.where("text is null"))
