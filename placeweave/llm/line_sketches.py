"""Sketches of a line's character shingles: MinHash bands and a parity bitmap.

Both are computed with built-in aggregate functions. Spark interprets array lambdas but generates
code for aggregates, so each line is exploded into rows that hold the hashes of several consecutive
shingles as columns. These rows are aggregated map-side and are never shuffled.
"""

import random
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeweave.functions.columns import prevent_pushdown
from placeweave.llm.support import build_lookup, store
from placeweave.workspace import settings

BITMAP_WORDS = 16

# Enough shingles to amortize per-row overhead, but few enough for the JVM to compile the code.
_SHINGLE_COLUMNS = [f"shingle{n}" for n in range(16)]
# A running minimum updates less often further along a row, so wider rows make signatures cheaper.
_SIGNATURE_SHINGLE_COLUMNS = [f"shingle{n}" for n in range(32)]
_ANSI_DISABLED_CONF = {"spark.sql.ansi.enabled": False}


@dataclass(frozen=True)
class LineSimilarity:
    """Jaccard similarity over shingles of ``shingle_chars`` characters, with a match ``threshold``.

    A pair with similarity s shares a bucket with probability about 1 - (1 - s^rows)^bands: by default
    99.5% at the threshold and 99.94% at 0.85. A line shorter than a shingle counts as one shingle.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 10
    rows: int = 4

    def __post_init__(self):
        if (
            min(self.shingle_chars, self.bands, self.rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError("All settings must be positive, and threshold at most 1")

    def buckets(self, lines: DataFrame, *keys: str) -> DataFrame:
        """Compute LSH ``buckets``, one per MinHash band, for each ``text`` identified by ``keys``."""
        rng = random.Random(0)
        # Multiplying by an odd number permutes the 32-bit integers.
        factors = [rng.getrandbits(31) | 1 for _ in range(self.bands * self.rows)]
        permutations = (
            ", ".join(f"{name} * {factor}" for name in _SIGNATURE_SHINGLE_COLUMNS)
            for factor in factors
        )
        signature = [F.expr(f"min(least({hashes}))") for hashes in permutations]
        bands = [
            F.xxhash64(F.lit(n), *band)
            for n, band in enumerate(batched(signature, self.rows))
        ]
        with settings(lines.sparkSession, _ANSI_DISABLED_CONF):
            grouped = self._shingled(lines, keys).groupBy(*keys)
            return grouped.agg(F.array(*bands).alias("buckets"))

    def bitmaps(self, lines: DataFrame, *keys: str) -> DataFrame:
        """Compute a parity ``bitmap`` of the distinct shingles in each ``text``, with their count appended."""
        # The low six hash bits select the bit. One-hot encoding the word in ``word_mask`` avoids branches.
        columns = {}
        for n, name in enumerate(_SHINGLE_COLUMNS):
            shingle = f"shingles[least(start + {n}, size(shingles) - 1)]"
            word_index = f"int(shiftrightunsigned({shingle}, 6) % {BITMAP_WORDS})"
            word_mask = (
                f"shiftleft(if(start + {n} < size(shingles), 1L, 0L), {word_index})"
            )
            columns |= {name: F.expr(shingle), f"{name}_home": F.expr(word_mask)}
        bit_template = "shiftleft(shiftright({name}_home, {n}) & 1, int({name} & 63))"
        words = [
            F.bit_xor(
                F.expr(
                    " ^ ".join(
                        bit_template.format(name=name, n=n) for name in _SHINGLE_COLUMNS
                    )
                )
            )
            for n in range(BITMAP_WORDS)
        ]
        return (
            lines.select(
                *keys, F.array_distinct(self._shingles("text")).alias("shingles")
            )
            .selectExpr(
                "*",
                f"explode(sequence(0, size(shingles) - 1, {len(_SHINGLE_COLUMNS)})) AS start",
            )
            .withColumns(
                {name: F.zeroifnull(column) for name, column in columns.items()}
            )
            .groupBy(*keys)
            .agg(F.array(*words, F.max(F.size("shingles"))).alias("bitmap"))
        )

    def rarest_shingles(self, lines: DataFrame, key: str) -> DataFrame:
        """Return prefix-filter rows ``(key, bucket, indexes)``; similar ``lines`` always share a bucket.

        Shingles are ranked by how many lines contain them. The rarest shingle shared by two similar
        lines precedes all their other shared shingles, so it falls in the larger line's probing prefix
        and in the smaller line's shorter indexing prefix, flagged by ``indexes`` (Xiao et al., 2008).
        """
        shingle_sets = lines.select(
            key,
            prevent_pushdown(F.array_distinct(self._shingles("text"))).alias(
                "shingles"
            ),
        )
        postings = store(
            shingle_sets.selectExpr(
                key, "size(shingles) AS size", "explode(shingles) AS bucket"
            )
        )
        shared = build_lookup(
            postings.frame.groupBy("bucket").count().filter("count > 1"), "bucket"
        ).join(postings)
        suffix_length = F.row_number().over(
            Window.partitionBy(key).orderBy(F.desc("count"), "bucket")
        )
        ranked = shared.withColumn("share", suffix_length / F.col("size") + 1e-9)
        in_index_prefix = F.col("share") >= 2 * self.threshold / (1 + self.threshold)
        return ranked.filter(F.col("share") >= self.threshold).select(
            key, "bucket", in_index_prefix.alias("indexes")
        )

    def sizes(self, left: str, right: str) -> Column:
        """Return the sum of the distinct shingle counts stored in two :meth:`bitmaps`."""
        return F.col(left)[BITMAP_WORDS] + F.col(right)[BITMAP_WORDS]

    def may_be_alike(self, left: str, right: str) -> Column:
        """Return false only if two :meth:`bitmaps` prove their lines are below the similarity threshold.

        Each differing bit implies a shingle present in only one of the lines (Sandes et al., 2020).
        """
        hamming_sql = " + ".join(
            f"bit_count({left}[{n}] ^ {right}[{n}])" for n in range(BITMAP_WORDS)
        )
        max_distance = self.sizes(left, right) * (
            (1 - self.threshold) / (1 + self.threshold)
        )
        return F.expr(hamming_sql) <= max_distance + 1e-6

    def jaccard(
        self, left: str, right: str, total_size: Column | None = None
    ) -> Column:
        """Return the exact Jaccard similarity of two lines, comparing shingles by 64-bit hash.

        If ``total_size`` is given (see :meth:`sizes`), only the union size needs to be computed.
        """
        shingle_arrays = self._shingles(left), self._shingles(right)
        if total_size is None:
            total_size = sum(
                F.size(F.array_distinct(shingles)) for shingles in shingle_arrays
            )
        union_size = F.size(F.array_union(*shingle_arrays))
        return (total_size - union_size) / union_size

    def _shingles(self, line: str) -> Column:
        """Return an array of all shingle hashes. The outer lambda ensures the line is encoded once."""
        width = 4 * self.shingle_chars
        offsets = f"sequence(1, greatest(length(chars) - {width - 1}, 1), 4)"
        hashes = f"transform({offsets}, n -> xxhash64(substr(chars, n, {width})))"
        return F.expr(
            f"transform(array(encode({line}, 'UTF-32')), chars -> {hashes})[0]"
        )

    def _shingled(self, lines: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        """Explode each ``text`` into rows of shingle hashes, padding the last row with the last shingle."""
        # UTF-32 is fixed-width, so a shingle can be sliced by offset without scanning the line.
        width = 4 * self.shingle_chars
        hashes = [
            f"hash(substr(chars, least(start + {4 * n}, last), {width})) AS {name}"
            for n, name in enumerate(_SIGNATURE_SHINGLE_COLUMNS)
        ]
        return (
            lines.selectExpr(*keys, "coalesce(encode(text, 'UTF-32'), X'') AS chars")
            .selectExpr("*", f"greatest(length(chars) - {width - 1}, 1) AS last")
            .selectExpr(
                "*",
                f"explode(sequence(1, last, {4 * len(_SIGNATURE_SHINGLE_COLUMNS)})) AS start",
            )
            .selectExpr(*keys, *hashes)
        )
