"""Allow and block rules for URLs, looked up in Bloom filter cascades.

A rule names a host and the start of a path. Which rule keys a URL could match
is known from the URL alone (its host's suffixes, each with the starts of its
path), so a lookup needs membership only. A plain Bloom filter errs on some
keys; a cascade doesn't, for the keys of a known universe: its first level
holds the listed keys, the second the unlisted keys that the first lets
through, the third the listed keys that the second lets through, and so on
until none is left. The levels travel inside the query as constants, so that
judging the URLs takes no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD_BITS = 64
#: Bits for each key in the first level, which sees the whole universe, and in later ones.
FIRST_BITS, LATER_BITS, HASHES = 12, 4, 3
#: Longest filter that is sent along with the query, in bits (32 MB).
MAX_FILTER_BITS = 1 << 28


@dataclass(frozen=True)
class Rule:
    verdict: str  # allow or block
    host: str
    path: str

    @property
    def key(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in ASCII lower case and path of a URL; both empty without ``://`` or for null."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return (F.coalesce(F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER), F.lit("")),
            F.coalesce(F.regexp_extract(url, pattern, 2), F.lit("")))


def candidate_keys(host: Column, path: Column, labels: int, path_lengths: list[int]) -> Column:
    """Every rule key that could match: the host's last 1 to ``labels`` labels and all of them
    as they precede each start of the path."""
    count = F.size(F.split(host, r"\."))
    suffixes = F.transform(F.sequence(F.lit(1), F.least(count, F.lit(labels))),
                           lambda n: F.call_function("substring_index", host, F.lit("."), -n))
    starts = F.filter(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths]),
                      lambda p: p.isNotNull())
    return F.flatten(F.transform(suffixes, lambda s: F.transform(starts, lambda p: F.concat(s, p))))


@dataclass(frozen=True)
class Level:
    number: int
    bits: int
    words: str  # the filter's 64-bit words, comma-separated

    def positions(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(self.number * HASHES + i), key), F.lit(self.bits)) for i in range(HASHES)]

    def holds(self, key: Column) -> Column:
        words = F.split(F.lit(self.words), ",").cast("array<bigint>")  # folded to a constant by the optimizer
        tests = [F.getbit(F.element_at(words, (F.shiftright(p, 6) + 1).cast("int")), p.bitwiseAND(F.lit(WORD_BITS - 1))) == 1
                 for p in self.positions(key)]
        return tests[0] & tests[1] & tests[2]


def _level(number: int, keys: DataFrame, count: int, bits_per_key: int) -> Level:
    bits = WORD_BITS * max(1, -(-count * bits_per_key // WORD_BITS))
    if bits > MAX_FILTER_BITS:
        raise ValueError(f"{count} keys need a filter of {bits} bits; split the rules into several lists")
    level = Level(number, bits, "")
    words = (keys.select(F.explode(F.array(*level.positions(F.col("key")))).alias("p"))
             .groupBy(F.shiftright("p", 6).alias("word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("p").bitwiseAND(F.lit(63)).cast("int"))).alias("bits")))
    found = dict(words.collect())
    return Level(number, bits, ",".join(str(found.get(i, 0)) for i in range(bits // WORD_BITS)))


@dataclass(frozen=True)
class Cascade:
    levels: tuple[Level, ...]

    def holds(self, key: Column) -> Column:
        """Whether a key of the universe is listed: the first level without the key decides."""
        listed = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            listed = F.when(level.holds(key), listed).otherwise(F.lit(level.number % 2 == 0))
        return listed


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """Cascade that is exact for all of ``universe`` and ``listed``; both have the column key."""
    inside, outside = listed.distinct(), universe.join(listed, "key", "left_anti")
    levels: list[Level] = []
    count = inside.count()
    while count or not levels:
        levels.append(_level(len(levels) + 1, inside, count, LATER_BITS if levels else FIRST_BITS))
        inside, outside = outside.where(levels[-1].holds(F.col("key"))), inside
        count = inside.count()
    return Cascade(tuple(levels))


def judge(urls: DataFrame, rules: list[Rule], otherwise: str = "allow", url: str = "url") -> DataFrame:
    """``urls`` with host, path, rule and verdict in place of columns of those names.

    A rule fits its host and every subdomain if the path starts with the rule's
    path. The rule with the longest key wins, and allow wins over block for the
    same key. Where no rule fits, rule is null and the verdict ``otherwise``. A
    null or empty URL has an empty host and path.
    """
    spark: SparkSession = urls.sparkSession
    host, path = host_and_path(F.col(url))
    split = urls.withColumns({"host": host, "path": path})
    if not rules:
        return split.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    keys = candidate_keys(F.col("host"), F.col("path"), max(r.host.count(".") + 1 for r in rules),
                          sorted({len(r.path) for r in rules}))
    universe = staged(split.select(F.explode(keys).alias("key")).distinct(), "rule-keys")
    kinds = {kind: build_cascade(spark.createDataFrame([(r.key,) for r in rules if r.verdict == kind], "key string"), universe)
             for kind in ("allow", "block")}
    fitting = F.filter(F.transform(keys, lambda k: F.struct(
        F.length(k).alias("length"), kinds["allow"].holds(k).alias("allow"), kinds["block"].holds(k).alias("block"), k.alias("key"))),
        lambda s: s["allow"] | s["block"])
    best = F.array_max(fitting)
    return (split.withColumn("_best", best)
            .withColumns({"rule": F.col("_best.key"),
                          "verdict": F.when(F.col("_best.allow"), "allow").when(F.col("_best.block"), "block").otherwise(otherwise)})
            .drop("_best"))
