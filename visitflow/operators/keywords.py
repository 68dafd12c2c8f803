"""Search keywords that are other spellings or misspellings of a more common one."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Four hashes of 31 bits each: a prime and the value of a character's place in powers of a base.
_PRIMES = np.array([[2147483647], [2147483629], [2147483587], [2147483579]])
_BASES = np.array([[1000003], [1500007], [2000003], [2500009]])
_INVERSE = np.array([[pow(int(b), -1, int(p))] for b, p in zip(_BASES[:, 0], _PRIMES[:, 0])])


@lru_cache(maxsize=1)
def _powers(length: int) -> np.ndarray:
    found, step = np.ones((4, 1), np.int64), _BASES % _PRIMES
    while found.shape[1] < length:
        found, step = np.concatenate([found, found * step % _PRIMES], axis=1), step * step % _PRIMES
    return found


def shortened_hashes(text: str) -> np.ndarray:
    """Two longs for the whole text, then two for it without its first character, its second, and so on.

    Takes time in proportion to the text's length.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64) + 1
    weighed = codes * _powers(1 << max(6, len(codes).bit_length()))[:, :len(codes)] % _PRIMES
    upto = np.concatenate([np.zeros((4, 1), np.int64), np.cumsum(weighed, axis=1) % _PRIMES], axis=1)
    # What follows the left-out character moves one place down.
    without = (upto[:, :-1] + (upto[:, -1:] - upto[:, 1:]) % _PRIMES * _INVERSE) % _PRIMES
    hashes = np.concatenate([upto[:, -1:], without], axis=1)
    return np.stack([hashes[0] << 31 | hashes[1], hashes[2] << 31 | hashes[3]], axis=1).ravel()


def keyword_corrections(actions: DataFrame) -> DataFrame:
    """For each keyword, the most searched other keyword that is spelled alike, if more common.

    Keywords are alike if they differ only in case, outer spaces and Unicode composition, or
    beyond that in one character inserted, deleted or replaced. To find those without comparing
    pairs, every spelling is listed once per character with that character left out: spellings
    that differ in one place then agree on what remains. Each such group only needs its most
    searched keyword, so groups of any size stay one row per member.
    """
    counts = (actions.where("search_keyword IS NOT NULL").groupBy(F.col("search_keyword").alias("keyword"))
              .agg(F.count(F.lit(1)).alias("search_count")))

    @F.pandas_udf("string")
    def composed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: unicodedata.normalize("NFC", t))

    # One call per distinct keyword, not per search.
    spelled = counts.withColumn("spelling", F.trim(F.lower(composed("keyword"))))
    # The least of these is the most searched keyword, then the first in code point order.
    common = F.struct((-F.col("search_count")).alias("minus_count"), "keyword")
    spellings = spelled.groupBy("spelling").agg(F.min(common).alias("best"))

    @F.pandas_udf("array<bigint>")
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(shortened_hashes)

    # Place 0 stands for the whole spelling.
    rests = F.transform(F.sequence(F.lit(0), F.length("spelling")), lambda i: F.struct(
        i.alias("place"), F.get("hashes", 2 * i).alias("rest"), F.get("hashes", 2 * i + 1).alias("check")))
    listed = (spellings.withColumn("hashes", hashed("spelling")).select("spelling", "best", F.explode(rests).alias("e"))
              .select("spelling", "best", "e.*").repartition("rest", "check"))  # serves both windows
    same_rest, same_place = Window.partitionBy("rest", "check"), Window.partitionBy("rest", "check", "place")
    is_whole = F.col("place") == 0
    # The narrower window comes first: its order also serves the wider one. Most shortened spellings
    # meet nothing more common and are left out; the whole one stands for them.
    near = (listed.withColumn("replaced", F.min("best").over(same_place))
            .withColumn("whole", F.min(F.when(is_whole, F.col("best"))).over(same_rest))
            .withColumn("longer", F.min(F.when(~is_whole, F.col("best"))).over(same_rest))
            .withColumn("found", F.when(is_whole, F.least("best", "longer")).otherwise(F.least("whole", "replaced")))
            .where(is_whole | (F.col("found") < F.col("best")))
            .groupBy("spelling").agg(F.min("found").alias("best")))
    return (spelled.join(near, "spelling").where(-F.col("best.minus_count") > F.col("search_count"))
            .select("keyword", "search_count", F.col("best.keyword").alias("suggestion"),
                    (-F.col("best.minus_count")).alias("suggestion_count")))
