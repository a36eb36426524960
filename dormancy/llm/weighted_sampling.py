"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur.  Each sample draws one
word with its weight level, by random numbers that depend on the word alone, so
two texts draw the same with a probability equal to their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 128
TOGETHER = 4
QUANTILES = 1024
DIGITS = 4


def gamma_quantiles(n: int = QUANTILES) -> np.ndarray:
    """The middle of each of ``n`` equally likely ranges of a gamma distribution with shape 2."""
    wanted = (np.arange(n) + 0.5) / n
    low, high = np.zeros(n), np.full(n, 64.0)
    for _ in range(60):
        middle = (low + high) / 2
        above = 1 - np.exp(-middle) * (1 + middle) > wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    return low


def _sample(number: int, widths: Column, heights: Column) -> Column:
    """The rank of a word in one sample of a part, above 32 bits that name the word and its weight level.

    ``mark`` is a hash of the word, ``weight`` the logarithm of its weight.  Two
    gamma-distributed numbers and a uniform one place the weight on a random
    logarithmic grid; the word with the lowest rank is drawn.  The gamma numbers
    come from tables, as a logarithm for each would take most of the time.
    """
    bits = F.xxhash64("mark", "part", F.lit(number))
    width = F.get(widths, bits.bitwiseAND(F.lit(QUANTILES - 1)).cast("int"))
    height = F.get(heights, F.shiftrightunsigned(bits, 12).bitwiseAND(F.lit(QUANTILES - 1)).cast("int"))
    offset = F.shiftrightunsigned(bits, 24) / F.lit(float(1 << 40))
    level = F.floor(F.col("weight") / width + offset)
    rank = height - width * (level - offset + 1)
    name = F.xxhash64("mark", level).bitwiseAND(F.lit(0xFFFFFFFF))
    return F.shiftleft(((rank + 512) * float(1 << 21)).cast("bigint"), 32).bitwiseOR(name)


def fingerprints(texts: DataFrame, keys: list[str], samples: int = SAMPLES, edited: str | None = None) -> DataFrame:
    """``keys`` and ``fingerprint`` of each text, four hexadecimal digits per sample.

    ``keys`` must tell the rows of ``texts`` apart.  Words are separated by spaces
    and line breaks and compared in lower case.  Equal texts have equal fingerprints; NULL
    counts as empty, and empty texts are like each other only.  If ``texts`` is
    already partitioned by some of the keys, nothing is shuffled.

    ``edited`` may name a column with another version of each text, whose
    fingerprint is returned as ``edited_fingerprint``.  The random numbers of a word
    that both hold equally often are then drawn once.
    """
    versions = range(2 if edited else 1)
    plain = [F.replace(F.lower(F.coalesce(name, F.lit(""))), F.lit("\n"), F.lit(" ")) for name in ["text", edited][: len(versions)]]
    texts = texts.select(*keys, F.posexplode(F.array(*plain)).alias("version", "text"))
    words = texts.select(*keys, "version", F.explode(F.split("text", " ")).alias("word"))
    marked = words.select(*keys, "version", F.xxhash64("word").alias("mark"))
    counts = [F.ln(F.count_if(F.col("version") == i)).alias(f"weight{i}") for i in versions]
    counted = marked.groupBy(*keys, "mark").agg(*counts)
    # Java compiles the code for a few samples at a time; for all at once it would only interpret it.
    parts = -(-samples // TOGETHER)
    alike = F.col("weight0").eqNullSafe(F.col("weight1")) if edited else F.lit(True)
    # Turns from ``parts`` on are draws for the edited version alone.  The logarithm of 0 is NULL.
    first, last = F.when(F.col("weight0").isNull(), parts).otherwise(0), F.when(alike | F.col(f"weight{versions[-1]}").isNull(), parts)
    turns = F.sequence(first, last.otherwise(2 * parts) - 1)
    turned = counted.select("*", alike.alias("alike"), F.explode(turns).alias("turn"))
    own = F.col("turn") < parts
    weight = F.when(own, F.col("weight0")).otherwise(F.col("weight1")) if edited else F.col("weight0")
    drawing = turned.select(*keys, "mark", "alike", own.alias("own"), F.pmod("turn", F.lit(parts)).alias("part"), weight.alias("weight"))
    tables = F.lit(gamma_quantiles()), F.lit(np.log(gamma_quantiles()))
    ranked = drawing.select(*keys, "part", "alike", "own", *[_sample(i, *tables).alias(f"s{i}") for i in range(TOGETHER)])
    holds = [F.col("own"), F.col("alike") | ~F.col("own")]
    lowest = [F.min(F.when(holds[v], F.col(f"s{i}"))).alias(f"s{v}_{i}") for v in versions for i in range(TOGETHER)]
    drawn = ranked.groupBy(*keys, "part").agg(*lowest)
    digits = []
    for v in versions:
        each = [F.lpad(F.hex(F.col(f"s{v}_{i}").bitwiseAND(F.lit(0xFFFF))), DIGITS, "0") for i in range(TOGETHER)]
        digits.append(F.lower(F.concat(*each)).alias(f"digits{v}"))
    listed = drawn.select(*keys, F.struct("part", *digits).alias("drawn"))
    listed = listed.groupBy(*keys).agg(F.array_sort(F.collect_list("drawn")).alias("drawn"))
    joined = [F.substring(F.array_join(f"drawn.digits{v}", ""), 1, DIGITS * samples) for v in versions]
    return listed.select(*keys, *[text.alias(name) for text, name in zip(joined, ["fingerprint", "edited_fingerprint"])])


def likeness(a: Column, b: Column) -> Column:
    """The share of samples in which two fingerprints agree, an estimate of the texts' similarity."""
    places = F.sequence(F.lit(1), F.length(a), F.lit(DIGITS))
    same = F.filter(places, lambda i: F.substring(a, i, F.lit(DIGITS)) == F.substring(b, i, F.lit(DIGITS)))
    return F.size(same) / F.size(places)
