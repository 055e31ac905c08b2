"""Quality rules whose thresholds carry a guarantee.

Fixed limits reject the plainly unusable. Further rules compare a measure of the text with a cutoff, chosen for each
stratum from labelled good texts so that the rule falsely rejects at most a given share of them. The guarantee is exact: a
cutoff may exceed the labelled texts' tail only as far as the binomial distribution allows at the confidence
asked for, divided by the number of rules and strata tested. A stratum with too few labelled texts gets
no cutoff, and its texts are judged by the fixed limits alone.

All measures and verdicts are column expressions; the driver sees one count for each stratum, rule and
step of the measures' fixed grid.
"""

from __future__ import annotations

from collections import defaultdict
from math import exp, lgamma, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shared import stored

_BLANKS = " \t\n\x0b\x0c\r"
#: Measures of the rules, all of them the worse the larger, and counted in thousandths.
RULES = {
    "symbols": "n_symbols / word_chars", "repeated_lines": "n_dup_lines / n_lines", "repeated_words": "n_repeat_words / n_words",
    "capitals": "n_capitals / word_chars", "marks": "n_marks / word_chars",
}
GRID = 1000


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` needs it for each element of an array."""
    return F.transform(F.array(value), use)[0]


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated_words(words: Column) -> Column:
    """Words covered by runs of three that the text has more than once.

    Each run is one number: a hash in the high bits and its place in the low ``bits``, as many as the text
    needs. Sorted, equal runs are neighbours.
    """
    n, bits = F.size(words), F.col("bits")
    shift, low = "shiftright", F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1

    def runs(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.call_function("shiftleft", F.xxhash64(
            F.get(hashes, i), F.get(hashes, i + 1), F.get(hashes, i + 2)), bits).bitwiseOR(i.cast("long")))

    def repeated(s: Column) -> Column:
        """Places of all runs that have an equal neighbour."""
        equal = F.filter(F.sequence(F.lit(0), n - 4), lambda i: F.call_function(shift, F.get(s, i).bitwiseXOR(F.get(s, i + 1)), bits) == 0)
        return F.flatten(F.transform(equal, lambda i: F.array(F.get(s, i).bitwiseAND(low), F.get(s, i + 1).bitwiseAND(low))))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    places = F.array_distinct(_bound(F.sort_array(_bound(hashes, runs)), repeated))
    covered = F.array_distinct(F.flatten(F.transform(places, lambda i: F.array(i, i + 1, i + 2))))
    return F.when(n > 3, F.size(covered)).otherwise(0)


def measure(docs: DataFrame, *, key: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """One row per document with its counts. Words are runs of characters other than ASCII white space; null texts have none."""
    body = F.coalesce(F.col(text), F.lit(""))
    plain = docs.select(F.col(key).alias(key), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), body.alias("text"))
    flat = F.translate("text", _BLANKS, " " * len(_BLANKS))
    words = F.array_remove(F.split(flat, " "), "")
    lines = F.filter(F.split("text", "\n"), lambda x: _without(x, _BLANKS) != "")
    solid = F.length(_without(F.col("text"), _BLANKS))
    plain = plain.withColumns({"words": words, "lines": lines, "word_chars": solid.cast("long")})
    return plain.withColumn("bits", F.coalesce(F.ceil(F.log2(F.size("words") + 1)).cast("int"), F.lit(1))).select(
        key, "stratum", F.size("words").cast("long").alias("n_words"), "word_chars",
        (F.length("text") - F.length(_without(F.col("text"), "#*$%&|<>"))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.length("text") - F.length(_without(F.col("text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))).cast("long").alias("n_capitals"),
        (F.length("text") - F.length(_without(F.col("text"), "!?"))).cast("long").alias("n_marks"),
        F.xxhash64("text").alias("text_hash"))


def allowed_rejections(n: int, share: float, error: float) -> int:
    """The largest k with P(X <= k) <= error for X binomial(n, share); -1 if there is none.

    If k of n labelled texts exceed a cutoff, the true share that exceeds it is at most ``share``, at confidence 1 - ``error``.
    """
    total, k = 0.0, 0
    while k <= n:
        total += exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * log(share) + (n - k) * log(1 - share))
        if total > error:
            return k - 1
        k += 1
    return n


def choose_cutoffs(measured: DataFrame, labels: DataFrame, *, key: str = "doc_id", label: str = "quality",
                   false_rejections: float = 0.02, error: float = 0.05) -> dict[str, dict[str, int]]:
    """For each rule and stratum the cutoff above which texts go, in steps of the grid.

    All rules together falsely reject at most the share ``false_rejections`` of a stratum's good texts, for all strata at
    confidence 1 - ``error``. Copies of a text count once.
    """
    good = measured.join(labels.where(F.col(label) == 1).select(key).distinct(), key, "left_semi").dropDuplicates(["stratum", "text_hash"])
    steps = F.array(*[F.struct(F.lit(r).alias("rule"), F.ceil(GRID * F.coalesce(F.expr(f"try_divide({e.replace(' / ', ', ')})"), F.lit(0))).cast("int").alias("step"))
                      for r, e in RULES.items()])
    counts = good.select("stratum", F.explode(steps).alias("s")).groupBy("stratum", "s.rule", "s.step").agg(F.count("*").alias("n"))
    held: dict[tuple[str, str], dict[int, int]] = defaultdict(dict)
    for r in counts.collect():
        held[r.rule, r.stratum][r.step] = r.n
    cutoffs: dict[str, dict[str, int]] = {r: {} for r in RULES}
    for (rule, stratum), by_step in held.items():
        left = allowed_rejections(sum(by_step.values()), false_rejections / len(RULES), error / max(1, len(held)))
        if left >= 0:
            for step in sorted(by_step, reverse=True):
                left -= by_step[step]
                if left < 0:
                    cutoffs[rule][stratum] = step
                    break
    return cutoffs


def apply_rules(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", stratum: str = "lang",
                label: str = "quality", **risk: float) -> DataFrame:
    """One row per document: its counts, base_failed, rejected_by (the first rule it breaks, else null) and kept.

    base_failed: fewer than 50 words, or more than half of the words in repeated runs of three. A null stratum is one of its own. An
    empty table or no labels leave the fixed limits alone to decide.
    """
    measured = stored(measure(docs, key=key, text=text, stratum=stratum), "measures")
    cutoffs = choose_cutoffs(measured, labels, key=key, label=label, **risk)
    broken = []
    for rule, expression in RULES.items():
        if cutoffs[rule]:
            limit = F.create_map(*[F.lit(x) for pair in cutoffs[rule].items() for x in pair])[F.col("stratum")]
            value = F.ceil(GRID * F.coalesce(F.expr(f"try_divide({expression.replace(' / ', ', ')})"), F.lit(0)))
            broken.append(F.when(value > limit, F.lit(rule)))
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (measured.withColumn("base_failed", base)
            .withColumn("rejected_by", F.coalesce(*broken) if broken else F.lit(None).cast("string"))
            .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
            .drop("stratum", "text_hash"))
