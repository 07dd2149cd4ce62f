"""Readable quality rules learned from labelled documents.

Text statistics are computed with Spark functions alone.  A decision list is
learned on the statistics of a bounded labelled sample by sequential covering:
each rule grows one threshold at a time on one part of the sample, is pruned on
the other, and the documents it covers are set aside before the next one.  The
list then becomes an ordered CASE expression over the statistics.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MARKS = "!?"

#: Statistics that rules may test; all are shares or means, so that long and short documents compare.
FEATURES = {
    "mean_word_chars": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
}


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more in the document."""

    def count(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        repeated = _let(placed, lambda s: F.filter(s, lambda x, i: F.coalesce(
            (F.get(s, i - 1)["w"] == x["w"]) | (F.get(s, i + 1)["w"] == x["w"]),
            F.get(s, i - 1)["w"] == x["w"], F.get(s, i + 1)["w"] == x["w"], F.lit(False))))
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        new_words = _let(starts, lambda p: F.transform(p, lambda x, i: F.least(
            F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))))
        total = F.aggregate(new_words, F.lit(0), lambda a, x: a + x)
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), total).otherwise(F.lit(0))

    windows = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.slice(h, F.lit(1), F.greatest(F.size(h) - 2, F.lit(0))),
        lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2))))
    return _let(windows, count)


def text_statistics(documents: DataFrame, *carried: Column) -> DataFrame:
    """doc_id, ``carried`` columns and the counts of each whole text; a null text has none of anything.

    Words are runs of characters other than space and 0x09-0x0D.  Returns n_words, word_chars (characters in words),
    n_symbols, n_marks, n_upper, n_digits, n_lines (lines with a word), n_dup_lines (those equal to an earlier line)
    and n_repeat_words (words in 3-word windows that occur twice or more), all long.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, GAP), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    from_words = _let(words, lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated")))
    from_lines = _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    counts = {
        "n_words": F.col("w.n"), "word_chars": F.length(text) - _count_of(text, " \t\n\v\f\r"),
        "n_symbols": _count_of(text, SYMBOLS), "n_marks": _count_of(text, MARKS),
        "n_upper": F.regexp_count(text, F.lit(r"\p{Lu}")), "n_digits": _count_of(text, "0123456789"),
        "n_lines": F.col("x.n"), "n_dup_lines": F.col("x.n") - F.col("x.distinct"),
        "n_repeat_words": F.col("w.repeated"),
    }
    return (documents.select("doc_id", "text", from_words.alias("w"), from_lines.alias("x"), *carried)
            .select("doc_id", *documents.select(*carried).columns, *[c.cast("long").alias(name) for name, c in counts.items()]))


def features() -> dict[str, Column]:
    """The shares that rules test, from the columns of ``text_statistics``; 0 where there is nothing to share."""
    return {name: F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0))
            for name, (a, b) in FEATURES.items()}


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool
    threshold: float

    def holds(self, row: dict) -> bool:
        return (row[self.feature] >= self.threshold) == self.at_least

    def column(self) -> Column:
        value = features()[self.feature]
        return value >= self.threshold if self.at_least else value < self.threshold


Rule = tuple[Condition, ...]


def covers(rule: Rule, row: dict) -> bool:
    return all(c.holds(row) for c in rule)


def _balance(rule: Rule, rows: list[dict]) -> tuple[int, int]:
    """Rejected and good documents that the rule covers."""
    found = [row["reject"] for row in rows if covers(rule, row)]
    return sum(found), len(found) - sum(found)


def _grow(rows: list[dict], cuts: dict[str, list[float]], max_conditions: int) -> Rule:
    """Add the threshold with the highest information gain until only rejected documents are covered."""
    rule: Rule = ()
    while len(rule) < max_conditions:
        bad = sum(r["reject"] for r in rows)
        if not bad or bad == len(rows):
            break
        before, best, gain = log2(bad / len(rows)), None, 1e-9
        for name, thresholds in cuts.items():
            counts = [[0, 0] for _ in range(len(thresholds) + 1)]
            for r in rows:
                counts[bisect_right(thresholds, r[name])][r["reject"]] += 1
            good_below = bad_below = 0
            for threshold, (g, b) in zip(thresholds, counts):
                good_below, bad_below = good_below + g, bad_below + b
                for at_least, p, n in ((False, bad_below, good_below),
                                       (True, bad - bad_below, len(rows) - bad - good_below)):
                    if p and (new := p * (log2(p / (p + n)) - before)) > gain:
                        best, gain = Condition(name, at_least, threshold), new
        if best is None:
            break
        rule += (best,)
        rows = [r for r in rows if best.holds(r)]
    return rule


def learn_decision_list(rows: list[dict], max_rules: int = 12, max_conditions: int = 3, cuts_per_class: int = 32,
                        min_precision: float = 0.95, min_covered: int = 5) -> list[Rule]:
    """Ordered rules whose documents are rejected, from rows with every feature and ``reject`` (0 or 1).

    Two thirds of the rows grow rules, the others prune them.  A rule counts only if at least ``min_precision`` of the
    ``min_covered`` or more documents that it covers are rejects.  Without rejected or without good rows the list is
    empty.
    """
    cuts = {}
    for name in FEATURES:  # quantiles of either class, its least value included, so that a clear border is met
        found: set[float] = set()
        for reject in (0, 1):
            values = sorted(r[name] for r in rows if r["reject"] == reject)
            found |= {values[i * len(values) // cuts_per_class] for i in range(cuts_per_class) if values}
        cuts[name] = sorted(found)
    grow, prune = [r for i, r in enumerate(rows) if i % 3], rows[::3]
    rules: list[Rule] = []
    while len(rules) < max_rules:
        grown = _grow(grow, cuts, max_conditions)

        def worth(rule: Rule) -> tuple[float, int]:
            bad, good = _balance(rule, prune)
            return (bad - good) / max(bad + good, 1), -len(rule)

        rule = max((grown[:n] for n in range(1, len(grown) + 1)), key=worth, default=())
        bad, good = _balance(rule, grow + prune) if rule else (0, 0)
        if bad + good < min_covered or bad < min_precision * (bad + good):
            break
        rules.append(rule)
        grow, prune = ([r for r in part if not covers(rule, r)] for part in (grow, prune))
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """Number of the first rule that covers a document, from 1, or null: an ordered CASE over its statistics."""
    out = F.lit(None).cast("int")
    for n, rule in reversed(list(enumerate(rules, 1))):
        test = F.lit(True)
        for condition in rule:
            test = test & condition.column()
        out = F.when(test, F.lit(n)).otherwise(out)
    return out


def learn_from_labels(documents: DataFrame, labels: DataFrame, sample: int = 12_000) -> list[Rule]:
    """Learn rules from ``labels.quality`` (0: reject) on at most ``sample`` labelled documents, picked by hash."""
    picked = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", (1 - F.col("quality")).cast("int").alias("reject"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "reject").limit(sample))
    chosen = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")  # at most ``sample`` rows
    rows = (text_statistics(chosen).join(F.broadcast(picked), "doc_id")
            .select("doc_id", "reject", *[c.alias(name) for name, c in features().items()])
            .orderBy(F.xxhash64("doc_id", F.lit(1))).collect())
    return learn_decision_list([r.asDict() for r in rows])


def judge(documents: DataFrame, rules: list[Rule], *carried: Column, min_words: int = 50,
          max_repeated_percent: int = 50) -> DataFrame:
    """The statistics of every document with ``carried`` columns, base_failed, rule (the learned rule that rejects it) and kept.

    A document fails the base test with fewer than ``min_words`` words or more than ``max_repeated_percent`` percent
    of its words in repeated 3-word windows.  It is kept if it passes and no learned rule covers it.
    """
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
    return (text_statistics(documents, *carried).withColumns({"base_failed": failed, "rule": first_rule(rules)})
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
