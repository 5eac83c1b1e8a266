"""Quality rules as a short-circuit cascade.

Every text gets five base measures. A text that passes the base limits then
meets the rules one after another and leaves at the first that rejects it. The
order is found on a sample: each rule's cost and its share of rejected texts
are measured there, and rules with the most rejections per second come first.
The order changes the time taken, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from replenix.llm.words import SPACE, words
from replenix.session import run_dir

SYMBOLS = "#*$%&|<>"
GRAM = 5  # words in a repeated window

# Each rule names texts to reject, from the text and its measures. Limits follow the published
# heuristics for web corpora: symbols per word, repeated lines, word lengths, shouting, words without letters.
RULES: dict[str, Callable[[], Column]] = {
    "symbols": lambda: F.col("n_symbols") > 0.1 * F.col("n_words"),
    "repeated_lines": lambda: F.col("n_dup_lines") > 0.3 * F.size(F.split("text", "\n")),
    "word_length": lambda: ~(F.col("word_chars") / F.col("n_words")).between(2, 20),
    "exclamation": lambda: F.size(F.split("text", "!", -1)) - 1 > 0.2 * F.col("n_words"),
    "capitals": lambda: F.length(F.regexp_replace("text", r"\P{Lu}+", "")) > 0.5 * F.col("word_chars"),
    "letterless": lambda: F.size(F.regexp_extract_all("text", F.lit(rf"(?<![^{SPACE}])[^\p{{L}}{SPACE}]+(?![^{SPACE}])"), 0))
    > 0.3 * F.col("n_words"),
}


def measure(documents: DataFrame) -> DataFrame:
    """Base measures of every whole text, beside ``doc_id`` and ``text``; null text counts as empty.

    Adds n_words; word_chars, the code points in words; n_symbols; n_dup_lines,
    lines with a word equal to an earlier line; n_repeat_words, words inside
    five-word windows that occur at least twice in the text. Other columns are
    left out, so their names can't clash.
    """
    whole = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    df = (documents.select("doc_id", "text").withColumn("_words", words(F.col("text"))).withColumn("_lines", lines)
          .withColumn("n_words", F.size("_words").cast("long"))
          .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
          .withColumn("n_symbols", (F.size(F.split(whole, f"[{SYMBOLS}]", -1)) - 1).cast("long"))
          .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
          .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w))).drop("_words", "_lines"))
    # Word hashes beside those of the next four words. The last windows are cut short; none of them can repeat.
    shifted = [F.slice("_hashes", k + 1, F.greatest(F.size("_hashes"), F.lit(1))).alias(f"w{k}") for k in range(GRAM)]
    df = df.withColumn("_windows", F.transform(F.arrays_zip(*shifted), lambda w: F.xxhash64(w))).drop("_hashes")
    # Only texts with a repeated window sort their windows, so that equal ones stand side by side.
    placed = F.sort_array(F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    df = df.withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed))
    repeated = F.filter("_sorted", lambda x, j: (F.get("_sorted", j - 1)["w"] == x["w"]).eqNullSafe(True)
                        | (F.get("_sorted", j + 1)["w"] == x["w"]).eqNullSafe(True))
    starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(-GRAM).alias("last"), F.lit(0).alias("words")),
        lambda acc, i: F.struct(i.alias("last"), (acc["words"] + F.least(F.lit(GRAM), i - acc["last"])).alias("words")),
        lambda acc: acc["words"])
    return (df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .drop("_windows", "_sorted"))


def base_failed() -> Column:
    """Too few words, or over a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def order_rules(measured: DataFrame, rules: dict[str, Callable[[], Column]] = RULES) -> list[str]:
    """Rule names by rejected share per second, measured one by one on ``measured`` (a stored sample).

    A job without any rule gives the time that every job takes; it is taken off.
    """
    def seconds(rule: Column) -> tuple[float, float]:
        taken = []
        for _ in range(3):
            began = time.perf_counter()
            share = measured.agg(F.avg(F.coalesce(rule, F.lit(False)).cast("int"))).first()[0]
            taken.append(time.perf_counter() - began)
        return min(taken), share or 0.0

    idle, _ = seconds(F.length("text") < 0)
    cost = {name: seconds(rule()) for name, rule in rules.items()}
    return sorted(cost, key=lambda name: (-cost[name][1] / max(cost[name][0] - idle, 1e-3), name))


def apply_rules(documents: DataFrame, rules: dict[str, Callable[[], Column]] = RULES, sample_rows: int = 2000,
                seed: int = 7) -> DataFrame:
    """Measures of every text, ``base_failed`` and ``kept``.

    The rule order comes from about ``sample_rows`` sampled texts. Null and
    empty texts fail the base limits. Store the result before filtering on it:
    Spark moves a filter below the measures and so works them out twice.
    """
    rows = documents.count()
    share = min(1.0, sample_rows / max(rows, 1))
    path = run_dir(documents.sparkSession, "quality-sample")
    measure(documents.sample(share, seed)).write.parquet(path)
    order = order_rules(documents.sparkSession.read.parquet(path).where(~base_failed()), rules)
    measured = measure(documents).withColumn("base_failed", base_failed())
    # CASE stops at the first branch that holds, so later rules cost nothing for a rejected text.
    verdict = reduce(lambda case, name: case.when(rules[name](), False), order, F.when(F.col("base_failed"), False))
    return measured.withColumn("kept", verdict.otherwise(True))
