"""Parameters that determine others, and the elements that break such a rule.

In a rule, elements with the same text of one parameter have the same text of
another: all parts of a flat bear the flat's area, all rooms of a kind belong to
one category.  Nobody writes these rules down, so they are found in the values;
the few elements that deviate are then likely mistakes.

A rule holds throughout or, like flat numbers, which every building has, within each
calculation only.  It is reported once: for single calculations if that leaves less
than half of the exceptions, else throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeys.operators.eav import ELEMENT_KEY
from storeys.session import checkpoint_dir

RULE = ["title", "dependent", "within_calc"]
# Standard error of the estimated numbers of texts, and how many of them a pair may be off.
ERROR = 0.02
SLACK = 4
# The scope of rules that hold throughout; calculations have numbers from 0.
THROUGHOUT = -1


def _numbered(elements: DataFrame) -> DataFrame:
    """(row, calc, *ELEMENT_KEY, known): the elements with a number of their own and of
    their calculation, and their parameters but for those that hold two texts at once.

    The elements of a calculation lie together, so what they have in common is summed up
    before it is shuffled; a large calculation still takes several tasks.
    """
    spark = elements.sparkSession
    checkpoint_dir(spark)
    # Every element gives hundreds of pairs, so even few elements are worth many tasks.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = F.map_filter("attrs", lambda title, value: ~F.array_contains("conflicts", title))
    placed = (
        elements.select(*ELEMENT_KEY, F.map_entries(known).alias("known")).repartitionByRange(tasks, *ELEMENT_KEY)
        .withColumn("row", F.monotonically_increasing_id()).checkpoint()
    )
    # One row for each calculation, which has thousands of elements.
    calcs = placed.groupBy(F.col("calc_id").alias("_calc_id")).agg(F.min("row").alias("calc")).checkpoint()
    return placed.join(F.broadcast(calcs), F.col("calc_id").eqNullSafe(F.col("_calc_id"))).drop("_calc_id")


def _titles(elements: DataFrame) -> DataFrame:
    """(title, shared, shared_in_calc, varies): how many elements have a text of the
    parameter that another one has too, anywhere or in the same calculation, and
    whether it has several texts."""
    def shared(n: str) -> Column:
        return F.sum(F.when(F.col(n) > 1, F.col(n)).otherwise(0))

    texts = elements.select("calc", F.inline("known").alias("title", "value"))
    return (
        texts.groupBy("title", "value", "calc").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("title", "value").agg(F.sum("n").alias("n"), shared("n").alias("in_calc"))
        .groupBy("title").agg(shared("n").alias("shared"), F.sum("in_calc").alias("shared_in_calc"),
                              (F.count(F.lit(1)) > 1).alias("varies"))
    )


def _pairs(elements: DataFrame, titles: DataFrame) -> DataFrame:
    """(row, calc, title, value, dependent, found): every ordered pair of an element's
    parameters that may be a rule.  A parameter whose texts are all used once determines
    nothing that counts, and one that never varies needs no rule."""
    # At most one row for each title of the dictionary.
    used = titles.collect()
    sharing, varying = [t["title"] for t in used if t["shared"]], [t["title"] for t in used if t["varies"]]

    def with_others(one: Column) -> Column:
        others = F.filter("dependents", lambda other: other["key"] != one["key"])
        return F.transform(others, lambda other: F.struct(
            one["key"].alias("title"), one["value"].alias("value"),
            other["key"].alias("dependent"), other["value"].alias("found")))

    entries = elements.select(
        "row", "calc", F.filter("known", lambda one: one["key"].isin(sharing)).alias("known"),
        F.filter("known", lambda other: other["key"].isin(varying)).alias("dependents"))
    return entries.select("row", "calc", F.inline(F.flatten(F.transform("known", with_others))))


def _candidates(pairs: DataFrame, titles: DataFrame, least: float) -> DataFrame:
    """(rule, *RULE): pairs that may be rules, at each possible level, with a number.

    Where a text goes with several texts of the other parameter, all but one are
    exceptions.  So if there are many more combinations than texts, it is no rule.
    What is an exception within a calculation is one throughout, too.
    Both are estimated in buffers of fixed size, which are all that is shuffled.
    """
    def distinct(*columns: str) -> Column:
        return F.approx_count_distinct(F.xxhash64(*columns), ERROR)

    def possible(shared: str, texts: str, both: str) -> Column:
        # The errors of the two estimates are independent.
        slack = SLACK * ERROR * F.hypot(texts, both)
        return (F.col(shared) > 0) & (F.col(both) - F.col(texts) <= (1 - least) * F.least("n", shared) + slack)

    found = pairs.groupBy("title", "dependent").agg(
        F.count(F.lit(1)).alias("n"), distinct("value").alias("texts"), distinct("value", "found").alias("both"),
        distinct("calc", "value").alias("calc_texts"), distinct("calc", "value", "found").alias("calc_both"))
    levels = F.array_compact(F.array(
        F.when(possible("shared", "texts", "both") & possible("shared", "calc_texts", "calc_both"), F.lit(False)),
        F.when(possible("shared_in_calc", "calc_texts", "calc_both"), F.lit(True))))
    return found.join(titles, "title").select("title", "dependent", F.explode(levels).alias("within_calc")).withColumn(
        "rule", F.monotonically_increasing_id())


def _applied(pairs: DataFrame, rules: DataFrame) -> DataFrame:
    """(rule, scope, value, found, row): the pairs that the rules are about.  ``scope`` is
    the calculation that a rule is applied in."""
    scope = F.when(F.col("within_calc"), F.col("calc")).otherwise(THROUGHOUT)
    # At most two rows for each pair of the dictionary's titles.
    return pairs.join(F.broadcast(rules.select("rule", *RULE)), ["title", "dependent"]).select(
        "rule", scope.alias("scope"), "value", "found", "row")


def _combinations(applied: DataFrame) -> DataFrame:
    """(rule, scope, value, found, n, expected) for texts that several elements have.

    ``expected`` is the text that most elements with this value have, the last in
    order if several.
    """
    counts = applied.groupBy("rule", "scope", "value", "found").agg(F.count(F.lit(1)).alias("n"))
    same_value = Window.partitionBy("rule", "scope", "value")
    return (
        counts.withColumn("users", F.sum("n").over(same_value))
        .withColumn("expected", F.max(F.struct("n", "found")).over(same_value)["found"])
        .where(F.col("users") > 1).drop("users")
    )


def _rules(combinations: DataFrame, candidates: DataFrame, least: float) -> DataFrame:
    as_expected = F.col("found") == F.col("expected")
    kept = combinations.groupBy("rule").agg(
        F.count_if(as_expected).alias("values"), F.sum("n").alias("elements"),
        F.coalesce(F.sum(F.when(~as_expected, F.col("n"))), F.lit(0)).alias("exceptions"))
    # What is known without the rule: the most frequent text of each scope.
    guessed = (
        combinations.groupBy("rule", "scope", "found").agg(F.sum("n").alias("n"))
        .groupBy("rule", "scope").agg(F.max("n").alias("n")).groupBy("rule").agg(F.sum("n").alias("guessed"))
    )
    wrong = F.col("elements") - F.col("guessed")
    strong = kept.join(guessed, "rule").where(wrong > 0).withColumn("strength", 1 - F.col("exceptions") / wrong).where(
        F.col("strength") >= least).join(candidates, "rule")
    levels = Window.partitionBy("title", "dependent")
    by_calc = 2 * F.min("exceptions").over(levels) < F.max("exceptions").over(levels)
    only = F.count(F.lit(1)).over(levels) == 1
    return strong.withColumn("chosen", only | (F.col("within_calc") == by_calc)).where("chosen").select(
        "rule", *RULE, "values", "elements", "exceptions", "strength")


def parameter_rules(elements: DataFrame, least: float = 0.9) -> tuple[DataFrame, DataFrame]:
    """The rules among the parameters of ``elements``, and the exceptions to them.

    ``elements`` has one row per element with ``attrs`` (title to text) and
    ``conflicts`` (titles to leave out), as :func:`storeys.operators.eav.pivot_strict`
    returns them.

    Rules are (title, dependent, within_calc, values, elements, exceptions,
    strength).  Only texts that two elements or more share count, as a text used
    once determines everything.
    ``strength`` is the share of mistakes that the rule avoids against always
    guessing the most frequent text, and at least ``least``; so a parameter that
    hardly varies is not determined by every other.

    Exceptions are (calc_id, model_version_element_id, title, value, dependent,
    found, expected), one row per element and rule that it breaks.
    """
    numbered = _numbered(elements)
    titles = _titles(numbered).checkpoint()
    pairs = _pairs(numbered, titles)
    candidates = _candidates(pairs, titles, least).checkpoint()
    combinations = _combinations(_applied(pairs, candidates)).checkpoint()
    rules = _rules(combinations, candidates, least).checkpoint()

    broken = rules.where("exceptions > 0")
    deviating = combinations.where(F.col("found") != F.col("expected")).join(F.broadcast(broken.select("rule")), "rule")
    # Rows are numbers and short texts; names are added to the few exceptions only.
    exceptions = (
        _applied(pairs, broken).join(deviating.drop("n"), ["rule", "scope", "value", "found"])
        .join(numbered.select("row", *ELEMENT_KEY), "row").join(F.broadcast(broken.select("rule", *RULE)), "rule")
        .select(*ELEMENT_KEY, "title", "value", "dependent", "found", "expected")
    )
    return rules.drop("rule"), exceptions
