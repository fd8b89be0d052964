"""Quality rules with a provably bounded false rejection rate, using only DataFrame functions.

Based on Angelopoulos et al., "Learn then Test" (2021). A quarter of the labelled texts is used to
propose a cutoff for each rule. Relaxing all cutoffs in steps gives a sequence of rule sets, the
last of which rejects nothing. The remaining labelled texts are held out. In each stratum, an exact
binomial test on the good held-out texts certifies the rule sets that meet the bound, and the
strictest of these is used. The rule sets are nested, so fixed-sequence testing needs no
correction; a Bonferroni correction splits the error probability across strata.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.functions.columns import any_of, named_struct
from tarnhouse.llm.corpus import (
    WORD_PATTERN,
    document_key,
    has_word,
    load,
    resolve_quality_labels,
    text_or_empty,
)
from tarnhouse.llm.steps import hint_shuffle_hash, store
from tarnhouse.operators.joins import join_null_safe

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each rule caps a ratio between 0 and 1, given as (numerator column, denominator column).
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}

_HISTOGRAM_BINS = 200
_CALIBRATION_STEPS = 20
# Cost of rejecting a good text relative to keeping a bad one, used when proposing cutoffs.
_REJECTION_COST = 4

BASE_MEASURES_SQL = r"""
with split as (
    select row_number() over () as row, doc_id, coalesce(text, '') as text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words,
           [line for line in string_split(coalesce(text, ''), chr(10))
                 if regexp_matches(line, '[^\x20\x09-\x0D]')] as lines
    from documents),
words as (select row, unnest(words) as word, generate_subscripts(words, 1) as place from split),
windows as (
    select row, place, word || ' ' || lead(word) over text || ' ' || lead(word, 2) over text as gram
    from words window text as (partition by row order by place)),
repeated as (
    select row, place from windows where gram is not null
    qualify count(*) over (partition by row, gram) > 1),
covered as (
    select row, count(distinct place) as words
    from (select row, unnest([place, place + 1, place + 2]) as place from repeated) group by row)
select doc_id, len(split.words) as n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) as n_symbols,
       len(lines) - len(list_distinct(lines)) as n_dup_lines,
       coalesce(covered.words, 0) as n_repeat_words,
       n_words < 50 or 100 * n_repeat_words > 50 * n_words as base_failed
from split left join covered using (row)
"""


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
) -> DataFrame:
    """Return each row's `doc_id`, metrics, `base_failed`, `kept`, `failed_rules` and `stratum`.

    Texts under 50 words, or with over half their words in repeated trigrams, fail the base rules
    regardless of labels. Among good texts that pass them, the calibrated rules reject at most
    `max_false_rejection` in all strata simultaneously, with confidence 1 - `error_probability`.
    This assumes labelled texts are a random sample of their stratum; duplicate texts count once.

    A stratum with too few labels for this guarantee uses only the base rules. A null text has no
    words and fails. A null stratum forms its own group, and a null id has no label. Duplicate
    rows get the same result, other columns are ignored, and empty input gives empty output.
    """
    metrics = store(compute_text_metrics(documents, stratum))
    cutoffs = calibrate_cutoffs(metrics, labels, max_false_rejection, error_probability)
    violations = [F.when(_rule_ratio(rule) > F.col(rule), rule) for rule in RULES]
    failed_rules = F.array_compact(F.array(*violations))
    return join_null_safe(metrics, store(cutoffs), ["stratum"], "left").select(
        F.col("document.doc_id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.size(failed_rules) == 0)).alias("kept"),
        failed_rules.alias("failed_rules"),
        "stratum",
        "document",
    )


def drop_low_quality(
    documents: DataFrame, labels: DataFrame, stratum: str = "lang", **risk_limits: float
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all input columns."""
    results = evaluate_quality(documents, labels, stratum, **risk_limits)
    rejected = store(
        results.filter("not kept").select("document", "stratum").distinct()
    )
    keyed_rows = documents.select(
        F.struct("*").alias("row"),
        named_struct(
            document=document_key(), stratum=F.col(stratum).cast("string")
        ).alias("key"),
    )
    rejected_keys = rejected.select(F.struct("document", "stratum").alias("key"))
    return keyed_rows.join(hint_shuffle_hash(rejected_keys), "key", "left_anti").select(
        "row.*"
    )


def document_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and quality result, bounding false rejections per language."""
    documents, labels = (
        load(spark, data_dir, name) for name in ("documents", "labels")
    )
    results = evaluate_quality(documents, labels).drop("document")
    return results.withColumn("failed_rules", F.array_join("failed_rules", ","))


def compute_text_metrics(documents: DataFrame, stratum: str) -> DataFrame:
    """Compute the counts used by the rules. All are computed per row, so no text is shuffled."""
    text = text_or_empty()
    words = F.col("words")
    lines = F.col("lines")
    tokenized = documents.select(
        document_key().alias("document"),
        F.col(stratum).cast("string").alias("stratum"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), has_word).alias("lines"),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
    }
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (
        _with_repeat_words(tokenized)
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .drop("words", "lines")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    max_false_rejection: float,
    error_probability: float,
) -> DataFrame:
    """Return each stratum's `held_out` good-text count, `allowed` rejections and rule cutoffs."""
    labelled = store(
        metrics.filter(~F.col("base_failed") & ~F.col("document.no_id"))
        .withColumn("doc_id", F.col("document.doc_id"))
        .join(resolve_quality_labels(labels), "doc_id")
        .select(
            "stratum",
            "document.fingerprint",
            "is_good",
            *(_rule_ratio(r).alias(r) for r in RULES),
        )
        .distinct()
    )
    is_held_out = F.pmod("fingerprint", 4) != 0
    proposed_cutoffs = _propose_cutoffs(labelled.filter(~is_held_out))

    def relax_cutoff(rule: str, step: Column) -> Column:
        return 1 - (1 - proposed_cutoffs[rule]) * (
            1 - F.pow(step / _CALIBRATION_STEPS, 2)
        )

    def count_rejections(step: int) -> Column:
        return F.count_if(
            any_of(F.col(rule) > relax_cutoff(rule, F.lit(step)) for rule in RULES)
        )

    holdout_stats = store(
        labelled.filter(is_held_out & F.col("is_good"))
        .groupBy("stratum")
        .agg(
            F.count("*").alias("held_out"),
            F.array(*map(count_rejections, range(_CALIBRATION_STEPS))).alias("hits"),
        )
    )
    level = error_probability / max(holdout_stats.count(), 1)
    # Rejections never increase between steps, so the failed test count is the first certified step.
    certified_step = F.size(
        F.filter("hits", lambda n_rejected: n_rejected > F.col("allowed"))
    )
    return (
        holdout_stats.withColumn(
            "allowed", allowed_failures(F.col("held_out"), max_false_rejection, level)
        )
        .withColumn("rung", certified_step)
        .withColumns({rule: relax_cutoff(rule, F.col("rung")) for rule in RULES})
        .select("stratum", "held_out", "allowed", *RULES)
    )


def allowed_failures(trials: Column, rate: float, level: float) -> Column:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= level, or -1 if there is none.

    Observing at most k failures puts the Clopper-Pearson upper bound at or below `rate`. The CDF
    is summed exactly, with each term derived from the previous one in log space.
    """
    if not (0 < rate < 1 and 0 < level < 0.5):
        raise ValueError(
            "The rate must lie between 0 and 1, and the level between 0 and 0.5"
        )

    def add_term(acc: Column, k: Column) -> Column:
        tail = acc["tail"] + F.exp(acc["log_term"])
        return named_struct(
            log_term=acc["log_term"]
            + F.log((trials - k) / (k + 1) * rate / (1 - rate)),
            tail=tail,
            allowed=F.when(tail <= level, k).otherwise(acc["allowed"]),
        )

    initial = named_struct(
        log_term=trials * F.log1p(F.lit(-rate)),
        tail=F.lit(0.0),
        allowed=F.lit(-1).cast("long"),
    )
    return F.reduce(F.sequence(F.lit(0), F.floor(trials * rate)), initial, add_term)[
        "allowed"
    ]


def _rule_ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return F.col(numerator) / F.greatest(denominator, F.lit(1))


def _with_repeat_words(tokenized: DataFrame) -> DataFrame:
    """Add `n_repeat_words` by sorting each text's trigrams so that duplicates are adjacent.

    Trigrams are first sorted as longs, with a hash in the high bits and the start in the low bits.
    Only the few that share a hash are expanded to strings and re-sorted, making the count exact.
    """
    words, hashed, windows, starts = map(
        F.col, ("words", "hashed", "windows", "starts")
    )

    def pack_hash_and_start(word: Column, i: Column) -> Column:
        return (
            F.shiftleft(F.hash(word, words[i + 1], words[i + 2]).cast("long"), 32) + i
        )

    def shares_hash(entry: Column, i: Column) -> Column:
        neighbours = (F.get(hashed, i + offset) for offset in (-1, 1))
        return F.shiftright(entry, 32).isin(
            *(F.shiftright(other, 32) for other in neighbours)
        )

    def expand_trigram(entry: Column) -> Column:
        i = entry.bitwiseAND(0xFFFFFFFF).cast("int")
        return named_struct(
            gram=F.concat_ws(" ", words[i], words[i + 1], words[i + 2]), start=i
        )

    def is_repeated(entry: Column, i: Column) -> Column:
        return any_of(
            entry["gram"] == F.get(windows, i + offset)["gram"] for offset in (-1, 1)
        )

    def count_covered_words(start: Column, i: Column) -> Column:
        return F.least(F.get(starts, i + 1) - start, F.lit(3))

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    n_covered = F.reduce(
        F.transform(starts, count_covered_words), F.lit(0), lambda acc, x: acc + x
    )
    return (
        tokenized.withColumn(
            "hashed", F.sort_array(F.transform(first_words, pack_hash_and_start))
        )
        .withColumn(
            "windows",
            F.sort_array(F.transform(F.filter(hashed, shares_hash), expand_trigram)),
        )
        .withColumn("starts", F.sort_array(F.filter(windows, is_repeated)["start"]))
        .withColumn("n_repeat_words", n_covered.cast("long"))
        .drop("hashed", "windows", "starts")
    )


def _propose_cutoffs(labelled: DataFrame) -> dict[str, float]:
    """Return, for each rule, the midpoint of the gap that best separates bad texts from good ones.

    Uses a fixed-size histogram. A rule with no positive gain gets cutoff 1, which rejects nothing.
    """
    gain = F.when(F.col("is_good"), -_REJECTION_COST).otherwise(1)
    desc_window = Window.partitionBy("rule").orderBy(F.desc("bin"))
    gap_midpoint = (F.col("bin") - 1 + F.lead("bin", default=0).over(desc_window)) / (
        2 * _HISTOGRAM_BINS
    )
    best_cutoffs = (
        labelled.unpivot("is_good", list(RULES), "rule", "share")
        .groupBy("rule", F.ceil(F.col("share") * _HISTOGRAM_BINS).alias("bin"))
        .agg(F.sum(gain).alias("gain"))
        .withColumns({"gain": F.sum("gain").over(desc_window), "cutoff": gap_midpoint})
        .filter("gain > 0 and bin > 0")
        .groupBy("rule")
        .agg(F.max(F.struct("gain", "cutoff"))["cutoff"])
    )
    return dict.fromkeys(RULES, 1.0) | dict(best_cutoffs.collect())
