"""Data rules for labelled samples and feed messages, and the clean training set.

Exact copies are removed first with a grouped aggregation that combines on the
map side, so a row delivered very many times never lands in one task; only the
distinct rows are then grouped by sample.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.functions.onehot import exactly_one_hot, first_one
from sylva.schema import (
    KEY,
    LABEL,
    MEASUREMENT_RANGES,
    MEASUREMENTS,
    SOIL_FLAGS,
    WILDERNESS_FLAGS,
)

CLEAN_COLUMNS = ["sample_id", "site_code", "surveyed_at", *MEASUREMENTS, "wilderness", "soil", LABEL]


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def any_measurement_null() -> Column:
    return _any([F.col(c).isNull() for c in MEASUREMENTS])


def any_measurement_out_of_range() -> Column:
    """True when some non-null measurement lies outside its plausible range."""
    return _any(
        [F.coalesce(~F.col(c).between(lo, hi), F.lit(False)) for c, (lo, hi) in MEASUREMENT_RANGES.items()]
    )


def measurements_valid() -> Column:
    return _all([F.col(c).isNotNull() & F.col(c).between(lo, hi) for c, (lo, hi) in MEASUREMENT_RANGES.items()])


def features_valid() -> Column:
    """Every measurement present and in range, and each flag group exactly one-hot."""
    return measurements_valid() & exactly_one_hot(WILDERNESS_FLAGS) & exactly_one_hot(SOIL_FLAGS)


def label_valid() -> Column:
    return F.col(LABEL).isNotNull() & F.col(LABEL).isin(1, 2, 3, 4, 5, 6, 7)


def _places() -> list[tuple[str, int, int, int, int]]:
    """For each value of a valid row: its column, least value and number of values, and the word and the factor that hold it."""
    ranges = {**MEASUREMENT_RANGES, "wilderness": (0, len(WILDERNESS_FLAGS) - 1), "soil": (0, len(SOIL_FLAGS) - 1), LABEL: (1, 7)}
    out, word, factor = [], 0, 1
    for name, (lo, hi) in ranges.items():
        size = hi - lo + 1
        if factor * size >= 2**63:
            word, factor = word + 1, 1
        out.append((name, lo, size, word, factor))
        factor *= size
    return out


def clean_samples(samples: DataFrame) -> DataFrame:
    """One current, valid row per sample, with the flag groups collapsed to codes.

    For each sample the rows with the latest ``surveyed_at`` are taken; if they
    are not all identical the sample is dropped. The remaining row is kept only
    when every measurement is present and in range, each flag group is exactly
    one-hot and the label is a class 1-7.

    Rows are shortened before they are shuffled. The values of a valid row lie
    in known ranges, so whole numbers of 64 bits hold them all exactly; of an
    invalid row only its sample and time matter, as no sample with one at its
    latest time is kept.

    One shuffle is all it takes: the least and the greatest row at a sample's latest
    time are equal only if all of them are. Both are found by an aggregation that
    combines on the map side, so no task gathers all rows of a sample.
    """
    places = _places()
    value = {"wilderness": first_one(WILDERNESS_FLAGS), "soil": first_one(SOIL_FLAGS)}
    words = [
        sum(((value.get(name, F.col(name)).cast("bigint") - lo) * factor for name, lo, _, at, factor in places if at == word), F.lit(0).cast("bigint"))
        for word in range(places[-1][3] + 1)
    ]
    row = F.when(features_valid() & label_valid(), F.struct(*[x.alias(f"w{i}") for i, x in enumerate(words)], "site_code"))
    rows = samples.where(F.col(KEY).isNotNull() & F.col("surveyed_at").isNotNull()).select(KEY, F.unix_micros("surveyed_at").alias("at"), row.alias("row"))
    latest = rows.groupBy(KEY).agg(F.min(F.struct((-F.col("at")).alias("before"), "row")).alias("least"), F.max(F.struct("at", "row")).alias("greatest"))
    current = latest.where("least.row = greatest.row").select(KEY, F.timestamp_micros("greatest.at").alias("surveyed_at"), "greatest.row.*")
    types = {**dict(samples.dtypes), "wilderness": "int", "soil": "int", LABEL: "double"}
    values = [F.expr(f"w{word} div {factor}L % {size}L + {lo}L").cast(types[name]).alias(name) for name, lo, size, word, factor in places]
    return current.select(KEY, "site_code", "surveyed_at", *values)


SAMPLE_RULES = [
    "null_measurement",
    "out_of_range",
    "wilderness_not_one_hot",
    "soil_not_one_hot",
    "label_null",
    "label_out_of_set",
    "repeated_row",
    "conflicting_sample_id",
]


def _rules_to_rows(totals: DataFrame, rules: list[str]) -> DataFrame:
    """Turn a one-row table of per-rule totals into one row per rule."""
    stack = ", ".join(f"'{r}', `{r}`" for r in rules)
    return totals.selectExpr(f"stack({len(rules)}, {stack}) as (rule, n_rows)").select(
        "rule", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows")
    )


def sample_validation_report(samples: DataFrame) -> DataFrame:
    """Number of sample rows breaking each data rule (every row, repeats included).

    Rows are first folded to distinct rows with their number of copies (a
    map-side-combined aggregation, so heavy repetition costs nothing extra).
    Row rules are sums over that table; 'conflicting_sample_id' sums, per
    sample, distinct rows and copies with another combining aggregation.
    """
    cols = samples.columns
    distinct = samples.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    flags = distinct.select(
        "_copies",
        any_measurement_null().alias("null_measurement"),
        any_measurement_out_of_range().alias("out_of_range"),
        (~exactly_one_hot(WILDERNESS_FLAGS)).alias("wilderness_not_one_hot"),
        (~exactly_one_hot(SOIL_FLAGS)).alias("soil_not_one_hot"),
        F.col(LABEL).isNull().alias("label_null"),
        (F.col(LABEL).isNotNull() & ~F.col(LABEL).isin(1, 2, 3, 4, 5, 6, 7)).alias("label_out_of_set"),
    )
    row_rules = SAMPLE_RULES[:7]
    totals = flags.agg(
        *[F.sum(F.when(F.col(r), F.col("_copies")).otherwise(0)).alias(r) for r in SAMPLE_RULES[:6]],
        F.sum(F.col("_copies") - 1).alias("repeated_row"),
    )
    per_sample = distinct.groupBy(KEY).agg(F.count(F.lit(1)).alias("_nd"), F.sum("_copies").alias("_rows"))
    conflicts = per_sample.agg(F.sum(F.when(F.col("_nd") > 1, F.col("_rows")).otherwise(0)).alias("conflicting_sample_id"))
    return _rules_to_rows(totals, row_rules).unionByName(_rules_to_rows(conflicts, SAMPLE_RULES[7:]))


FEED_RULES = [
    "null_measurement",
    "out_of_range",
    "wilderness_not_one_hot",
    "soil_not_one_hot",
    "resent",
    "late",
]


def feed_validation_report(feed: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Number of feed messages breaking each data rule, re-sent copies included.

    'resent' counts rows whose feed_id already arrived earlier: all messages of
    an id but those of its earliest arrival. Both counts come from map-side-combined
    aggregations, so repeated messages of one id never gather in one task.
    """
    arrivals = feed.groupBy("feed_id", "received_at").agg(F.count(F.lit(1)).alias("_n"))
    per_id = arrivals.groupBy("feed_id").agg((F.sum("_n") - F.min_by("_n", "received_at")).alias("_again"))
    resent = per_id.agg(F.sum("_again").alias("resent"))
    flagged = feed.select(
        any_measurement_null().alias("null_measurement"),
        any_measurement_out_of_range().alias("out_of_range"),
        (~exactly_one_hot(WILDERNESS_FLAGS)).alias("wilderness_not_one_hot"),
        (~exactly_one_hot(SOIL_FLAGS)).alias("soil_not_one_hot"),
        (
            F.col("observed_at") < F.col("received_at") - F.expr(f"INTERVAL {int(late_after_hours)} HOURS")
        ).alias("late"),
    )
    row_rules = [r for r in FEED_RULES if r != "resent"]
    totals = flagged.agg(*[F.sum(F.col(r).cast("long")).alias(r) for r in row_rules])
    return _rules_to_rows(totals, row_rules).unionByName(_rules_to_rows(resent, ["resent"]))


def clean_parcels(feed: DataFrame) -> DataFrame:
    """Each parcel's first message, if its measurements and flag groups are valid, with flags as codes."""
    rest = [c for c in feed.columns if c != "feed_id"]
    first = feed.groupBy("feed_id").agg(F.min_by(F.struct(*rest), "received_at").alias("_first")).select("feed_id", "_first.*")
    return first.where(features_valid()).select(
        "feed_id", "site_code", "observed_at", *MEASUREMENTS, first_one(WILDERNESS_FLAGS).alias("wilderness"), first_one(SOIL_FLAGS).alias("soil")
    )


def confirmed_classes(labels: DataFrame) -> DataFrame:
    """The cover class last confirmed for each parcel; missing and unknown classes don't count."""
    latest = F.max_by(F.col(LABEL), F.struct("labelled_at", "label_id"))
    return labels.where(label_valid()).groupBy("feed_id").agg(latest.cast("double").alias(LABEL))


def retraining_set(clean: DataFrame, feed: DataFrame, labels: DataFrame) -> DataFrame:
    """The clean samples (source 'survey') and the valid parcels with a confirmed class (source 'feed')."""
    parcels = clean_parcels(feed).join(confirmed_classes(labels), "feed_id")
    same = ["site_code", "measured_at", *MEASUREMENTS, "wilderness", "soil", LABEL]
    survey = clean.withColumnRenamed("surveyed_at", "measured_at").select(F.lit("survey").alias("source"), F.col(KEY).alias("id"), *same)
    return survey.unionByName(parcels.withColumnRenamed("observed_at", "measured_at").select(F.lit("feed").alias("source"), F.col("feed_id").alias("id"), *same))
